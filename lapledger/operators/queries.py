"""Cleaning, profiling and integrity checks for an archive export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.operators import cleaning, integrity, profiling, sketches
from lapledger.operators.frames import union_with_table_name, union_all
from lapledger.schemas import EXPORTED_TABLES, INTEGER_COLUMNS, OPERATIONAL, RAW
from lapledger.sources.archive import cleaned_tables, raw_tables

# Numeric columns that are measures rather than identifiers.
_MEASURES = {
    "circuits": ("lat", "lng", "alt"),
    "races": ("year", "round"),
    "results": ("grid", "positionorder", "points", "laps"),
    "lap_times": ("lap", "position", "milliseconds"),
    "pit_stops": ("stop", "lap", "milliseconds"),
}

# Join keys and code columns that can be skewed towards a single value.
_SKEW_PRONE = {
    "lap_times": ("raceid", "driverid", "time"),
    "results": ("driverid", "constructorid", "statusid", "position", "fastestlaptime"),
}

# The warehouse's standings fact tables use these composite keys instead of the source id.
_STANDINGS_KEYS = {
    "driver_standings": ("raceid", "driverid"),
    "constructor_standings": ("raceid", "constructorid"),
}

_LARGE_TABLES = ("results", "qualifying", "lap_times", "pit_stops")


def clean_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races without the start time and session schedule columns."""
    return cleaned_tables(spark, data_dir).races


def clean_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers without the reference name, car number and driver code columns."""
    return cleaned_tables(spark, data_dir).drivers


def clean_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constructors without the reference name column."""
    return cleaned_tables(spark, data_dir).constructors


def clean_constructor_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constructor results without the status column."""
    return cleaned_tables(spark, data_dir).constructor_results


def clean_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constructor standings without the redundant position text column."""
    return cleaned_tables(spark, data_dir).constructor_standings


def clean_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver standings without the redundant position text column."""
    return cleaned_tables(spark, data_dir).driver_standings


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of every race date and date of birth."""
    raw = raw_tables(spark, data_dir)

    def select_raw_and_parsed(table: str, column: str) -> DataFrame:
        coerced_df = cleaning.coerce_dates(
            raw[table].withColumn("raw_text", col(column))
        )
        return coerced_df.select(*RAW[table].key, "raw_text", column).toDF(
            "row_id", "raw_text", "parsed"
        )

    return union_with_table_name(
        {
            "races": select_raw_and_parsed("races", "date"),
            "drivers": select_raw_and_parsed("drivers", "dob"),
        }
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five numeric ``results`` columns that are exported as strings to integers."""
    return cleaning.coerce_numerics(raw_tables(spark, data_dir).results).select(
        "resultid", *INTEGER_COLUMNS
    )


def sentinel_cast(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each result's fastest-lap speed to double and label the raw value as valid, missing or malformed."""
    return raw_tables(spark, data_dir).results.select(
        "resultid",
        col("fastestlapspeed").alias("raw_text"),
        cleaning.sentinel_cast("fastestlapspeed", "double", strict).alias("speed"),
        cleaning.sentinel_state("fastestlapspeed", "double").alias("state"),
    )


def preview(
    spark: SparkSession, data_dir: str, table: str = "results", rows: int = 20
) -> DataFrame:
    """Return the first rows of a raw table, ordered by its key or by all columns if it has no key."""
    return profiling.preview(
        raw_tables(spark, data_dir)[table], RAW[table].key or RAW[table].columns, rows
    )


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every raw table."""
    raw = raw_tables(spark, data_dir)
    return union_with_table_name(
        {name: profiling.shape(raw[name]) for name in EXPORTED_TABLES}
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every raw table, excluding missing-value sentinels."""
    raw = raw_tables(spark, data_dir)
    return union_with_table_name(
        {name: profiling.null_counts(raw[name]) for name in EXPORTED_TABLES}
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal, type and non-null, null and sentinel counts for every column of every raw table."""
    raw = raw_tables(spark, data_dir)
    return union_with_table_name(
        {name: profiling.column_info(raw[name]) for name in EXPORTED_TABLES}
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the archive's measure columns."""
    raw = raw_tables(spark, data_dir)
    return profiling.describe_tables(
        {name: raw[name].select(*columns) for name, columns in _MEASURES.items()}
    )


def missingness_matrix(
    spark: SparkSession, data_dir: str, bucket_width: int = 500
) -> DataFrame:
    """Count missing values in ``results`` by column and result id range."""
    return profiling.missingness_matrix(
        raw_tables(spark, data_dir).results, "resultid", bucket_width
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each string column in the race tables, with value counts per candidate type."""
    raw = raw_tables(spark, data_dir)
    return union_with_table_name(
        {
            name: profiling.infer_column_types(raw[name])
            for name in ("races", "drivers", *_LARGE_TABLES)
        }
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the large tables."""
    raw = raw_tables(spark, data_dir)
    return union_with_table_name(
        {name: sketches.approx_distinct_counts(raw[name]) for name in _LARGE_TABLES}
    )


def frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent values in key and code columns, such as hot driver ids and missing-value sentinels."""
    raw = raw_tables(spark, data_dir)
    return union_with_table_name(
        {
            name: sketches.frequent_values(raw[name], columns, share)
            for name, columns in _SKEW_PRONE.items()
        }
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that would violate an operational primary key or a warehouse standings key."""
    raw = raw_tables(spark, data_dir)
    keys = [(name, RAW[name].key) for name in EXPORTED_TABLES if RAW[name].key] + list(
        _STANDINGS_KEYS.items()
    )
    return union_all(
        integrity.find_key_violations(raw[name], key).selectExpr(
            f"'{name}' AS table_name",
            f"'{'|'.join(key)}' AS key_columns",
            f"array_join(CAST(array({', '.join(key)}) AS ARRAY<STRING>), '|', 'null') AS key_value",
            "problem",
            "row_count",
        )
        for name, key in keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan ids across all seventeen declared foreign keys."""
    raw = raw_tables(spark, data_dir)
    return integrity.find_foreign_key_violations(
        {name: raw[name] for name in EXPORTED_TABLES if OPERATIONAL[name].foreign_keys},
        raw,
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that violate the declared type or length of each loaded string column."""
    cleaned = cleaned_tables(spark, data_dir)
    return union_with_table_name(
        {
            name: integrity.count_type_violations(cleaned[name], OPERATIONAL[name])
            for name in EXPORTED_TABLES
            if cleaning.text_columns(cleaned[name])
        }
    )
