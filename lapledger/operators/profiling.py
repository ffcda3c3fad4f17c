"""Exact, single-scan table profiles: shape, missing values, inferred types and distributions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    inline,
    map_from_arrays,
)
from pyspark.sql.types import NumericType

from lapledger.functions.parsing import MISSING_MARKER, quote_identifier
from lapledger.functions.values import typed_literal
from lapledger.operators.cleaning import text_columns
from lapledger.operators.frames import union_all
from lapledger.operators.quantiles import summarise_columns

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Bit flags that classify string values for type inference.
_VALUE_KINDS = {"missing": 1, "integers": 2, "decimals": 4, "dates": 8, "others": 16}


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column and ``by`` group, expanding the struct of aggregates built by ``agg_fn``."""
    aggregated_df = df.groupBy(*by).agg(array(*map(agg_fn, columns)).alias("measures"))
    stats_by_column = map_from_arrays(
        typed_literal(list(columns), "array<string>"), "measures"
    )
    exploded_df = aggregated_df.select(
        *by, explode(stats_by_column).alias("column_name", "measures")
    )
    return exploded_df.selectExpr(*by, "column_name", "measures.*")


def preview(df: DataFrame, key: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows in key order. Each task keeps only its top N rows, which avoids a full sort."""
    return df.orderBy(*key).limit(num_rows)


def shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column, excluding missing-value sentinels."""
    return aggregate_per_column(
        df,
        df.columns,
        lambda column: expr(
            f"struct(count(*) - count({quote_identifier(column)}) AS nulls)"
        ),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type and non-null, null and sentinel counts, along with the table's shape."""
    dtypes = dict(df.dtypes)

    def describe_column(column: str) -> Column:
        return expr(f"""struct(
            {df.columns.index(column) + 1} AS ordinal,
            '{dtypes[column]}' AS data_type,
            count(*) AS row_count,
            {len(dtypes)} AS column_count,
            count({quote_identifier(column)}) AS non_null,
            {_missing_counts_sql(column, dtypes[column])})""")

    return aggregate_per_column(df, df.columns, describe_column)


def missingness_matrix(df: DataFrame, key: str, bucket_width: int) -> DataFrame:
    """Count nulls and missing-value sentinels per column, bucketed by ranges of an integer key."""
    if bucket_width < 1:
        raise ValueError("bucket_width must be at least 1")
    dtypes = dict(df.dtypes)
    # Use integer division, as a double cannot represent every 64-bit key. div truncates, so adjust it to floor.
    bucket = expr(
        f"{quote_identifier(key)} div {bucket_width} - if({quote_identifier(key)} % {bucket_width} < 0, 1, 0)"
    )
    return aggregate_per_column(
        df.withColumn("row_bucket", bucket),
        df.columns,
        lambda column: expr(
            f"struct(count(*) AS row_count, {_missing_counts_sql(column, dtypes[column])})"
        ),
        by=["row_bucket"],
    )


def _missing_counts_sql(column: str, data_type: str) -> str:
    sentinel_count = (
        f"count_if({quote_identifier(column)} = r'{MISSING_MARKER}')"
        if data_type == "string"
        else "0L"
    )
    return f"count(*) - count({quote_identifier(column)}) AS nulls, {sentinel_count} AS sentinels"


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count the values matching each candidate type."""
    columns = text_columns(df)
    kinds_df = df.select([value_kind(column).alias(column) for column in columns])
    return aggregate_per_column(kinds_df, columns, count_kinds).withColumn(
        "inferred_type", inferred_type()
    )


def count_kinds(column: str) -> Column:
    """Aggregate a column of ``value_kind`` flags into a struct with one count per kind."""
    counts = (
        f"count_if({quote_identifier(column)} = {flag}) AS {kind}"
        for kind, flag in _VALUE_KINDS.items()
    )
    return expr(f"struct({', '.join(counts)})")


def inferred_type() -> Column:
    """Return the narrowest compatible type. Expects the fields of ``count_kinds`` as columns."""
    return expr("""
        CASE
            WHEN others > 0 OR integers + decimals + dates = 0 THEN 'string'
            WHEN decimals + dates = 0 THEN 'bigint'
            WHEN dates = 0 THEN 'double'
            WHEN integers + decimals = 0 THEN 'date'
            ELSE 'string'
        END""")


def kinds_present(bitmask_col: str) -> dict[str, Column]:
    """Unpack the bitwise OR of a column's ``value_kind`` flags into the columns that ``inferred_type`` expects."""
    return {
        kind: col(bitmask_col).bitwiseAND(flag) for kind, flag in _VALUE_KINDS.items()
    }


def value_kind(column: str) -> Column:
    """Classify a string as missing, integer, decimal, date or other, and return the matching bit flag."""
    text = quote_identifier(column)
    missing, integer, decimal, date, other = _VALUE_KINDS.values()
    return expr(rf"""
        CASE
            WHEN {text} IS NULL OR {text} IN ('', r'{MISSING_MARKER}') THEN {missing}
            WHEN {text} RLIKE r'^[+-]?\d{{1,18}}+\z' THEN {integer}
            WHEN {text} NOT RLIKE r'^[0-9.+-]++\z' THEN {other}
            WHEN {text} RLIKE r'^[+-]?\d+\.\d+\z' THEN {decimal}
            WHEN {text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z' AND try_cast({text} AS DATE) IS NOT NULL THEN {date}
            ELSE {other}
        END""")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column, ignoring nulls and NaN."""
    labels, value_dfs = [], []
    for table_name, df in tables.items():
        values_sql = ", ".join(
            f"nanvl(double({quote_identifier(column)}), NULL)" for column in df.columns
        )
        exploded_df = df.selectExpr(f"posexplode(array({values_sql}))")
        # Group by an integer column index, which hashes much faster than the table and column names.
        value_dfs.append(
            exploded_df.selectExpr(f"{len(labels)} + pos AS number", "col AS value")
        )
        labels += [
            {"table_name": table_name, "column_name": column} for column in df.columns
        ]
    # Add one null placeholder per column so that empty columns still appear in the output.
    placeholders_df = (
        value_dfs[0]
        .sparkSession.range(len(labels), numPartitions=1)
        .selectExpr("int(id) AS number", "NULL AS value")
    )
    summary_df = summarise_columns(
        union_all([*value_dfs, placeholders_df]), ["number"], _QUARTILES
    )
    label = get(
        typed_literal(labels, "array<struct<table_name: string, column_name: string>>"),
        "number",
    )
    return summary_df.select(inline(array(label)), "*").drop("number")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Run ``describe_tables`` on the given columns of one DataFrame, defaulting to all numeric columns."""
    selected_df = df.select(
        [quote_identifier(column) for column in columns or numeric_columns(df)]
    )
    return describe_tables({"": selected_df}).drop("table_name")
