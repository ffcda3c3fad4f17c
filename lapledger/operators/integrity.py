"""Data quality checks for SQL-style constraints: primary keys, foreign keys and column types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    create_map,
    expr,
    length,
    lit,
    struct,
    when,
)

from lapledger.functions.parsing import is_missing, is_unparseable, quote_identifier
from lapledger.functions.values import concat_non_null
from lapledger.operators.cleaning import text_columns
from lapledger.operators.frames import union_with_table_name, union_all
from lapledger.operators.profiling import aggregate_per_column
from lapledger.operators.skew import join_aggregate
from lapledger.runtime import Scratch
from lapledger.schemas import MAX_TEXT_LENGTH, OPERATIONAL, PARENT_TABLES, TableSpec
from lapledger.sources.tables import Tables


def has_null(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(f"{quote_identifier(column)} IS NULL" for column in columns)
        or "false"
    )


def is_too_long(*columns: str) -> Column:
    """Return true where any of the string columns exceeds the operational tables' maximum length."""
    conditions = (
        f"coalesce(length({quote_identifier(column)}), 0) > {MAX_TEXT_LENGTH}"
        for column in columns
    )
    return expr(" OR ".join(conditions) or "false")


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null (``null_key``) or are duplicated (``repeated_key``), with row counts."""
    problem = when(has_null(key), "null_key").when(expr("count > 1"), "repeated_key")
    return (
        df.groupBy(*key)
        .count()
        .select(*key, problem.alias("problem"), expr("count AS row_count"))
        .filter("problem IS NOT NULL")
    )


def find_foreign_key_violations(
    children: Mapping[str, DataFrame], parents: Tables
) -> DataFrame:
    """Return the foreign-key values in operational tables that have no parent row. Nulls are allowed.

    Each child table is scanned once and aggregated to distinct ids before the join, so hot keys cause no skew.
    """
    foreign_keys = {name: list(OPERATIONAL[name].foreign_keys) for name in children}
    child_ids_df = union_with_table_name(
        {
            name: children[name].unpivot([], foreign_keys[name], "column_name", "id")
            for name in children
        }
    )
    columns = sorted({column for name in children for column in foreign_keys[name]})
    parent_ids_df = union_all(
        parents[PARENT_TABLES[column]].selectExpr(
            f"'{column}' AS column_name", f"{column} AS id"
        )
        for column in columns
    )
    parent_table_map = create_map(
        *(lit(name) for pair in PARENT_TABLES.items() for name in pair)
    )
    return (
        child_ids_df.dropna()
        .groupBy("table_name", "column_name", "id")
        .count()
        .join(parent_ids_df, ["column_name", "id"], "anti")
        .select(
            "table_name",
            "column_name",
            "id",
            parent_table_map[col("column_name")],
            "count",
        )
        .toDF("table_name", "column_name", "missing_id", "parent_table", "row_count")
    )


def find_orphan_ids(
    df: DataFrame, spec: TableSpec, parents: Tables, scratch: Scratch
) -> dict[str, DataFrame]:
    """Save ids with no parent row to scratch storage and return one DataFrame per violated foreign key."""
    if not spec.foreign_keys:
        return {}
    violations_df, metrics = scratch.save_measured(
        find_foreign_key_violations({spec.name: df}, parents),
        broken=collect_set("column_name"),
    )
    return {
        column: violations_df.filter(f"column_name = '{column}'").selectExpr(
            f"missing_id AS {column}"
        )
        for column in spec.foreign_keys
        if column in metrics["broken"]
    }


def flag_orphans(df: DataFrame, orphan_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``unknown_parents``, listing the columns whose value is in ``orphan_ids``, or null if there are none.

    Orphan ids are usually few enough for Spark to broadcast, which avoids a shuffle per foreign key.
    """
    flagged_df = df
    for column, ids_df in orphan_ids.items():
        flagged_df = join_aggregate(
            flagged_df,
            ids_df.withColumn(f"_{column}", lit(f"unknown {column}")),
            [column],
            "left",
        )
    return flagged_df.select(
        *df.columns,
        concat_non_null(*(f"_{column}" for column in orphan_ids)).alias(
            "unknown_parents"
        ),
    )


def count_type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """For each string column, count the non-missing values and those that violate the declared type."""

    def type_check_stats(column: str) -> Column:
        declared_type = spec.columns[column]
        is_present = ~is_missing(column)
        return struct(
            lit(
                f"varchar({MAX_TEXT_LENGTH})"
                if declared_type == "string"
                else declared_type
            ),
            count_if(is_present),
            count_if(
                is_too_long(column)
                if declared_type == "string"
                else is_unparseable(column, declared_type)
            ),
            F.max(when(is_present, length(quote_identifier(column)))),
        )

    columns = [column for column in text_columns(df) if column in spec.columns]
    return aggregate_per_column(df, columns, type_check_stats).toDF(
        "column_name", "declared_type", "checked", "violations", "max_length"
    )
