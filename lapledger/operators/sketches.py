"""Approximate profiles for the largest tables. Each uses one scan and fixed memory, and shuffles only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline

from lapledger.functions.parsing import quote_identifier
from lapledger.operators.profiling import aggregate_per_column

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_LOG2_REGISTERS = 15

# A frequent-items sketch with k counters has an error below 4/k of the row count. Using 50 counters per
# potentially frequent value keeps the error under a tenth of the requested frequency threshold.
_COUNTERS_PER_VALUE = 50


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def estimate_distinct(column: str) -> Column:
        quoted_col = quote_identifier(column)
        sketch_sql = f"hll_sketch_agg(if({quoted_col} IS NULL, NULL, xxhash64({quoted_col})), {_LOG2_REGISTERS})"
        return expr(
            f"struct(count({quoted_col}) AS non_null, hll_sketch_estimate({sketch_sql}) AS distinct_estimate)"
        )

    return aggregate_per_column(df, df.columns, estimate_distinct)


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each column's frequent values (heavy hitters) as strings, with estimated counts.

    Includes every value that makes up at least ``share`` of the column's non-null values, and none below half that.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    num_counters = math.ceil(_COUNTERS_PER_VALUE / share)
    top_k = math.ceil(2 / share) + 1

    def estimate_top_k(column: str) -> Column:
        top_k_sql = f"approx_top_k({quote_identifier(column)}, {top_k}, {num_counters})"
        cast_sql = f"CAST({top_k_sql} AS ARRAY<STRUCT<value: STRING, estimated_count: BIGINT>>)"
        return expr(
            f"struct({cast_sql} AS top, count({quote_identifier(column)}) AS non_null)"
        )

    return (
        aggregate_per_column(df, columns, estimate_top_k)
        .select("column_name", inline("top"), "non_null")
        .filter(
            col("value").isNotNull()
            & (col("estimated_count") >= 0.75 * share * col("non_null"))
        )
    )
