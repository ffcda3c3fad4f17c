"""Aggregations and joins that tolerate heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.frames import join_null_safe


def join_aggregate(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping key, keeping the join eligible for AQE skew handling.

    AQE splits a skewed partition only if the join shares its shuffle with no other operator, and a plain join would
    reuse the aggregate's shuffle. A null-safe condition forces a separate one. As a result, null keys match.
    """
    return join_null_safe(df, aggregated_df, join_keys, how)


def with_aggregates(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to each row without moving an entire group into a single task.

    The input is scanned twice and must be deterministic.
    """
    return join_aggregate(
        df,
        df.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        group_cols,
    )


def with_preaggregated_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    weight_col: str,
    window_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add window columns that depend only on ``group_cols`` and on sums of ``weight_col``.

    The windows run over one pre-aggregated row per distinct ``group_cols`` key, and the result is joined back.
    Window partition size therefore scales with the number of distinct keys rather than the row count. The input is
    scanned twice and must be deterministic.
    """
    aggregated_df = df.groupBy(*group_cols).agg(F.sum(weight_col).alias(weight_col))
    return join_aggregate(
        df, aggregated_df.withColumns(dict(window_exprs)).drop(weight_col), group_cols
    )
