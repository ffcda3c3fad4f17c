"""Exact quantiles for groups of any size. Spark's built-in ``percentile`` buffers a whole group in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide

from lapledger.operators.frames import join_null_safe
from lapledger.operators.ordering import preceding_row_count
from lapledger.operators.skew import join_aggregate

# Groups with more rows than this are binned rather than sorted in a single task.
MAX_SORTED_ROWS = 100_000

# Histogram bins per natural-log unit. Adjacent bins are about 0.0015% apart.
_BINS_PER_LOG_UNIT = 65_536
_BIN_SQL = f"floor(sign(_value) * log1p(abs(_value)) * {_BINS_PER_LOG_UNIT})"


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per entry in ``probabilities``.

    Small groups are sorted directly. Large groups are first counted in a fine-grained histogram, and only the bins
    that contain a quantile position are sorted. Nulls and NaN are ignored. ``weight`` names an optional column of
    frequency weights. The input is scanned several times.
    """
    values_df = rows.selectExpr(
        *group_cols, f"double({value_col}) AS _value", f"bigint({weight or 1}) AS _rows"
    )
    values_df = values_df.dropna(subset=["_value"])
    positions = _quantile_positions(probabilities)
    large_groups_df = (
        rows.groupBy(*group_cols)
        .count()
        .filter(f"count > {MAX_SORTED_ROWS}")
        .drop("count")
    )
    cumulative_df = _with_cumulative_counts(
        join_null_safe(values_df, large_groups_df, group_cols, "anti"),
        group_cols,
        "_value",
    ).unionByName(
        _cumulative_counts_in_quantile_bins(
            join_null_safe(values_df, large_groups_df, group_cols, "semi"),
            group_cols,
            positions.values(),
        )
    )
    quantiles = [
        _interpolate_at(position).alias(name) for name, position in positions.items()
    ]
    return cumulative_df.groupBy(*group_cols, "_total").agg(*quantiles).drop("_total")


def summarise_columns(
    values_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles of ``value``, grouped by ``group_cols``.

    The input is scanned once and aggregated to value counts, which give each group's mean and quantile bins. These
    are broadcast-joined back to the value counts, reusing the same shuffle, to compute the remaining statistics.
    """
    positions = _quantile_positions(probabilities)
    counts_df = values_df.groupBy(*group_cols, expr("value AS _value")).agg(
        expr("count(value) AS _rows")
    )
    bins_df = counts_df.groupBy(*group_cols, expr(f"{_BIN_SQL} AS _band")).agg(
        expr("sum(_rows) AS _rows"), expr("sum(_value * _rows) AS _sum")
    )
    mean = try_divide(F.sum("_sum").over(Window.partitionBy(*group_cols)), "_total")
    bins_df = _with_cumulative_counts(bins_df, group_cols, "_band").withColumn(
        "mean", mean
    )
    quantile_bins = bins_df.filter(
        f"_total = 0 OR {_covers_any_position(positions.values())}"
    ).groupBy(*group_cols, "_total", "mean")
    group_stats_df = quantile_bins.agg(
        expr(
            "map_from_entries(collect_list(struct(nvl(_band, 0), _before))) AS _wanted"
        )
    )
    joined_df = join_null_safe(
        counts_df, broadcast(group_stats_df), group_cols
    ).withColumn("_before", expr(f"_wanted[{_BIN_SQL}]"))
    # Collapse all values outside the quantile bins into one row per group.
    candidate_value = expr("nvl2(_before, _value, NULL) AS _kept")
    collapsed_df = joined_df.groupBy(
        *group_cols, "_total", "mean", "_before", candidate_value
    ).agg(
        expr("sum(_rows) AS _rows"),
        expr("sum(_rows * pow(_value - mean, 2)) AS _squares"),
        expr("min(_value) AS _min"),
        expr("max(_value) AS _max"),
    )
    preceding_count = col("_before") + preceding_row_count(
        Window.partitionBy(*group_cols, "_before").orderBy("_kept")
    )
    grouped = collapsed_df.withColumns(
        {"_before": preceding_count, "_value": col("_kept")}
    ).groupBy(*group_cols, "_total", "mean")
    return grouped.agg(
        expr("sqrt(try_divide(sum(_squares), _total - 1)) AS stddev"),
        expr("min(_min) AS min_value"),
        *(
            _interpolate_at(position).alias(name)
            for name, position in positions.items()
        ),
        expr("max(_max) AS max_value"),
    ).withColumnRenamed("_total", "value_count")


def _quantile_positions(probabilities: Mapping[str, float]) -> dict[str, str]:
    return {
        name: f"double({probability}) * (_total - 1)"
        for name, probability in probabilities.items()
    }


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add the count of preceding rows in the group (``_before``) and the group's row count (``_total``)."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_before": preceding_row_count(window),
            "_total": F.sum("_rows").over(unbounded_window),
        }
    )


def _cumulative_counts_in_quantile_bins(
    values_df: DataFrame, group_cols: Sequence[str], places: Iterable[str]
) -> DataFrame:
    bin_key = [*group_cols, "_band"]
    values_df = values_df.withColumn("_band", expr(_BIN_SQL))
    bins_df = values_df.groupBy(bin_key).agg(expr("sum(_rows) AS _rows"))
    quantile_bins_df = _with_cumulative_counts(bins_df, group_cols, "_band").filter(
        _covers_any_position(places)
    )
    return (
        join_aggregate(values_df, quantile_bins_df.drop("_rows"), bin_key)
        .groupBy(*bin_key, "_before", "_total", "_value")
        .agg(expr("sum(_rows) AS _rows"))
        .withColumn(
            "_before",
            col("_before")
            + preceding_row_count(Window.partitionBy(bin_key).orderBy("_value")),
        )
        .drop("_band")
    )


def _covers_position(position: str) -> str:
    return f"({position} >= _before AND {position} < _before + _rows)"


def _covers_any_position(places: Iterable[str]) -> str:
    return " OR ".join(
        _covers_position(f"{rounding}({position})")
        for position in places
        for rounding in ("floor", "ceil")
    )


def _interpolate_at(position: str) -> Column:
    low, high = (
        f"max(if({_covers_position(f'{rounding}({position})')}, _value, NULL))"
        for rounding in ("floor", "ceil")
    )
    return expr(
        f"if({low} = {high}, {low}, {low} + ({position} - floor({position})) * ({high} - {low}))"
    )
