"""Row indexes, ranks and consecutive-run ids that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from lapledger.functions.values import typed_literal
from lapledger.operators.skew import with_preaggregated_windows
from lapledger.runtime import checkpoint, materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Prepend a contiguous 0-based index column that follows the current row order."""
    return index_stable_rows(checkpoint(df), index_col)


def index_stable_rows(stable_df: DataFrame, index_col: str) -> DataFrame:
    """Index a DataFrame with deterministic partitioning and row order, such as a cached file scan.

    Each partition's indexes are offset by the total row count of the preceding partitions.
    """
    sizes = dict(stable_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    offset = get(typed_literal(list(offsets), "array<bigint>"), spark_partition_id())
    return stable_df.select((offset + row_index_in_partition()).alias(index_col), "*")


def with_sorted_index(
    df: DataFrame, order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Sort the rows and add an index. Rows that tie on ``order_cols`` get consecutive indexes."""
    # Break ties by source partition so that heavily duplicated sort keys do not skew a single task.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_cols, "_origin"
    )
    return with_row_index(sorted_df.drop("_origin"), index_col)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank within a group of any size. Ties share a rank, as with SQL's ``rank()``."""
    window = Window.partitionBy(*group_cols).orderBy(
        *map(desc if descending else asc, order_cols)
    )
    rank = (preceding_row_count(window) + 1).cast("int")
    # Materialize first: floating-point sums can change on recomputation and would then fail to join to their rank.
    stable_df = materialize(df.withColumn("_rows", lit(1)))
    return with_preaggregated_windows(
        stable_df, [*group_cols, *order_cols], "_rows", {rank_col: rank}
    ).drop("_rows")


def consecutive_run_id(group_cols: Sequence[str], sequence_col: str) -> Column:
    """Return a gaps-and-islands id per run of consecutive ``sequence_col`` values, which must be unique per group."""
    return col(sequence_col).cast("bigint") - row_number().over(
        Window.partitionBy(*group_cols).orderBy(sequence_col)
    )


def preceding_row_count(window: WindowSpec) -> Column:
    """Return the running sum of ``_rows`` over an ordered window, excluding the current row."""
    return coalesce(
        F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
