"""First-wins conflict resolution across multiple unique constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, struct, when

from lapledger.operators.frames import union_all
from lapledger.operators.graph import connected_components
from lapledger.operators.skew import with_aggregates
from lapledger.runtime import Scratch

# Rows evaluated sequentially per conflict group and pass. Up to this size, Spark applies the limit before the shuffle.
_CANDIDATES_PER_PASS = 1000


def resolve_unique_conflicts(
    candidates_df: DataFrame, order: str, unique: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the rows that sequential inserts would accept under a unique constraint on each ``unique`` column.

    ``order`` identifies a row and sets its insert order. Rejected rows do not block later ones, so keeping the first
    row per value is not enough. Each pass accepts the pending rows that are earliest for all their values and rejects
    those that conflict with them. Conflict-free rows resolve immediately, and a hot key costs one aggregated row.

    A chain of conflicts would advance only one link per pass. When a pass fails to halve the pending rows, the
    earliest rows of each conflict group are therefore evaluated sequentially, with all groups running in parallel.
    """
    accepted_dfs = []

    def accept_and_prune(
        waiting: DataFrame, accepted_df: DataFrame
    ) -> tuple[DataFrame, int]:
        accepted_dfs.append(scratch.save(accepted_df))
        for column in unique:
            waiting = waiting.join(accepted_dfs[-1], column, "anti")
        waiting, metrics = scratch.save_measured(waiting)
        return waiting, metrics["rows"]

    waiting = candidates_df.select(order, *unique)
    waiting, remaining_count = accept_and_prune(
        waiting, _first_in_all_lines(waiting, order, unique)
    )
    while previous_count := remaining_count:
        waiting, remaining_count = accept_and_prune(
            waiting, _first_in_all_lines(waiting, order, unique)
        )
        if 2 * remaining_count > previous_count:
            if "_group" not in waiting.columns:
                waiting = _with_conflict_groups(waiting, order, unique, scratch)
            waiting, remaining_count = accept_and_prune(
                waiting, _accept_in_order(waiting, order, unique)
            )
    return union_all(accepted_dfs)


def _first_in_all_lines(
    waiting: DataFrame, order: str, unique: Sequence[str]
) -> DataFrame:
    return (
        waiting.unpivot(order, list(unique), "_column", "_value")
        .groupBy("_column", "_value")
        .agg(F.min(order).alias(order))
        .groupBy(order)
        .agg(
            *(
                F.max(when(col("_column") == column, col("_value"))).alias(column)
                for column in unique
            )
        )
        .dropna()
    )


def _with_conflict_groups(
    waiting: DataFrame, order: str, unique: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add ``_group``, the connected component id of rows linked by shared values in the ``unique`` columns."""
    unpivoted_df = waiting.unpivot(order, list(unique), "_column", "_value")
    edges_df = with_aggregates(
        unpivoted_df, ["_column", "_value"], {"_first": F.min(order)}
    ).select(order, "_first")
    components_df = connected_components(edges_df, scratch).toDF(order, "_group")
    return waiting.join(components_df, order, "left").withColumn(
        "_group", coalesce("_group", order)
    )


def _accept_in_order(
    waiting: DataFrame, order: str, unique: Sequence[str]
) -> DataFrame:
    """Greedily accept non-conflicting rows among the earliest of each group. Later rows cannot affect the result."""
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy(order))
    earliest_df = waiting.withColumn("_turn", row_number).filter(
        f"_turn <= {_CANDIDATES_PER_PASS}"
    )
    queues_df = earliest_df.groupBy("_group").agg(
        sort_array(collect_list(struct(order, *unique))).alias("queue")
    )
    conflict_sql = " OR ".join(
        f"array_contains(won.{column}, claim.{column})" for column in unique
    )
    reducer_sql = f"(won, claim) -> if({conflict_sql}, won, array_append(won, claim))"
    return queues_df.selectExpr(
        f"inline(aggregate(queue, slice(queue, 1, 0), {reducer_sql}))"
    )
