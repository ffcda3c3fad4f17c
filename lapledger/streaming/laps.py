"""Streaming jobs for the lap feed, which may contain duplicate, late and out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from lapledger.functions.values import packed_sort_key
from lapledger.operators.integrity import flag_orphans, find_orphan_ids
from lapledger.runtime import Scratch, run_concurrently
from lapledger.schemas import CAR_KEY, LAP_KEY, OPERATIONAL, WAREHOUSE, TableSpec
from lapledger.sources.store import TableStore
from lapledger.sources.tables import Tables
from lapledger.streaming.feeds import StreamTarget
from lapledger.warehouse.facts import to_lap_fact_schema

LAP_FACT = WAREHOUSE["fact_lap_times"]
ORPHAN_LAPS = OPERATIONAL["lap_times"].quarantine

# One row per car and block of 64 laps. ``seen`` is a bitmask of the laps already counted in the block.
BOARD = TableSpec.of(
    "race_board",
    "raceid bigint, driverid bigint, block int, seen bigint, laps_seen bigint, last_lap int, "
    "last_position int, best_ms int, best_lap int, total_ms bigint",
    *CAR_KEY,
    "block",
    bucket_by="raceid",
)


def ingest_laps(
    laps: DataFrame, parents: Tables, target: StreamTarget
) -> StreamingQuery:
    """Append new laps to the lap fact table and quarantine laps with an unknown race or driver.

    Laps are deduplicated against the fact table itself, so the job can also pick up after a bulk load.
    """
    store, key = target.store, list(LAP_FACT.key)
    store.create(LAP_FACT, ORPHAN_LAPS)

    def append_new_laps(batch: DataFrame, valid_laps: DataFrame) -> None:
        existing = store.read(LAP_FACT.name, near=to_lap_fact_schema(batch))
        store.append(
            LAP_FACT,
            to_lap_fact_schema(valid_laps)
            .dropDuplicates(key)
            .join(existing, key, "anti"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(store.spark) as scratch:
            flagged = flag_orphans(
                batch,
                find_orphan_ids(batch, OPERATIONAL["lap_times"], parents, scratch),
            )
            orphans = flagged.filter("unknown_parents IS NOT NULL").selectExpr(
                *batch.columns,
                "'lap_times' AS table_name",
                "'orphan' AS reason",
                "unknown_parents AS detail",
            )
            run_concurrently(
                store.spark,
                lambda: append_new_laps(
                    batch, flagged.filter("unknown_parents IS NULL")
                ),
                lambda: target.append_once(ORPHAN_LAPS, orphans, batch_id),
            )

    return target.start(laps, process_batch)


def maintain_race_board(laps: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each car's lap count, latest position and best time. Read the result with ``race_board``.

    The board tracks counted laps in a bitmask. Duplicate laps and replayed batches therefore have no effect,
    and no lap history is stored or read.
    """
    store, key = target.store, list(BOARD.key)
    store.create(BOARD)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        incoming = _as_board_rows(batch).dropDuplicates([*key, "seen"])
        existing = store.read(BOARD.name, near=batch)
        new_laps = (
            incoming.join(existing.selectExpr(*key, "seen AS counted"), key, "left")
            .filter("coalesce(seen & counted, 0) = 0")
            .drop("counted")
        )
        affected_rows = existing.join(batch.select(CAR_KEY).distinct(), CAR_KEY, "semi")
        store.upsert(
            BOARD, _aggregate_board_rows(new_laps.unionByName(affected_rows), key)
        )

    return target.start(
        laps.select(*LAP_KEY, "position", "milliseconds"), process_batch
    )


def race_board(store: TableStore) -> DataFrame:
    """Return the timing board, aggregated to one row per car."""
    return _aggregate_board_rows(store.read(BOARD.name), CAR_KEY).drop("seen")


def _as_board_rows(laps: DataFrame) -> DataFrame:
    """Convert each lap to a single-lap partial aggregate in the board schema."""
    return laps.selectExpr(
        *CAR_KEY,
        "shiftright(lap, 6) AS block",
        "shiftleft(1L, lap & 63) AS seen",
        "1L AS laps_seen",
        "lap AS last_lap",
        "position AS last_position",
        "if(milliseconds > 0, milliseconds, NULL) AS best_ms",
        "lap AS best_lap",
        "if(milliseconds > 0, bigint(milliseconds), NULL) AS total_ms",
    )


def _aggregate_board_rows(board_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by ``key``. Rows in the same group must cover disjoint laps."""
    return board_rows.groupBy(*key).agg(
        bit_or("seen").alias("seen"),
        F.sum("laps_seen").alias("laps_seen"),
        F.max("last_lap").alias("last_lap"),
        max_by("last_position", "last_lap").alias("last_position"),
        F.min("best_ms").alias("best_ms"),
        min_by("best_lap", packed_sort_key("best_ms", "best_lap")).alias("best_lap"),
        F.sum("total_ms").alias("total_ms"),
    )
