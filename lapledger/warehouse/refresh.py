"""Refresh fact tables incrementally. All merges are idempotent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    equal_null,
    every,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from lapledger.operators.frames import join_null_safe
from lapledger.operators.integrity import has_null
from lapledger.operators.pruning import scan_filter
from lapledger.operators.skew import join_aggregate
from lapledger.runtime import Scratch, materialize, run_concurrently
from lapledger.schemas import CAR_KEY, WAREHOUSE, TableSpec
from lapledger.sources.store import TableStore
from lapledger.sources.tables import Tables
from lapledger.warehouse.build import all_rows
from lapledger.warehouse.facts import fact_race_results

RACE_FACT = WAREHOUSE["fact_race_results"]

CURRENT_STANDINGS = TableSpec.of(
    "current_driver_standings",
    "race_id bigint, driver_id bigint, points double, position int, wins int, source_id bigint",
    "race_id",
    "driver_id",
    bucket_by="race_id",
)

# A result has one fact row per distinct qualifying position.
_FACT_ROW_KEY = ["race_result_id", "qualifying_position"]


def merge_late_rows(
    warehouse: TableStore,
    source: Tables,
    late_results: DataFrame,
    late_pit_stops: DataFrame,
) -> DataFrame:
    """Merge late-arriving results and pit stops into the race fact table.

    ``source`` must already include the late rows. Only fact rows for late results and for cars with a late stop are
    recomputed from ``source``, leaving the fact table and its quarantine identical to a full rebuild. Returns the
    changed rows with their action (``inserted`` or ``updated``), previous pit-stop count and new totals.
    """
    results_with_late_stops = _filter_to_matching_cars(
        source.results, late_pit_stops
    ).join(late_results, "resultid", "anti")
    warehouse.create(RACE_FACT, RACE_FACT.quarantine)
    with Scratch(warehouse.spark) as scratch:
        results = scratch.save(late_results.unionByName(results_with_late_stops))
        affected = source.replacing(
            results=results,
            qualifying=_filter_to_matching_cars(source.qualifying, results),
            pit_stops=_filter_to_matching_cars(source.pit_stops, results),
        )
        existing = all_rows(
            warehouse, RACE_FACT, near=results.selectExpr("raceid AS race_id")
        )
        changes = materialize(_changed_rows(fact_race_results(affected), existing))

    valid_rows = changes.filter("NOT shared").select(*RACE_FACT.columns)
    duplicate_key_rows = changes.filter("shared").selectExpr(
        *RACE_FACT.columns,
        f"'{RACE_FACT.name}' AS table_name",
        "'repeated_key' AS reason",
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(RACE_FACT, valid_rows),
        lambda: warehouse.upsert(
            RACE_FACT.quarantine, duplicate_key_rows, RACE_FACT.key
        ),
    )
    return changes.select(
        *_FACT_ROW_KEY,
        when(isnull("previous_pit_stops"), "inserted")
        .otherwise("updated")
        .alias("action"),
        "previous_pit_stops",
        "pit_stops",
        "total_pit_stop_duration",
    )


def _changed_rows(computed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return all computed rows for new or changed results. ``shared`` flags results with multiple rows."""
    row_struct = struct(*RACE_FACT.columns)
    result_window = Window.partitionBy("race_result_id")
    return (
        join_null_safe(
            computed,
            existing.select(*_FACT_ROW_KEY, row_struct.alias("before")),
            _FACT_ROW_KEY,
            "left",
        )
        .select(
            *RACE_FACT.columns,
            expr("before.pit_stops AS previous_pit_stops"),
            (count("*").over(result_window) > 1).alias("shared"),
            every(equal_null(row_struct, "before"))
            .over(result_window)
            .alias("unchanged"),
        )
        .filter("NOT unchanged")
    )


def _filter_to_matching_cars(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    pruned = df.filter(scan_filter(reference_df, "raceid"))
    return join_aggregate(
        pruned, reference_df.select(CAR_KEY).dropna().distinct(), CAR_KEY, "semi"
    )


def merge_driver_standings(warehouse: TableStore, batch: DataFrame) -> int:
    """Upsert the latest published standing per race and driver, and return the number of changed rows.

    The record with the highest source ID replaces the entire row, regardless of batch order. Rows with a null race
    or driver ID are quarantined.
    """
    spec = CURRENT_STANDINGS
    key = list(CURRENT_STANDINGS.key)
    warehouse.create(spec, spec.quarantine)
    standings = batch.select(
        "raceid", "driverid", "points", "position", "wins", "driverstandingsid"
    ).toDF(*spec.columns)

    def quarantine_null_keys() -> int:
        null_key_rows = standings.filter(has_null(key)).join(
            warehouse.read(spec.quarantine.name), "source_id", "anti"
        )
        quarantine_rows = null_key_rows.withColumns(
            {"table_name": lit(spec.name), "reason": lit("null_key")}
        )
        return warehouse.append(spec.quarantine, quarantine_rows)

    def upsert_latest() -> int:
        agg_exprs = [
            max_by(column, "source_id").alias(column)
            for column in spec.columns
            if column not in key
        ]
        latest = standings.dropna(subset=key).groupBy(key).agg(*agg_exprs)
        existing = warehouse.read(spec.name, near=standings).selectExpr(
            *key, "source_id AS stored_id"
        )
        updates = latest.join(existing, key, "left").filter(
            "stored_id IS NULL OR source_id > stored_id"
        )
        return warehouse.upsert(spec, updates.drop("stored_id"))

    _, change_count = run_concurrently(
        warehouse.spark, quarantine_null_keys, upsert_latest
    )
    return change_count
