"""Lap-by-lap race analytics and pace comparisons across races.

Lap times are the largest table and can be heavily skewed by driver or race. Work is partitioned more finely than
by race, and cross-race analyses pre-aggregate their input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    lag,
    max_by,
    median,
    min_by,
    percentile_approx,
    row_number,
    struct,
)

from lapledger.analytics.common import join_race_columns
from lapledger.functions.values import packed_sort_key
from lapledger.operators.ordering import consecutive_run_id
from lapledger.operators.quantiles import MAX_SORTED_ROWS, exact_quantiles
from lapledger.operators.skew import with_aggregates
from lapledger.operators.spreading import repartition_by_size
from lapledger.runtime import Scratch, materialize
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables

_SLICE_MS = 60_000
# Caps the broadcast size. Races beyond the cap hold under 1/100,000 of all laps each and are sorted without bucketing.
_MAX_SKEWED_RACES = 100_000
_LAP_QUANTILES = {"p25_ms": 0.25, "p50_ms": 0.5, "p75_ms": 0.75, "p99_ms": 0.99}


def _timed_laps(tables: Tables) -> DataFrame:
    """Return laps with a positive time, without deduplicating."""
    return tables.lap_times.filter("milliseconds > 0").select(*LAP_KEY, "milliseconds")


def _skewed_race_bucket_widths(laps: DataFrame) -> DataFrame:
    """Return a bucket width (``slice_ms``) for each race too large for one task. Larger races get narrower buckets."""
    skewed_races = laps.groupBy("raceid").count().filter(f"count > {MAX_SORTED_ROWS}")
    largest_races = skewed_races.orderBy(desc("count"), "raceid").limit(
        _MAX_SKEWED_RACES
    )
    return broadcast(
        largest_races.selectExpr(
            "raceid", f"1 + {_SLICE_MS * MAX_SORTED_ROWS} div count AS slice_ms"
        )
    )


def lap_gaps(tables: Tables) -> DataFrame:
    """Compute each lap's elapsed time and gaps to the leader and the car ahead, using only lap times.

    A car's elapsed time is unknown after a missing lap, so its later laps are excluded.

    To handle skew, the cars on each lap of a race are sorted within elapsed-time buckets (``slice``) rather than in
    one task. An unskewed race has one bucket. Each bucket after the first starts with a boundary row that carries
    the leader's time and represents the last car of the previous bucket.
    """
    car_window = (
        Window.partitionBy(*CAR_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    laps = _timed_laps(tables).filter("lap >= 1")
    elapsed_times = (
        repartition_by_size(laps, CAR_KEY)
        .distinct()
        .withColumns(
            {
                "elapsed_ms": F.sum("milliseconds").over(car_window),
                "laps": count("*").over(car_window),
            }
        )
        .filter("laps = lap")
        .join(_skewed_race_bucket_widths(laps), "raceid", "left")
        .selectExpr(*LAP_KEY, "elapsed_ms", "elapsed_ms div slice_ms AS slice")
    )
    lap_window = Window.partitionBy("raceid", "lap").orderBy("slice")
    # Pack elapsed time and driver id into one numeric sort key. A struct would prevent hash aggregation.
    sort_key = expr(f"CAST(elapsed_ms AS decimal(17)) * {2**64} + driverid")
    boundary_rows = (
        elapsed_times.filter("slice IS NOT NULL")
        .groupBy("raceid", "lap", "slice")
        .agg(
            F.min(F.min("elapsed_ms")).over(lap_window).alias("leader_ms"),
            lag(F.max("elapsed_ms")).over(lap_window).alias("last_ms"),
            lag(max_by("driverid", sort_key)).over(lap_window).alias("last_driver"),
        )
        .filter("last_ms IS NOT NULL")
        .withColumnsRenamed({"last_ms": "elapsed_ms", "last_driver": "driverid"})
    )
    bucket_window = Window.partitionBy("raceid", "lap", "slice").orderBy(
        "elapsed_ms", "driverid"
    )
    elapsed = col("elapsed_ms")
    leader_elapsed = first(coalesce("leader_ms", elapsed)).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    gap_columns = {
        "gap_to_leader_ms": elapsed - leader_elapsed,
        "ahead_driverid": lag("driverid").over(bucket_window),
        "gap_ahead_ms": elapsed - lag(elapsed).over(bucket_window),
    }
    combined = repartition_by_size(
        elapsed_times.unionByName(boundary_rows, allowMissingColumns=True),
        ["raceid", "lap", "slice"],
    )
    return (
        combined.withColumns(gap_columns)
        .filter("leader_ms IS NULL")
        .select(*LAP_KEY, "elapsed_ms", *gap_columns)
    )


def race_lead_spells(tables: Tables) -> DataFrame:
    """Return each run of consecutive laps led by a driver, and whether it lasted to the race's final lap."""
    distances = tables.lap_times.groupBy("raceid").agg(F.max("lap").alias("distance"))
    return (
        tables.lap_times.filter("position = 1")
        .select(LAP_KEY)
        .distinct()
        .withColumn("spell", consecutive_run_id(CAR_KEY, "lap"))
        .groupBy(*CAR_KEY, "spell")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            count("*").alias("laps_led"),
        )
        .join(distances, "raceid")
        .selectExpr(
            *CAR_KEY,
            "first_lap",
            "last_lap",
            "laps_led",
            "last_lap = distance AS to_the_end",
        )
    )


def driver_season_pace(tables: Tables) -> DataFrame:
    """Compute each driver's best and exact median ratio of lap time to race median lap time, per season."""
    laps_with_median = with_aggregates(
        _timed_laps(tables).distinct(),
        ["raceid"],
        {"median_ms": median("milliseconds")},
    )
    keys = ["year", "driverid"]
    with Scratch(laps_with_median.sparkSession) as scratch:
        ratios = scratch.save(
            join_race_columns(laps_with_median, tables, "year").selectExpr(
                *keys, "raceid", "milliseconds / median_ms AS ratio"
            )
        )
        totals = ratios.groupBy(keys).agg(
            count_distinct("raceid").alias("races"),
            count("*").alias("laps"),
            F.min("ratio").alias("best_ratio"),
        )
        return materialize(
            totals.join(
                exact_quantiles(ratios, keys, "ratio", {"median_ratio": 0.5}), keys
            )
        )


def _best_lap_per_car(tables: Tables) -> DataFrame:
    return (
        tables.lap_times.filter("milliseconds > 0")
        .groupBy(CAR_KEY)
        .agg(
            min_by("lap", packed_sort_key("milliseconds", "lap")).alias("lap"),
            F.min("milliseconds").alias("best_ms"),
        )
    )


def circuit_record_progression(tables: Tables) -> DataFrame:
    """Return each date a circuit's lap record was set, with the record lap and the previous record time."""
    prior_dates_window = (
        Window.partitionBy("circuitid")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_race_columns(_best_lap_per_car(tables), tables, "circuitid", "date")
        .groupBy("circuitid", "date")
        .agg(F.min(struct("best_ms", *LAP_KEY)).alias("fastest"))
        .select("circuitid", "date", "fastest.*")
        .withColumn("previous_ms", F.min("best_ms").over(prior_dates_window))
        .filter("previous_ms IS NULL OR best_ms < previous_ms")
        .selectExpr(
            "circuitid",
            "date AS race_date",
            *LAP_KEY,
            "best_ms AS record_ms",
            "previous_ms",
        )
    )


def fastest_laps_by_circuit(tables: Tables, places: int = 10) -> DataFrame:
    """Return the top ``places`` drivers at each circuit, ranked by their best lap.

    Spark applies the limit per partition before the shuffle, which avoids a full sort of a skewed circuit.
    """
    circuit_window = Window.partitionBy("circuitid").orderBy("best_ms", "driverid")
    return (
        join_race_columns(_best_lap_per_car(tables), tables, "circuitid")
        .groupBy("circuitid", "driverid")
        .agg(F.min(struct("best_ms", "raceid", "lap")).alias("fastest"))
        .select("circuitid", "driverid", "fastest.*")
        .select(
            "circuitid",
            row_number().over(circuit_window).alias("place"),
            "driverid",
            "raceid",
            "lap",
            "best_ms",
        )
        .filter(col("place") <= places)
    )


def approx_lap_quantiles(tables: Tables, relative_error: float = 0.001) -> DataFrame:
    """Compute each circuit's lap count and min, max and quantile times, with rank error at most ``relative_error``."""
    quantiles = percentile_approx(
        "milliseconds", list(_LAP_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        join_race_columns(
            tables.lap_times.filter("milliseconds > 0"), tables, "circuitid"
        )
        .groupBy("circuitid")
        .agg(
            count("*").alias("laps"),
            F.min("milliseconds").alias("min_ms"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAP_QUANTILES)
            ),
            F.max("milliseconds").alias("max_ms"),
        )
    )
