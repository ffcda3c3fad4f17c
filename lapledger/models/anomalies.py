"""Lap anomaly detection that separates timing faults from real on-track events.

A lap's expected time is the field's median time for that lap, scaled by the car's typical pace relative to the
field. This accounts for slow periods, which affect every car. The dispersion of normal laps and the typical pit
stop duration are estimated per circuit. All estimates use medians and quartiles, so they are robust to the faults
being detected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    median,
    percentile,
    when,
)

from lapledger.functions.parsing import duration_ms
from lapledger.operators.frames import join_null_safe
from lapledger.operators.quantiles import MAX_SORTED_ROWS
from lapledger.operators.skew import with_aggregates
from lapledger.operators.spreading import repartition_by_size
from lapledger.runtime import Scratch, write_with_metrics
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables

TIMING_FAULTS = (
    "no_time",
    "conflicting_times",
    "too_fast",
    "missed_crossing",
    "too_slow",
)

# Minimum sample size (cars per lap, or laps per car) for the median to be robust to a single fault.
_MIN_TIMED_CARS = 3

# Lower bound on dispersion, as a fraction of lap time, for when laps are too few or too uniform to estimate it.
_MIN_DISPERSION = 0.005

# Caps the broadcast size. Any race beyond this limit holds less than 1/100,000 of all laps.
_MAX_SKEWED_RACES = 100_000

_LAP_KIND_SQL = """
    CASE
        WHEN coalesce(milliseconds, 0) <= 0 THEN 'no_time'
        WHEN text_differs THEN 'conflicting_times'
        WHEN ln(milliseconds / least(expected_ms, usual_ms)) < -12 * scatter THEN 'too_fast'
        WHEN pitted AND (pit_ms IS NULL OR ratio < 1.8) THEN 'pit_lap'
        WHEN ratio < 1.8 AND expected_ms > 3 * usual_ms THEN 'suspension'
        WHEN ratio < 1.8 AND expected_ms > 1.15 * usual_ms THEN 'slow_period'
        WHEN ratio BETWEEN 1.8 AND 3.2 AND abs(ratio / round(ratio) - 1) < 4 * scatter THEN 'missed_crossing'
        WHEN ratio >= 1.8 AND witnessed AND kept_place THEN 'too_slow'
        WHEN ratio > 3 AND NOT witnessed THEN 'suspension'
        WHEN ratio > 1.25 AND NOT witnessed AND beside_slow_lap THEN 'slow_period'
        WHEN (milliseconds - expected_ms) / stop_ms BETWEEN 0.75 AND 1.4 THEN 'unrecorded_stop'
        WHEN score > 6 AND (witnessed OR lap > 1) THEN 'driver_error'
        ELSE 'normal'
    END"""


def classify_laps(tables: Tables, model_dir: str) -> DataFrame:
    """Return every lap with its ``expected_ms``, ``score`` (a robust z-score) and ``kind``.

    These kinds are flagged as a ``timing_fault``:

    - ``no_time``: the lap time is null or not positive.
    - ``conflicting_times``: the duration string does not match the milliseconds column.
    - ``too_fast``: the lap is implausibly fast for the car.
    - ``missed_crossing``: the time spans two or three laps, so a line crossing was not recorded.
    - ``too_slow``: the time is nearly two laps or more, but the car did not lose a position.

    The other kinds are real events: ``pit_lap``, ``unrecorded_stop``, ``slow_period``, ``suspension``,
    ``driver_error`` and ``normal``. Writes the per-circuit statistics (``norms``) and the result (``laps``) to
    ``model_dir``, which must be a new directory.
    """
    quartiles = "percentile_approx(if(pitted, NULL, ln(ratio)), array(0.25, 0.75), 200)"
    with Scratch(tables.lap_times.sparkSession) as scratch:
        # Add expected times and ratios after saving: they differ on every lap and compress poorly, unlike their inputs.
        laps = _with_expected_time_ratio(scratch.save(_build_lap_features(tables)))
        circuit_stats, _ = write_with_metrics(
            laps.groupBy("circuitid").agg(
                expr(
                    f"greatest(({quartiles}[1] - {quartiles}[0]) / 1.349, {_MIN_DISPERSION}) AS scatter"
                ),
                expr("percentile_approx(pit_ms, 0.5, 200) AS stop_ms"),
            ),
            f"{model_dir}/norms",
        )
        classified, _ = write_with_metrics(
            join_null_safe(laps, circuit_stats, ["circuitid"])
            .withColumn("score", expr("ln(ratio) / scatter"))
            .selectExpr(
                *LAP_KEY,
                "milliseconds",
                "expected_ms",
                "score",
                f"{_LAP_KIND_SQL} AS kind",
            )
            .withColumn("timing_fault", col("kind").isin(*TIMING_FAULTS)),
            f"{model_dir}/laps",
        )
    return classified


def _union_laps_and_stops(tables: Tables) -> DataFrame:
    """Union the lap time and pit stop rows.

    Each lap's parsed duration string is stored as ``text_excess``, its difference from the milliseconds column.
    The difference is usually 0, so it compresses well in a shuffle.
    """
    text_delta_ms = duration_ms("time") - expr("coalesce(milliseconds, 0L)")
    laps = tables.lap_times.select(
        *LAP_KEY,
        "position",
        "milliseconds",
        text_delta_ms.alias("text_excess"),
        lit(False).alias("pitted"),
    )
    stops = tables.pit_stops.dropna(subset=LAP_KEY).selectExpr(
        *LAP_KEY, "true AS pitted", "if(milliseconds > 0, milliseconds, NULL) AS pit_ms"
    )
    return laps.unionByName(stops, allowMissingColumns=True)


def _merge_laps_and_stops(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per recorded lap, including its pit stop if there was one."""
    rows = rows.withColumn(
        "text_ms", expr("text_excess + coalesce(milliseconds, 0L)")
    ).drop("text_excess")
    max_exprs = [
        expr(f"max({column}) AS {column}")
        for column in rows.columns
        if column not in LAP_KEY
    ]
    laps = (
        rows.groupBy(LAP_KEY)
        .agg(*max_exprs, expr("any(NOT pitted) AS recorded"))
        .filter("recorded")
    )
    return laps.withColumn(
        "clean_ms", expr("if(milliseconds > 0 AND NOT pitted, milliseconds, NULL)")
    )


def _with_car_context(laps: DataFrame) -> DataFrame:
    """Add per-car window features: adjacent lap values, typical pace and pace relative to the field."""
    car_window = Window.partitionBy(*CAR_KEY)
    ordered_window = car_window.orderBy("lap")
    return (
        laps.withColumn("witnessed", col("field_size") >= _MIN_TIMED_CARS)
        .withColumn("relative", expr("if(witnessed, clean_ms / field_ms, NULL)"))
        .withColumns(
            {
                "neighbour_ms": greatest(
                    lag("clean_ms").over(ordered_window),
                    lead("clean_ms").over(ordered_window),
                ),
                "previous_place": lag("position").over(ordered_window),
                "usual_ms": percentile("clean_ms", 0.25).over(car_window),
                "car_factor": when(
                    count("relative").over(car_window) >= _MIN_TIMED_CARS,
                    median("relative").over(car_window),
                ),
            }
        )
    )


def _with_race_context(rows: DataFrame, tables: Tables) -> DataFrame:
    """Merge laps with pit stops, then add per-lap field aggregates, per-car pace and the circuit ID.

    Regular races are partitioned by race, so the per-lap and per-car windows need no further shuffle. Skewed races,
    which have too many laps for one task, are partitioned by car and joined to per-lap aggregates. The two branches
    are unioned last, so that one skewed race does not force the extra shuffles on all the others.
    """
    field_aggs = {
        "field_ms": median("clean_ms"),
        "field_size": count("clean_ms"),
        "last_place": F.max("position"),
    }
    skewed_counts = (
        tables.lap_times.groupBy("raceid").count().filter(f"count > {MAX_SORTED_ROWS}")
    )
    skewed_races = broadcast(
        skewed_counts.orderBy(desc("count"), "raceid")
        .limit(_MAX_SKEWED_RACES)
        .select("raceid")
    )
    by_race = _merge_laps_and_stops(
        repartition_by_size(
            join_null_safe(rows, skewed_races, ["raceid"], "anti"), ["raceid"]
        )
    )
    by_car = _merge_laps_and_stops(
        repartition_by_size(
            join_null_safe(rows, skewed_races, ["raceid"], "semi"), CAR_KEY
        )
    )
    lap_window = Window.partitionBy("raceid", "lap")
    regular_laps = _with_car_context(
        by_race.withColumns(
            {name: agg.over(lap_window) for name, agg in field_aggs.items()}
        )
    )
    skewed_laps = _with_car_context(
        repartition_by_size(
            with_aggregates(by_car, ["raceid", "lap"], field_aggs), CAR_KEY
        )
    )
    circuits = tables.races.select("raceid", "circuitid")
    skewed_circuits = broadcast(circuits.join(skewed_races, "raceid", "semi"))
    return regular_laps.join(circuits, "raceid", "left").unionByName(
        skewed_laps.join(skewed_circuits, "raceid", "left")
    )


def _build_lap_features(tables: Tables, notes: DataFrame | None = None) -> DataFrame:
    """Build per-lap features: field pace, car pace and flags that distinguish timing faults from incidents."""
    rows = _union_laps_and_stops(tables)
    note_columns = []
    if notes is not None:
        rows = rows.unionByName(notes.dropna(subset=LAP_KEY), allowMissingColumns=True)
        note_columns = notes.drop(*LAP_KEY).columns
    return _with_race_context(rows, tables).selectExpr(
        *LAP_KEY,
        *note_columns,
        "circuitid",
        "milliseconds",
        "pitted",
        "pit_ms",
        "witnessed",
        "usual_ms",
        "field_ms",
        "car_factor",
        "text_ms != milliseconds AS text_differs",
        "neighbour_ms > 1.25 * usual_ms AS beside_slow_lap",
        "position <= previous_place AND position < last_place AS kept_place",
    )


def _with_expected_time_ratio(lap_features: DataFrame) -> DataFrame:
    return (
        lap_features.withColumn(
            "expected_ms",
            expr("if(witnessed, field_ms * coalesce(car_factor, 1), usual_ms)"),
        )
        .withColumn(
            "ratio", expr("(double(milliseconds) - coalesce(pit_ms, 0)) / expected_ms")
        )
        .drop("field_ms", "car_factor")
    )


def with_expected_lap_time(tables: Tables, notes: DataFrame | None = None) -> DataFrame:
    """Return each lap with its expected time and the ``ratio`` of actual (excluding pit time) to expected time.

    ``witnessed`` is true if enough cars were timed on the lap. Otherwise the expected time falls back to the car's
    ``usual_ms``.

    ``notes`` holds the lap key and pass-through columns, which are aggregated to their maximum per lap. They share
    the existing shuffle and do not affect the expected time.
    """
    return _with_expected_time_ratio(_build_lap_features(tables, notes))
