"""Pit stop performance and race strategy analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lag,
    lit,
    min_by,
    regr_slope,
    when,
)

from lapledger.analytics.common import laps_with_stops, join_race_columns
from lapledger.operators.ordering import with_rank
from lapledger.operators.quantiles import exact_quantiles
from lapledger.operators.skew import join_aggregate
from lapledger.runtime import materialize
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables


def pit_stop_ranking(tables: Tables) -> DataFrame:
    """Rank teams within each season by exact median pit stop duration.

    Each stop is attributed to the team on the car's lowest ``resultid``. Duplicate rows are counted once.
    """
    teams = (
        tables.results.groupBy(CAR_KEY)
        .agg(min_by("constructorid", "resultid").alias("constructorid"))
        .dropna()
    )
    stops = join_aggregate(
        tables.pit_stops.filter("milliseconds > 0").distinct(), teams, CAR_KEY
    )
    keys = ["year", "constructorid"]
    duration_counts = materialize(
        join_race_columns(stops, tables, "year").groupBy(*keys, "milliseconds").count()
    )
    totals = duration_counts.groupBy(keys).agg(
        F.sum("count").alias("stops"), F.min("milliseconds").alias("best_ms")
    )
    medians = exact_quantiles(
        duration_counts, keys, "milliseconds", {"median_ms": 0.5}, weight="count"
    )
    return with_rank(totals.join(medians, keys), ["year"], ["median_ms"], "season_rank")


def stint_degradation(tables: Tables) -> DataFrame:
    """Split each car's laps into stints at pit stops and compute the mean and regression slope of clean lap times.

    A pit lap ends its stint, even if it is untimed. Clean laps exclude lap 1 and pit laps. The slope is null for
    stints with fewer than three clean laps.
    """
    prior_laps_window = (
        Window.partitionBy(*CAR_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        laps_with_stops(tables)
        .withColumn(
            "stint", (count_if("pitted").over(prior_laps_window) + 1).cast("int")
        )
        .filter("milliseconds IS NOT NULL")
        .withColumn("clean_ms", expr("if(lap = 1 OR pitted, NULL, milliseconds)"))
        .groupBy(*CAR_KEY, "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            count("*").alias("laps"),
            count("clean_ms").alias("clean_laps"),
            avg("clean_ms").alias("mean_ms"),
            when(count("clean_ms") >= 3, regr_slope("clean_ms", "lap")).alias(
                "slope_ms"
            ),
        )
    )


def pit_stop_undercuts(tables: Tables, max_delay: int = 3) -> DataFrame:
    """Find stops made up to ``max_delay`` laps before the car directly ahead pitted, and flag those that passed it.

    Positions are compared one lap after the rival's stop. Lap times are scanned once to attach the car's positions
    on the surrounding laps to each stop; all later steps operate on stops only.
    """
    max_offset = max_delay + 1
    offsets = range(-max_offset, max_offset + 1)

    def position_at(offset: Column | int) -> Column:
        return get("positions", lit(offset) + max_offset)

    stops = (
        tables.pit_stops.selectExpr(*CAR_KEY, "lap AS pit_lap")
        .dropna()
        .distinct()
        .withColumn(
            "previous_pit_lap",
            lag("pit_lap").over(Window.partitionBy(*CAR_KEY).orderBy("pit_lap")),
        )
    )
    # Use 16-lap buckets for the range join to limit how many laps each stop is compared with.
    stops = materialize(
        stops.selectExpr(
            "*",
            f"explode(sequence((pit_lap - {max_offset}L) >> 4, (pit_lap + {max_offset}L) >> 4)) AS stretch",
        )
        .join(
            tables.lap_times.selectExpr(
                *LAP_KEY, "position", "bigint(lap >> 4) AS stretch"
            ),
            [*CAR_KEY, "stretch"],
        )
        .withColumn("offset", expr("lap - pit_lap"))
        .filter(f"abs(offset) <= {max_offset}")
        .groupBy(stops.columns)
        .agg(
            array(
                *(
                    expr(f"max(if(offset = {offset}, position, NULL))")
                    for offset in offsets
                )
            ).alias("positions")
        )
    )

    candidate_stops = stops.select(
        *CAR_KEY, "pit_lap", "positions", (position_at(-1) - 1).alias("place_ahead")
    )
    delay = col("delay")
    rival_stops = (
        stops.withColumn("delay", explode(lit(list(range(1, max_offset)))))
        .filter("previous_pit_lap IS NULL OR previous_pit_lap < pit_lap - delay")
        .select(
            "raceid",
            expr("pit_lap - delay AS pit_lap"),
            position_at(-delay - 1).alias("place_ahead"),
            expr("driverid AS rival_id"),
            "delay",
            position_at(1).alias("rival_place_after"),
        )
    )
    return candidate_stops.join(
        rival_stops, ["raceid", "pit_lap", "place_ahead"]
    ).select(
        *CAR_KEY,
        "pit_lap",
        "rival_id",
        expr("pit_lap + delay AS rival_pit_lap"),
        (position_at(delay + 1) < col("rival_place_after")).alias("gained"),
    )
