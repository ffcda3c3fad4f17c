"""Build the four fact tables from the operational tables. Key violations are left for the loader to handle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapledger.functions.values import date_key, millis_to_seconds
from lapledger.operators.cleaning import sentinel_cast
from lapledger.operators.spreading import repartition_by_size
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables


def fact_race_results(tables: Tables) -> DataFrame:
    """Return results for known races, enriched with date, circuit, qualifying position and pit-stop totals.

    Qualifying and pit stops are pre-aggregated so that duplicate rows do not cause join fan-out. The totals still
    match those of joining before aggregating: a car with several qualifying rows gets one fact row per position,
    with its pit totals multiplied by the number of qualifying rows for that position.
    """
    races = tables.races.select(
        "raceid", "circuitid", date_key("date").alias("date_id")
    )
    qualifying = tables.qualifying.groupBy(
        *CAR_KEY, expr("position AS qualifying_position")
    ).agg(expr("count(*) AS qualifying_rows"))
    stops = tables.pit_stops.groupBy(CAR_KEY).agg(
        expr("count(stop) AS stops"), expr("sum(milliseconds) AS pit_ms")
    )
    fanout_factor = expr("coalesce(qualifying_rows, 1)")
    columns = {
        "race_result_id": "resultid",
        "date_id": "date_id",
        "race_id": "raceid",
        "circuit_id": "circuitid",
        "driver_id": "driverid",
        "constructor_id": "constructorid",
        "qualifying_position": "qualifying_position",
        "grid_position": "grid",
        "finish_position": "position",
        "points": "points",
        "laps_completed": "laps",
        "fastest_lap_time": "fastestlaptime",
        "fastest_lap_speed": sentinel_cast("fastestlapspeed", "double"),
        "status_id": "statusid",
        "pit_stops": expr("coalesce(stops, 0)") * fanout_factor,
        "total_pit_stop_duration": millis_to_seconds(
            expr("double(pit_ms)") * fanout_factor
        ),
    }
    joined = (
        tables.results.join(races, "raceid")
        .join(qualifying, CAR_KEY, "left")
        .join(stops, CAR_KEY, "left")
    )
    return joined.select(*columns.values()).toDF(*columns)


def fact_lap_times(tables: Tables) -> DataFrame:
    """Return deduplicated laps with lap times in seconds."""
    return to_lap_fact_schema(
        repartition_by_size(tables.lap_times, CAR_KEY).dropDuplicates(LAP_KEY)
    )


def to_lap_fact_schema(lap_times: DataFrame) -> DataFrame:
    """Convert lap rows to the fact table schema without deduplicating them."""
    return lap_times.select(
        *LAP_KEY, "position", millis_to_seconds(col("milliseconds"))
    ).toDF("race_id", "driver_id", "lap", "position", "lap_time")


def fact_constructor_standings(tables: Tables) -> DataFrame:
    """Return the published constructor standings, keyed by race and constructor, without recomputing them."""
    return tables.constructor_standings.selectExpr(
        "raceid AS race_id",
        "constructorid AS constructor_id",
        "points",
        "position",
        "wins",
    )


def fact_driver_standings(tables: Tables) -> DataFrame:
    """Return the published driver standings, keyed by race and driver, without recomputing them."""
    return tables.driver_standings.selectExpr(
        "raceid AS race_id", "driverid AS driver_id", "points", "position", "wins"
    )
