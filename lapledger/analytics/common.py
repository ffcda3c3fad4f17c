"""Transformations and aggregate expressions shared by the analytics modules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from lapledger.functions.values import sum_or_zero
from lapledger.operators.spreading import repartition_by_size
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables


def join_race_columns(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Add the given columns from ``races``, dropping rows with no matching race or a null in any of those columns."""
    return df.join(tables.races.select("raceid", *columns).dropna(), "raceid")


def laps_with_stops(tables: Tables) -> DataFrame:
    """Return one row per lap that has a positive time or a pit stop, with ``milliseconds`` and a ``pitted`` flag.

    A single aggregation deduplicates and merges both tables. Pit stops on untimed laps are kept. The output is
    partitioned by car, so downstream windows over a car's laps avoid a second shuffle.
    """
    laps = tables.lap_times.filter("milliseconds > 0").selectExpr(
        *LAP_KEY, "milliseconds", "false AS pitted"
    )
    stops = tables.pit_stops.dropna(subset=LAP_KEY).selectExpr(
        *LAP_KEY, "NULL AS milliseconds", "true AS pitted"
    )
    return (
        repartition_by_size(laps.union(stops), CAR_KEY)
        .groupBy(LAP_KEY)
        .agg(expr("max(milliseconds) AS milliseconds"), expr("max(pitted) AS pitted"))
    )


def entry_count() -> Column:
    return count("*").alias("entries")


def total_points() -> Column:
    return sum_or_zero("points").alias("total_points")


def win_count() -> Column:
    return expr("count_if(position = 1) AS wins")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each pre-aggregated column, aliased to its original name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]
