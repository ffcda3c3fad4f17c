"""Season rankings, result status breakdowns and the results cube."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from lapledger.analytics.common import (
    entry_count,
    sum_columns,
    total_points,
    win_count,
    join_race_columns,
)
from lapledger.functions.values import percentage
from lapledger.operators.ordering import with_rank
from lapledger.sources.tables import Tables


def season_driver_ranking(tables: Tables) -> DataFrame:
    """Return each driver's entries, points and wins per season, ranked by points and then wins.

    Points are rounded to three decimals for ranking, so floating-point summation order cannot break a tie.
    ``previous_points`` is the previous year's total, or null if the driver did not race that year.
    """
    return _season_ranking(tables, "driverid")


def season_constructor_ranking(tables: Tables) -> DataFrame:
    """Rank teams as in ``season_driver_ranking``, using the results of all their cars."""
    return _season_ranking(tables, "constructorid")


def _season_ranking(tables: Tables, id_column: str) -> DataFrame:
    prior_season_window = (
        Window.partitionBy(id_column).orderBy("year").rangeBetween(-1, -1)
    )
    totals = (
        join_race_columns(tables.results.dropna(subset=[id_column]), tables, "year")
        .groupBy("year", id_column)
        .agg(entry_count(), total_points(), win_count())
        .withColumns(
            {
                "score": F.round("total_points", 3),
                "previous_points": F.max("total_points").over(prior_season_window),
            }
        )
    )
    ranked = with_rank(
        totals, ["year"], ["score", "wins"], "season_rank", descending=True
    )
    return ranked.select(
        "year",
        id_column,
        "entries",
        "total_points",
        "wins",
        "season_rank",
        "previous_points",
    )


def status_share_by_season(tables: Tables) -> DataFrame:
    """Return entry count, team count and percentage per season and status. Unknown statuses are grouped under null."""
    return (
        join_race_columns(tables.results, tables, "year")
        .join(tables.statuses, "statusid", "left")
        .groupBy("year", "status")
        .agg(entry_count(), count_distinct("constructorid").alias("teams"))
        .withColumn("season_entries", F.sum("entries").over(Window.partitionBy("year")))
        .select(
            "year",
            "status",
            "entries",
            "teams",
            percentage("entries", "season_entries").alias("percentage"),
        )
    )


def results_cube(tables: Tables) -> DataFrame:
    """Aggregate entries, drivers, points and wins by season, host country and team nationality, with all subtotals.

    ``rolled_up`` is the ``grouping_id`` bitmask (year = 4, country = 2, nationality = 1), which distinguishes
    subtotals from real nulls. Results are pre-aggregated per driver because the cube expands each row eightfold.
    """
    dimensions = ["year", "country", "nationality"]
    races = tables.races.join(tables.circuits, "circuitid", "left").select(
        "raceid", "year", "country"
    )
    return (
        tables.results.join(
            tables.constructors.select("constructorid", "nationality"),
            "constructorid",
            "left",
        )
        .join(races, "raceid")
        .groupBy(*dimensions, "driverid")
        .agg(entry_count(), total_points(), win_count())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("driverid").alias("drivers"),
            *sum_columns("entries", "total_points", "wins"),
        )
        .select("rolled_up", *dimensions, "entries", "drivers", "total_points", "wins")
    )
