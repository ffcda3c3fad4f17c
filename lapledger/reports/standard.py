"""The thirteen standard reports. Each takes the operational tables and returns a DataFrame in report order.

Joins are inner, so a driver, constructor or circuit with no matching rows is omitted rather than reported as zero.
Leaderboards aggregate by id before joining names, which keeps same-named entities separate and avoids join skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from lapledger.functions.text import (
    alphabetical_sort_key,
    contains_ignore_case,
    matches_name,
)
from lapledger.functions.values import percentage
from lapledger.operators.pruning import scan_filter
from lapledger.reports.parameters import require_type
from lapledger.sources.tables import Tables


def _leaderboard(
    events: DataFrame,
    entities: DataFrame,
    join_key: str,
    label_cols: list[str],
    count_col: str,
) -> DataFrame:
    counts = events.groupBy(join_key).agg(count("*").alias(count_col))
    return (
        counts.join(entities, join_key)
        .select(*label_cols, count_col)
        .orderBy(desc(count_col), *label_cols)
    )


def driver_points_by_season(tables: Tables, forename: str, surname: str) -> DataFrame:
    """Return total race points per season across all drivers with the given name, ordered by season."""
    require_type(str, forename=forename, surname=surname)
    matching_drivers = tables.drivers.filter(
        matches_name("forename", forename) & matches_name("surname", surname)
    )
    return (
        tables.results.filter(scan_filter(matching_drivers, "driverid"))
        .join(matching_drivers, "driverid", "semi")
        .join(tables.races.select("raceid", "year"), "raceid")
        .groupBy("year")
        .agg(F.sum("points").alias("total_points"))
        .orderBy("year")
    )


def retirement_rate_by_season(tables: Tables, status_text: str = "Brakes") -> DataFrame:
    """Return the count and percentage of each season's results whose status contains ``status_text``."""
    require_type(str, status_text=status_text)
    matching_statuses = tables.statuses.filter(
        contains_ignore_case("status", status_text)
    )
    return (
        tables.results.join(matching_statuses, "statusid", "left")
        .groupBy("raceid")
        .agg(count("status").alias("retirements"), count("*").alias("entries"))
        .join(tables.races.select("raceid", "year").dropna(), "raceid")
        .groupBy("year")
        .agg(
            F.sum("retirements").alias("total_retirements"),
            F.sum("entries").alias("entries"),
        )
        .filter("total_retirements > 0")
        .withColumn("retirement_percentage", percentage("total_retirements", "entries"))
        .drop("entries")
        .orderBy("year")
    )


def poles_by_driver(tables: Tables) -> DataFrame:
    """Count all-time pole positions per driver, in descending order."""
    poles = tables.qualifying.filter("position = 1")
    return _leaderboard(
        poles, tables.drivers, "driverid", ["forename", "surname"], "pole_positions"
    )


def wins_by_driver(tables: Tables) -> DataFrame:
    """Count all-time wins per driver, in descending order."""
    wins = tables.results.filter("position = 1")
    return _leaderboard(
        wins, tables.drivers, "driverid", ["forename", "surname"], "victories"
    )


def wins_by_constructor(tables: Tables) -> DataFrame:
    """Count all-time wins per constructor, in descending order. A shared winning car counts once per driver."""
    wins = tables.results.filter("position = 1")
    return _leaderboard(wins, tables.constructors, "constructorid", ["name"], "wins")


def races_by_circuit(tables: Tables) -> DataFrame:
    """Count the races hosted by each circuit, in descending order."""
    return _leaderboard(
        tables.races, tables.circuits, "circuitid", ["name", "country"], "race_count"
    )


def finishers_at_position(tables: Tables, year: int, rank: int) -> DataFrame:
    """Return the drivers who finished in position ``rank`` in each race of a season, ordered by date."""
    require_type(int, year=year, rank=rank)
    races = tables.races.filter(col("year") == year).select(
        "raceid", "circuitid", "date", "name"
    )
    return (
        tables.results.filter(col("position") == rank)
        .select("raceid", "driverid", col("position").cast("string").alias("rank"))
        .join(races, "raceid")
        .join(tables.drivers.select("driverid", "forename", "surname"), "driverid")
        .join(tables.circuits.select("circuitid", "country"), "circuitid")
        .select("date", "country", "name", "forename", "surname", "rank")
        .orderBy("date", "name", "surname", "forename")
    )


def driver_tenure_at_constructor(tables: Tables, team: str) -> DataFrame:
    """Return driver tenures at a constructor, longest first, including gap years. Same-named drivers are merged.

    The columns keep their published French names: ``ecurie`` is the constructor, ``debut`` and ``fin`` the first
    and last season, ``annee`` the tenure in years and ``nbr_gp`` the number of results with non-null points.
    """
    require_type(str, team=team)
    constructors = tables.constructors.filter(matches_name("name", team)).select(
        "constructorid", "name"
    )
    driver_stats = (
        tables.results.filter(scan_filter(constructors, "constructorid"))
        .join(constructors, "constructorid")
        .join(tables.races.select("raceid", "year"), "raceid")
        .groupBy("name", "driverid")
        .agg(
            F.min("year").alias("first"),
            F.max("year").alias("last"),
            count("points").alias("entries"),
        )
    )
    return (
        driver_stats.join(tables.drivers, "driverid")
        .groupBy(
            col("name").alias("ecurie"), col("forename").alias("forname"), "surname"
        )
        .agg(
            (F.max("last") - F.min("first") + 1).alias("annee"),
            F.min("first").alias("debut"),
            F.max("last").alias("fin"),
            F.sum("entries").alias("nbr_gp"),
        )
        .orderBy(desc("annee"), "surname", "forname")
    )


def circuit_locations(tables: Tables) -> DataFrame:
    """Return all circuits with their coordinates, for plotting on a map."""
    return tables.circuits.select("name", "country", "lat", "lng", "url")


def driver_directory(tables: Tables) -> DataFrame:
    """Return all drivers with their nationality and URL."""
    return tables.drivers.select("forename", "surname", "nationality", "url")


def constructor_directory(tables: Tables) -> DataFrame:
    """Return all constructors in alphabetical order, with their nationality and URL."""
    return tables.constructors.select("name", "nationality", "url").orderBy(
        alphabetical_sort_key("name"), "url"
    )


def constructor_names(tables: Tables) -> DataFrame:
    """Return all constructor names in alphabetical order, for a dropdown. Names are not deduplicated."""
    return tables.constructors.orderBy(
        alphabetical_sort_key("name"), "constructorid"
    ).select("name")


def season_openers(tables: Tables) -> DataFrame:
    """Return the URL of each season's opening race, latest season first."""
    return (
        tables.races.filter("round = 1")
        .select("year", "url")
        .orderBy(desc("year"), "url")
    )


REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        driver_points_by_season,
        retirement_rate_by_season,
        poles_by_driver,
        wins_by_constructor,
        races_by_circuit,
        wins_by_driver,
        circuit_locations,
        driver_directory,
        constructor_directory,
        season_openers,
        finishers_at_position,
        constructor_names,
        driver_tenure_at_constructor,
    )
}
