"""Entry points that run each analysis directly on an archive export."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.analytics import (
    careers,
    laps,
    pit_stops,
    qualifying,
    ratings,
    seasons,
    teammates,
)
from lapledger.sources.archive import typed_tables


def season_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by points within each season."""
    return seasons.season_driver_ranking(typed_tables(spark, data_dir))


def season_constructor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by points within each season."""
    return seasons.season_constructor_ranking(typed_tables(spark, data_dir))


def status_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each result status per season."""
    return seasons.status_share_by_season(typed_tables(spark, data_dir))


def results_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by season, host country and team nationality, with all subtotals."""
    return seasons.results_cube(typed_tables(spark, data_dir))


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of career totals per driver."""
    return careers.driver_career_summary(typed_tables(spark, data_dir))


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive seasons per driver and team."""
    return careers.driver_team_spells(typed_tables(spark, data_dir))


def pre_race_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with the driver's form over the 365 days before race day."""
    return careers.pre_race_form(typed_tables(spark, data_dir))


def qualifying_gap_to_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying entry's best lap and its gap to the fastest entry."""
    return qualifying.qualifying_gap_to_best(typed_tables(spark, data_dir))


def pole_conversion_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pole-to-win conversion rate for each circuit."""
    return qualifying.pole_conversion_by_circuit(typed_tables(spark, data_dir))


def lap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's elapsed time and gaps to the leader and the car ahead."""
    return laps.lap_gaps(typed_tables(spark, data_dir))


def race_lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap ranges led by each driver in each race."""
    return laps.race_lead_spells(typed_tables(spark, data_dir))


def driver_season_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pace per season, relative to each race's median lap time."""
    return laps.driver_season_pace(typed_tables(spark, data_dir))


def circuit_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap record history of each circuit."""
    return laps.circuit_record_progression(typed_tables(spark, data_dir))


def fastest_laps_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest drivers at each circuit."""
    return laps.fastest_laps_by_circuit(typed_tables(spark, data_dir))


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate lap time quantiles for each circuit."""
    return laps.approx_lap_quantiles(typed_tables(spark, data_dir))


def pit_stop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by median pit stop duration within each season."""
    return pit_stops.pit_stop_ranking(typed_tables(spark, data_dir))


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and regression slope of clean lap times for each stint."""
    return pit_stops.stint_degradation(typed_tables(spark, data_dir))


def pit_stop_undercuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops made shortly before the car ahead pitted, and flag those that gained the position."""
    return pit_stops.pit_stop_undercuts(typed_tables(spark, data_dir))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head finishing record for each pair of teammates."""
    return teammates.teammate_head_to_head(typed_tables(spark, data_dir))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    return teammates.teammate_components(typed_tables(spark, data_dir))


def driver_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers across all seasons using PageRank over head-to-head finishes."""
    return ratings.driver_dominance_rank(typed_tables(spark, data_dir))


def driver_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's Elo rating before and after each season."""
    return ratings.driver_season_ratings(typed_tables(spark, data_dir))
