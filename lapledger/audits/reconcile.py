"""Reconciliation checks for values that the archive records in two places."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lead, min_by, when

from lapledger.analytics.common import total_points, win_count, join_race_columns
from lapledger.functions.parsing import duration_ms
from lapledger.functions.values import zero_if_null
from lapledger.operators.frames import union_with_table_name
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables

# Point totals within this absolute tolerance are treated as equal.
POINTS_TOLERANCE = 0.001


def reconcile_driver_standings(tables: Tables) -> DataFrame:
    """Return driver standings whose points or wins differ from the running totals of that season's results."""
    return _find_standings_mismatches(
        tables, tables.driver_standings, "driverstandingsid", "driverid"
    )


def reconcile_constructor_standings(tables: Tables) -> DataFrame:
    """Return constructor standings whose points or wins differ from the running totals of that season's results."""
    return _find_standings_mismatches(
        tables, tables.constructor_standings, "constructorstandingsid", "constructorid"
    )


def _find_standings_mismatches(
    tables: Tables, standings_df: DataFrame, key_col: str, entity_col: str
) -> DataFrame:
    """Return standings that differ from the running totals per driver or constructor and season.

    Each running total is valid until the competitor's next result, so it also covers any rounds they missed.
    """
    season_window = Window.partitionBy(entity_col, "year").orderBy("round")
    running_totals_df = (
        join_race_columns(tables.results, tables, "year", "round")
        .groupBy(entity_col, "year", "round")
        .agg(total_points(), win_count())
        .select(
            expr(f"{entity_col} AS scorer"),
            expr("year AS scored_in"),
            expr("round AS from_round"),
            lead("round").over(season_window).alias("until_round"),
            F.sum("total_points").over(season_window).alias("expected_points"),
            F.sum("wins").over(season_window).alias("expected_wins"),
        )
    )
    # Null-safe equality lets Spark split a skewed competitor's seasons, as in join_aggregate.
    join_condition = expr(
        f"{entity_col} <=> scorer AND year = scored_in AND round >= from_round AND coalesce(round < until_round, true)"
    )
    return (
        join_race_columns(
            standings_df.dropna(subset=[entity_col]), tables, "year", "round"
        )
        .join(running_totals_df, join_condition, "left")
        .withColumns(zero_if_null("expected_points", "expected_wins"))
        .select(
            key_col,
            "raceid",
            entity_col,
            "points",
            "expected_points",
            "wins",
            "expected_wins",
        )
        .filter(
            f"(abs(points - expected_points) <= {POINTS_TOLERANCE} AND wins = expected_wins) IS NOT TRUE"
        )
    )


def reconcile_constructor_points(tables: Tables) -> DataFrame:
    """Return race/constructor pairs whose published points are missing, have no results or differ from their sum."""
    key_cols = ["raceid", "constructorid"]
    published_df = tables.constructor_results.selectExpr(
        *key_cols, "coalesce(points, 0) AS published_points"
    )
    results_df = tables.results.selectExpr(
        *key_cols, "coalesce(points, 0) AS result_points"
    )
    problem = (
        when(isnull("result_points"), "only_published")
        .when(isnull("published_points"), "only_results")
        .when(
            expr("abs(published_points - result_points)") > POINTS_TOLERANCE,
            "points_differ",
        )
    )
    return (
        published_df.unionByName(results_df, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(
            F.sum("published_points").alias("published_points"),
            F.sum("result_points").alias("result_points"),
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )


def reconcile_laps_with_results(tables: Tables) -> DataFrame:
    """For each car with lap records, compare its lap count and total time with its first result (lowest ID)."""
    lap_totals_df = (
        tables.lap_times.select(*LAP_KEY, "milliseconds")
        .distinct()
        .groupBy(CAR_KEY)
        .agg(
            count("*").alias("laps_recorded"),
            F.max("lap").alias("last_lap"),
            F.sum("milliseconds").alias("lap_ms"),
        )
    )
    first_results_df = tables.results.groupBy(CAR_KEY).agg(
        F.min("resultid").alias("resultid"),
        min_by("laps", "resultid").alias("result_laps"),
        min_by("milliseconds", "resultid").alias("result_ms"),
    )
    verdict = expr("""
        CASE
            WHEN resultid IS NULL THEN 'no_result'
            WHEN result_laps IS DISTINCT FROM laps_recorded THEN 'laps_differ'
            WHEN lap_ms IS NULL OR result_ms IS NULL THEN 'untimed'
            WHEN lap_ms != result_ms THEN 'time_differs'
            ELSE 'agrees'
        END""")
    return lap_totals_df.join(first_results_df, CAR_KEY, "left").withColumn(
        "verdict", verdict
    )


def audit_duration_text(tables: Tables) -> DataFrame:
    """Return laps and pit stops whose duration string is unparseable or does not match ``milliseconds``."""

    def find_mismatches(df: DataFrame, column: str) -> DataFrame:
        parsed_df = df.select(
            *LAP_KEY,
            col(column).alias("raw_text"),
            duration_ms(column).alias("parsed_ms"),
            "milliseconds",
        )
        return parsed_df.filter("(parsed_ms = milliseconds) IS NOT TRUE")

    problem = (
        when(isnull("parsed_ms"), "unreadable")
        .when(isnull("milliseconds"), "no_milliseconds")
        .otherwise("differs")
    )
    mismatches = {
        "lap_times": find_mismatches(tables.lap_times, "time"),
        "pit_stops": find_mismatches(tables.pit_stops, "duration"),
    }
    return union_with_table_name(mismatches).distinct().withColumn("problem", problem)
