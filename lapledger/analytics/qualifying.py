"""Qualifying time gaps and pole position conversion rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from lapledger.analytics.common import join_race_columns
from lapledger.functions.parsing import duration_ms
from lapledger.functions.values import percentage
from lapledger.operators.skew import with_preaggregated_windows
from lapledger.schemas import CAR_KEY
from lapledger.sources.tables import Tables

_SESSIONS = ("q1", "q2", "q3")


def qualifying_gap_to_best(tables: Tables) -> DataFrame:
    """Return each timed entry's best lap and session, with its rank in the race and gap to the fastest entry."""
    best_times = (
        tables.qualifying.dropna(subset=["raceid"])
        .withColumns({session: duration_ms(session) for session in _SESSIONS})
        .withColumn("best_ms", least(*_SESSIONS))
        .selectExpr(
            "qualifyid",
            *CAR_KEY,
            "best_ms",
            "CASE best_ms WHEN q3 THEN 'q3' WHEN q2 THEN 'q2' ELSE 'q1' END AS best_session",
            "int(best_ms IS NOT NULL) AS times",
        )
    )
    race_window = Window.partitionBy("raceid").orderBy("best_ms")
    faster_count = F.sum("times").over(
        race_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    window_columns = {
        "gap_ms": col("best_ms") - F.min("best_ms").over(race_window),
        "time_rank": (coalesce(faster_count, lit(0)) + 1).cast("int"),
    }
    ranked = with_preaggregated_windows(
        best_times, ["raceid", "best_ms"], "times", window_columns
    )
    # Drop untimed entries last: filtering before the window would parse every time string twice.
    return ranked.filter("gap_ms IS NOT NULL").drop("times")


def pole_conversion_by_circuit(tables: Tables) -> DataFrame:
    """Count how often the pole sitter won, reached the podium or was not classified at each circuit."""
    poles = tables.qualifying.filter("position = 1").select(CAR_KEY).dropna().distinct()
    finishes = tables.results.groupBy(CAR_KEY).agg(F.min("position").alias("finish"))
    return (
        join_race_columns(poles.join(finishes, CAR_KEY, "left"), tables, "circuitid")
        .groupBy("circuitid")
        .agg(
            expr("count(*) AS poles"),
            expr("count_if(finish = 1) AS wins"),
            expr("count_if(finish BETWEEN 1 AND 3) AS podiums"),
            expr("count_if(finish IS NULL) AS unclassified"),
        )
        .join(tables.circuits, "circuitid")
        .select("circuitid", "name", "poles", "wins", "podiums", "unclassified")
        .withColumn("win_percentage", percentage("wins", "poles"))
    )
