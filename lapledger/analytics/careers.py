"""Driver career analytics. All windows run over per-season or per-race-day aggregates, not individual results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from lapledger.analytics.common import (
    entry_count,
    sum_columns,
    total_points,
    win_count,
    join_race_columns,
)
from lapledger.functions.values import zero_if_null
from lapledger.operators.ordering import consecutive_run_id
from lapledger.schemas import LAP_KEY
from lapledger.sources.tables import Tables


def driver_career_summary(tables: Tables) -> DataFrame:
    """Return career totals for each registered driver. Results, qualifying and laps are aggregated before joining."""
    result_totals = (
        tables.results.join(tables.races.select("raceid", "year"), "raceid", "left")
        .groupBy("driverid")
        .agg(
            entry_count(),
            win_count(),
            expr("count_if(position BETWEEN 1 AND 3) AS podiums"),
            total_points(),
            count_distinct("constructorid").alias("teams"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    poles = (
        tables.qualifying.filter("position = 1")
        .groupBy("driverid")
        .agg(count("*").alias("poles"))
    )
    laps_led = tables.lap_times.filter("position = 1").select(LAP_KEY).distinct()
    return (
        tables.drivers.select("driverid")
        .join(result_totals, "driverid", "left")
        .join(poles, "driverid", "left")
        .join(
            laps_led.groupBy("driverid").agg(count("*").alias("laps_led")),
            "driverid",
            "left",
        )
        .withColumns(
            zero_if_null(
                "entries",
                "wins",
                "podiums",
                "total_points",
                "teams",
                "poles",
                "laps_led",
            )
        )
    )


def driver_team_spells(tables: Tables) -> DataFrame:
    """Return each run of consecutive seasons per driver and team, numbered chronologically."""
    keys = ["driverid", "constructorid"]
    return (
        join_race_columns(tables.results.dropna(subset=keys), tables, "year")
        .groupBy(*keys, "year")
        .agg(entry_count(), total_points())
        .withColumn("spell", consecutive_run_id(keys, "year"))
        .groupBy(*keys, "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            *sum_columns("entries", "total_points")
        )
        .withColumn(
            "spell_number",
            row_number().over(Window.partitionBy(*keys).orderBy("first_year")),
        )
        .select(
            *keys, "first_year", "last_year", "spell_number", "entries", "total_points"
        )
    )


def pre_race_form(tables: Tables, lookback_days: int = 365) -> DataFrame:
    """Return each result with the driver's entries, points and mean finishing order over the prior ``lookback_days``.

    The window excludes race day, so the values are point-in-time correct and unaffected by later races.
    """
    dated_results = join_race_columns(
        tables.results.dropna(subset=["driverid"]), tables, "date"
    )
    driver_window = Window.partitionBy("driverid").orderBy("day")
    lookback_window = driver_window.rangeBetween(-lookback_days, -1)
    form = (
        dated_results.groupBy("driverid", "date")
        .agg(
            entry_count(),
            total_points(),
            F.sum("positionorder").alias("order_sum"),
            count("positionorder").alias("orders"),
        )
        .withColumn("day", unix_date("date"))
        .select(
            "driverid",
            "date",
            coalesce(F.sum("entries").over(lookback_window), lit(0)).alias(
                "prior_entries"
            ),
            coalesce(F.sum("total_points").over(lookback_window), lit(0)).alias(
                "prior_points"
            ),
            try_divide(
                F.sum("order_sum").over(lookback_window),
                F.sum("orders").over(lookback_window),
            ).alias("prior_mean_order"),
            (col("day") - lag("day").over(driver_window)).alias("days_since_last"),
        )
    )
    return (
        dated_results.select("resultid", "driverid", "date")
        .join(form, ["driverid", "date"])
        .select("resultid", *form.columns)
        .withColumnRenamed("date", "race_date")
    )
