"""Reports updated incrementally from the results feed.

The aggregations run in update mode, so Spark emits only the running totals that a batch changed. These are
upserted, which makes replaying a batch idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from lapledger.analytics.common import entry_count, total_points, join_race_columns
from lapledger.functions.text import contains_ignore_case
from lapledger.functions.values import percentage
from lapledger.schemas import TableSpec
from lapledger.sources.tables import Tables
from lapledger.streaming.feeds import StreamTarget

LEADERBOARD = TableSpec.of(
    "driver_leaderboard",
    "driverid bigint, forename string, surname string, entries bigint, victories bigint, total_points double",
    "driverid",
    bucket_by="driverid",
)

MONTHLY_RETIREMENTS = TableSpec.of(
    "monthly_retirements",
    "month_start date, entries bigint, retirements bigint, retirement_percentage double",
    "month_start",
)


def maintain_leaderboard(
    results: DataFrame, parents: Tables, target: StreamTarget
) -> StreamingQuery:
    """Maintain running totals of entries, victories and points for each driver in the drivers table."""
    target.store.create(LEADERBOARD)
    driver_names = parents.drivers.selectExpr("driverid", "forename", "surname")
    totals = results.groupBy("driverid").agg(
        entry_count(), expr("count_if(position = 1) AS victories"), total_points()
    )

    def process_batch(updates: DataFrame, _batch_id: int) -> None:
        target.store.upsert(LEADERBOARD, updates.join(driver_names, "driverid"))

    return target.start(totals, process_batch, "update")


def maintain_monthly_retirements(
    results: DataFrame,
    parents: Tables,
    target: StreamTarget,
    status_text: str = "Brakes",
) -> StreamingQuery:
    """Maintain the count and percentage of results whose status contains ``status_text``, by race month."""
    target.store.create(MONTHLY_RETIREMENTS)
    totals = (
        join_race_columns(results, parents, "date")
        .join(
            parents.statuses.filter(contains_ignore_case("status", status_text)),
            "statusid",
            "left",
        )
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(entry_count(), count("status").alias("retirements"))
        .withColumn("retirement_percentage", percentage("retirements", "entries"))
    )
    return target.start(
        totals,
        lambda updates, _: target.store.upsert(MONTHLY_RETIREMENTS, updates),
        "update",
    )
