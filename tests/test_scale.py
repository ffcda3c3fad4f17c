"""Tests for query plan properties that matter on a cluster, and for code paths only reached on very large data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.analytics import laps
from lapledger.catalog import QUERIES
from lapledger.crosscheck import LIBRARY_DIR, SqlFiles
from lapledger.operators import quantiles, skew
from lapledger.runtime import broadcast_if_small
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    sample_dir,
    settings,
    make_tables,
    sorted_tuples,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "lap_gaps",
        "driver_season_pace",
        "stint_degradation",
        "qualifying_gap_to_best",
        "reconcile_laps_with_results",
        "teammate_components",
    ],
)
def test_per_race_queries_match_reference_sql_without_broadcasts(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", 3)
    monkeypatch.setattr(laps, "MAX_SORTED_ROWS", 3)
    monkeypatch.setattr(laps, "_SLICE_MS", 1000)
    expected = (
        connect_duckdb(hostile_dir)
        .sql(SqlFiles(LIBRARY_DIR).statement(name))
        .to_arrow_table()
    )
    with settings(spark, NO_BROADCAST):
        assert_same_rows(QUERIES[name](spark, hostile_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", ["lap_gaps", "stint_degradation", "qualifying_gap_to_best"]
)
def test_planning_per_race_queries_triggers_no_spark_jobs(spark, name):
    spark.sparkContext.setJobGroup(name, "planning")
    QUERIES[name](spark, sample_dir("sf0.001"))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(name) == []


def test_lap_gaps_slices_only_oversized_races_without_changing_results(
    spark, monkeypatch
):
    cars = [
        (race, car) for race, num_cars in ((1, 300), (2, 4)) for car in range(num_cars)
    ]
    rows = [
        (race, car, lap, 90_000 + car * lap % 97 * 90)
        for race, car in cars
        for lap in (1, 2)
    ]
    tables = make_tables(spark, lap_times=("raceid driverid lap milliseconds", rows))
    unsliced_df = laps.lap_gaps(tables)
    monkeypatch.setattr(laps, "MAX_SORTED_ROWS", 10)
    sliced_df = laps.lap_gaps(tables)
    assert "max_by" in final_plan(sliced_df) and "max_by" not in final_plan(unsliced_df)
    assert sorted_tuples(sliced_df) == sorted_tuples(unsliced_df)


def test_column_summaries_scan_each_table_once(spark):
    plan = final_plan(QUERIES["describe_numeric"](spark, sample_dir("sf0.001")))
    assert plan.count("FileScan") == 5 and "ReusedExchange" in plan


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert "skew=true" in final_plan(
            skew.join_aggregate(df, df.groupBy("key").agg(F.min("id")), ["key"])
        )


def test_broadcast_hint_is_applied_only_within_size_threshold(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, 10) is not df
    assert broadcast_if_small(df, 10**9) is df
    with settings(spark, NO_BROADCAST):
        assert broadcast_if_small(df, 10) is df
