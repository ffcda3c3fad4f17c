"""Test that task count grows with lap volume while task size stays bounded, regardless of shuffle partition config."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lapledger.analytics.laps import lap_gaps
from lapledger.analytics.pit_stops import stint_degradation
from lapledger.models import anomalies, lap_time, timing_faults
from lapledger.operators import spreading
from lapledger.sources.archive import typed_tables
from lapledger.streaming import pit_stops
from lapledger.warehouse.facts import fact_lap_times
from tests.support import collect_tuples, sorted_tuples, write_archive
from tests.test_scale import final_plan


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build a skewed dataset of 40 races with 20 laps each: 30 drivers in the first race and 5 in the others."""
    entries = [
        (race, driver) for race in range(40) for driver in range(5 if race else 30)
    ]
    laps = [
        {
            "raceid": race,
            "driverid": driver,
            "lap": lap,
            "position": driver,
            "milliseconds": 90_000 + i * 37 + lap**2,
        }
        for i, (race, driver) in enumerate(entries)
        for lap in range(1, 21)
    ]
    stops = [
        {
            "raceid": race,
            "driverid": driver,
            "stop": 1,
            "lap": 5 + driver % 9,
            "milliseconds": 90,
        }
        for race, driver in entries
    ]
    races = [
        {"raceid": race, "year": 2001 + race, "circuitid": race % 3}
        for race in range(40)
    ]
    archive = {"lap_times": laps, "pit_stops": stops, "races": races}
    return typed_tables(
        spark, write_archive(tmp_path_factory.mktemp("forty races"), archive)
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def shuffle_keys(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"Exchange hashpartitioning(.*)", final_plan(df))),
        )
    )


def assert_same_rows_from_small_tasks(job, tables, monkeypatch):
    expected = sorted_tuples(job(tables))
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 150)
    assert largest_partition_share(job(tables)) < 1 / 8
    assert sorted_tuples(job(tables)) == expected


def test_lap_gaps_use_small_partitions(tables, monkeypatch):
    assert_same_rows_from_small_tasks(lap_gaps, tables, monkeypatch)


def test_lap_history_uses_small_partitions(tables, monkeypatch):
    assert_same_rows_from_small_tasks(lap_time._laps_with_history, tables, monkeypatch)


def test_stint_degradation_uses_small_partitions(tables, monkeypatch):
    assert_same_rows_from_small_tasks(stint_degradation, tables, monkeypatch)


def test_feed_labelling_shuffles_only_by_race(tables):
    feed = tables.lap_times.selectExpr(
        "raceid", "driverid", "lap", "milliseconds + int(lap = 3) AS milliseconds"
    )
    published = tables.replacing(lap_times=tables.lap_times.filter("lap != 4"))
    laps = timing_faults._labelled_laps(published, feed.filter("lap <= 4"))
    assert shuffle_keys(laps) == {"raceid"}
    expected_counts = [(1, False, 225), (2, False, 225), (3, True, 225), (4, None, 225)]
    assert sorted_tuples(laps.groupBy("lap", "corrected").count()) == expected_counts


def test_splits_only_oversized_races_and_preserves_expected_lap_times(
    tables, monkeypatch
):
    unsplit_df = anomalies.with_expected_lap_time(tables)
    assert shuffle_keys(unsplit_df) == {"raceid"}
    monkeypatch.setattr(anomalies, "MAX_SORTED_ROWS", 100)
    split_df = anomalies.with_expected_lap_time(tables)
    assert "driverid" in shuffle_keys(split_df)
    assert sorted_tuples(split_df) == sorted_tuples(unsplit_df)


def test_stop_to_lap_join_deduplicates_and_uses_small_partitions(tables, monkeypatch):
    def join_duplicated_inputs(tables):
        stops = tables.pit_stops.selectExpr(
            "raceid", "driverid", "lap", "stop", "milliseconds AS pit_ms"
        )
        laps = tables.lap_times.selectExpr(
            "raceid", "driverid", "lap", "position", "milliseconds AS lap_ms"
        )
        return pit_stops._join_stops_to_laps(stops.union(stops), laps.union(laps))

    assert join_duplicated_inputs(tables).count() == 225
    assert_same_rows_from_small_tasks(join_duplicated_inputs, tables, monkeypatch)


def test_fact_lap_times_deduplication_uses_small_partitions(tables, monkeypatch):
    assert_same_rows_from_small_tasks(fact_lap_times, tables, monkeypatch)
