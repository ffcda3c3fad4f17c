"""Test the shuffle and write costs of lap classification. All lap times, valid and corrupted, are synthetic."""

import random

import pytest

from lapledger.models import anomalies
from lapledger.runtime import Scratch
from lapledger.sources import files
from lapledger.sources.archive import typed_tables
from tests.support import settings, make_tables, sorted_tuples, write_archive
from tests.test_scale import NO_BROADCAST, final_plan


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build 20 races of 50 laps each. The first race is skewed, with 60 drivers instead of 20."""
    rng = random.Random(5)
    laps = [
        {
            "raceid": race_id,
            "driverid": driver_id,
            "lap": lap,
            "position": driver_id,
            "milliseconds": int(rng.gauss(90_000, 300)),
        }
        for race_id in range(20)
        for driver_id in range(20 if race_id else 60)
        for lap in range(1, 51)
    ]
    archive = {
        "lap_times": laps,
        "races": [
            {"raceid": race_id, "circuitid": race_id % 3} for race_id in range(19)
        ],
    }
    return typed_tables(
        spark, write_archive(tmp_path_factory.mktemp("twenty-races"), archive)
    )


def stored_bytes(df) -> int:
    return sum(files.size(df.sparkSession, path) for path in df.inputFiles())


def test_intermediate_lap_data_is_much_smaller_than_output(
    tables, tmp_path, monkeypatch
):
    original_save, sizes = Scratch.save, []

    def save_and_record_size(scratch, df):
        saved = original_save(scratch, df)
        sizes.append(stored_bytes(saved))
        return saved

    monkeypatch.setattr(Scratch, "save", save_and_record_size)
    laps = anomalies.classify_laps(tables, str(tmp_path))
    assert laps.count() == 22_000
    assert 0 < sum(sizes) < stored_bytes(laps) / 3


def test_skewed_race_adds_no_shuffles_for_other_races(spark, tables, monkeypatch):
    expected = sorted_tuples(anomalies.with_expected_lap_time(tables))
    monkeypatch.setattr(anomalies, "MAX_SORTED_ROWS", 2_000)
    with settings(spark, NO_BROADCAST):
        laps = anomalies.with_expected_lap_time(tables)
        plan_above_union, union, _ = final_plan(laps).partition("Union")
        assert union and "Exchange" not in plan_above_union
        assert sorted_tuples(laps) == expected


def test_text_differs_compares_max_time_string_with_max_milliseconds_per_lap(spark):
    timings = {
        1: [(90_000, "1:30.000")],
        2: [(90_000, "1:31.000")],
        3: [(90_000, None)],
        4: [(90_000, None), (None, "1:30.000")],
        5: [(90_000, "1:20.000"), (80_000, "1:30.000")],
        6: [(-(2**31), "1:30.000")],
    }
    rows = [
        (1, 1, lap, *timing)
        for lap, lap_timings in timings.items()
        for timing in lap_timings
    ]
    laps = anomalies.with_expected_lap_time(
        make_tables(spark, lap_times=("raceid driverid lap milliseconds time", rows))
    )
    expected = [(1, False), (2, True), (3, None), (4, False), (5, False), (6, True)]
    assert sorted_tuples(laps.select("lap", "text_differs")) == expected
