"""Tests for streaming jobs with late data, duplicates, restarts, and a crash between batch write and checkpoint."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lapledger.streaming import laps, pit_stops, results
from lapledger.streaming.feeds import StreamTarget
from lapledger.streaming.jobs import STREAM_JOBS
from tests.support import make_tables, sorted_tuples, write_parquet

COLUMNS = {
    "lap_times": "raceid driverid lap position milliseconds",
    "pit_stops": "raceid driverid lap stop milliseconds time",
    "results": "raceid driverid position points statusid",
}


class CrashingTarget(StreamTarget):
    """Stream target that fails after writing a micro-batch, so that the batch is replayed on restart."""

    def start(self, stream_df, apply_batch, mode="append"):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("crashed")

        return super().start(stream_df, apply_and_crash, mode)


@pytest.fixture
def run(spark, store, tmp_path):
    """Return a function that runs a job once per input batch. The last batch is replayed after a simulated crash."""
    dimension_tables = make_tables(
        spark,
        races=(
            "raceid date",
            [(1, date(2020, 3, 8)), (2, date(2020, 3, 29)), (3, None)],
        ),
        drivers=("driverid forename surname", [(7, "Bo", "Lee"), (8, "Bo", "Lee")]),
        statuses=("statusid status", [(1, "Finished"), (2, "Rear BRAKES")]),
    )

    def run_job(name, *batches):
        def run_query(target_class):
            target = target_class(store, str(tmp_path / "progress"))
            STREAM_JOBS[name].start(
                str(tmp_path), dimension_tables, target
            ).awaitTermination()

        for table in STREAM_JOBS[name].feeds:
            (tmp_path / table).mkdir()
        for number, batch in enumerate(batches, start=1):
            for table, rows in batch.items():
                records = [
                    dict(zip(COLUMNS[table].split(), row, strict=True)) for row in rows
                ]
                write_parquet(tmp_path / table / f"{number}.parquet", table, records)
            if number == len(batches):
                with pytest.raises(StreamingQueryException, match="crashed"):
                    run_query(CrashingTarget)
            run_query(StreamTarget)

    return run_job


def test_each_lap_is_ingested_exactly_once(run, store):
    run(
        "lap_ingest",
        {"lap_times": [(1, 7, 2, 1, 90_500), (1, 7, 2, 1, 90_500), (9, 7, 1, 1, 1)]},
        {"lap_times": [(1, 7, 2, 1, 90_500), (1, 7, 1, None, None), (1, 99, 1, 1, 1)]},
    )
    assert sorted_tuples(store.read(laps.LAP_FACT.name)) == [
        (1, 7, 1, None, None),
        (1, 7, 2, 1, 90.5),
    ]
    orphans_df = store.read(laps.ORPHAN_LAPS.name).select(
        "raceid", "driverid", "reason", "detail"
    )
    assert sorted_tuples(orphans_df) == [
        (1, 99, "orphan", "unknown driverid"),
        (9, 7, "orphan", "unknown raceid"),
    ]


def test_race_board_counts_distinct_laps_regardless_of_arrival_order(run, store):
    run(
        "race_board",
        {
            "lap_times": [
                (1, 7, 127, None, 80),
                (1, 7, 63, 2, 90),
                (1, 7, 63, 2, 90),
                (1, 8, 1, 5, 0),
            ]
        },
        {
            "lap_times": [
                (1, 7, 63, 2, 90),
                (1, 7, -1, 4, 80),
                (1, 7, 64, 3, None),
                (2, 7, 1, 1, 70),
            ]
        },
    )
    assert sorted_tuples(laps.race_board(store)) == [
        (1, 7, 4, 127, None, 80, -1, 250),
        (1, 8, 1, 1, 5, None, None, None),
        (2, 7, 1, 1, 1, 70, 1, 70),
    ]


RESULTS = (
    {
        "results": [
            (1, 7, "1.0", 25.0, 1),
            (1, 8, r"\N", None, 2),
            (3, 99, "1", 25.0, 2),
        ]
    },
    {
        "results": [
            (2, 7, "1", 25.0, None),
            (2, 7, "1st", 0.5, 404),
            (None, None, "1", 1.0, 2),
        ]
    },
)


def test_leaderboard_accumulates_across_batches(run, store):
    run("driver_leaderboard", *RESULTS)
    leaderboard = sorted_tuples(store.read(results.LEADERBOARD.name))
    assert leaderboard == [(7, "Bo", "Lee", 3, 2, 50.5), (8, "Bo", "Lee", 1, 0, 0.0)]


def test_late_results_update_monthly_aggregate(run, store):
    run("monthly_retirements", *RESULTS)
    assert sorted_tuples(store.read(results.MONTHLY_RETIREMENTS.name)) == [
        (date(2020, 3, 1), 4, 1, 25.0)
    ]


def test_pit_stops_join_to_laps_regardless_of_arrival_order(run, store):
    run(
        "pit_lap_join",
        {
            "pit_stops": [(1, 7, 5, 1, 20, None), (1, 7, None, 2, 20, None)],
            "lap_times": [(1, 8, 6, 2, 110)],
        },
        {"lap_times": [(1, 7, 5, 1, 100), (1, 7, 5, 1, 100), (1, 7, 6, 1, 80)]},
        {
            "pit_stops": [
                (1, 7, 5, 1, 20, None),
                (1, 7, 5, 1, 21, None),
                (1, 8, 6, None, None, None),
            ]
        },
    )
    assert sorted_tuples(store.read(pit_stops.PIT_LAPS.name)) == [
        (1, 7, 5, 1, 20, 1, 100, 80),
        (1, 7, 5, 1, 21, 1, 100, 79),
        (1, 8, 6, None, None, 2, 110, None),
    ]


def test_late_pit_stop_merges_two_sessions(run, store):
    def make_pit_stop_batch(*rows):
        return {
            "pit_stops": [(race, driver, 1, 1, 1, time) for race, driver, time in rows]
        }

    run(
        "pit_sessions",
        make_pit_stop_batch(
            (1, 7, "14:00:00"),
            (1, 8, "14:02:00"),
            (1, 7, "14:03:01"),
            (2, 7, "09:00:05"),
            (2, 7, "24:00:00"),
        ),
        make_pit_stop_batch(
            (1, 7, "14:01:00"),
            (1, 8, "14:01:00"),
            (1, 7, "14:00:00"),
            (1, None, "14:02:30"),
        ),
    )
    assert sorted_tuples(store.read(pit_stops.PIT_SESSIONS.name)) == [
        (1, "14:00:00", "14:02:00", 4),
        (1, "14:03:01", "14:03:01", 1),
        (2, "09:00:05", "09:00:05", 1),
    ]
