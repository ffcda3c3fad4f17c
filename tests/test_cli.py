"""Test the CLI end to end, from raw files to query results."""

import pytest

from lapledger.cli import main
from tests.championship import championship_tables
from tests.support import sorted_tuples, write_parquet


@pytest.fixture
def lapledger(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_failed_table_load_returns_exit_code_one(lapledger, tmp_path):
    (tmp_path / "years.csv").write_text(",year\n0,2019\n1,2019\n")
    assert (
        lapledger("load", tmp_path, tmp_path / "store", "--file", "years.csv=seasons")
        == 1
    )


def test_profile_handles_file_with_unknown_schema(lapledger, tmp_path, capsys):
    (tmp_path / "sprint.csv").write_text("points,note\n1,a\n2,\n3,c\n10,d\n")
    assert lapledger("profile", tmp_path / "sprint.csv") == 0
    assert "4.75" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(lapledger, store, tmp_path):
    (tmp_path / "lap_times").mkdir()
    write_parquet(
        tmp_path / "lap_times" / "1.parquet",
        "lap_times",
        championship_tables()["lap_times"],
    )
    assert (
        lapledger(
            "stream",
            "race_board",
            tmp_path,
            tmp_path,
            store.root,
            tmp_path / "progress",
        )
        == 0
    )
    assert sorted_tuples(store.read("race_board").select("laps_seen", "best_ms")) == [
        (2, 90_000)
    ]


def test_stages_and_applies_export_with_renamed_and_missing_files(
    lapledger, store, tmp_path
):
    (tmp_path / "status.csv").write_text("statusId,status\n1,Finished\n")
    assert (
        lapledger(
            "stage", tmp_path, tmp_path / "staged", "--file", "status.csv=statuses"
        )
        == 0
    )
    assert lapledger("apply", tmp_path / "staged", store.root) == 0
    assert sorted_tuples(store.read("statuses")) == [(1, "Finished")]


@pytest.mark.parametrize(("name", "unset"), [("predict_podium", "model_dir")])
def test_query_exits_when_required_parameter_is_missing(
    lapledger, tmp_path, name, unset
):
    with pytest.raises(SystemExit, match=unset):
        lapledger("query", name, tmp_path)
