"""Tests for building the star schema, resuming a build, and merging late-arriving rows."""

import itertools
import json

import pytest

from lapledger.operators.integrity import find_key_violations
from lapledger.sources.archive import typed_tables
from lapledger.warehouse import refresh
from lapledger.warehouse.facts import fact_race_results
from tests.championship import championship_tables
from tests.support import make_operational_table, sorted_tuples, write_archive


def with_second_qualifying_row(spark, tmp_path, position):
    tables = championship_tables()
    tables["qualifying"].append(
        {"qualifyid": 9, "raceid": 10, "driverid": 1, "position": position}
    )
    return typed_tables(spark, write_archive(tmp_path, tables))


def pit_totals(fact_df):
    return sorted_tuples(
        fact_df.select(
            "race_result_id",
            "qualifying_position",
            "pit_stops",
            "total_pit_stop_duration",
        )
    )


def test_duplicate_qualifying_row_inflates_pit_totals(spark, tmp_path):
    assert pit_totals(
        fact_race_results(with_second_qualifying_row(spark, tmp_path, 1))
    )[0] == (1, 1, 4, 83.5)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_keeps_latest_standing_regardless_of_batch_order(spark, store, order):
    batches = [
        [(1, 10, 1, 25.0), (2, 10, 2, 18.0), (3, None, 2, 1.0)],
        [(5, 10, 1, None), (4, 10, 1, 20.0)],
        [(6, 11, 1, 30.0)],
    ]
    for batch_index in itertools.chain(order, [0]):
        batch_df = make_operational_table(
            spark,
            "driver_standings",
            "driverstandingsid raceid driverid points",
            batches[batch_index],
        )
        change_count = refresh.merge_driver_standings(store, batch_df)
    assert change_count == 0
    current_df = store.read(refresh.CURRENT_STANDINGS.name).select(
        "race_id", "driver_id", "points", "source_id"
    )
    assert sorted_tuples(current_df) == [
        (10, 1, None, 5),
        (10, 2, 18.0, 2),
        (11, 1, 30.0, 6),
    ]
    quarantined_df = store.read(refresh.CURRENT_STANDINGS.quarantine.name)
    assert sorted_tuples(quarantined_df.select("source_id", "reason")) == [
        (3, "null_key")
    ]
