"""Test audits, profiling and validation on small datasets with synthetic errors and hand-computed results."""

from datetime import date

import pytest

from lapledger.audits import duplicates, reconcile
from lapledger.operators import integrity, profiling
from lapledger.schemas import TableSpec
from tests.support import make_dataframe, make_tables, collect_tuples, sorted_tuples


@pytest.mark.parametrize(
    ("audit", "kind"),
    [
        (reconcile.reconcile_driver_standings, "driver"),
        (reconcile.reconcile_constructor_standings, "constructor"),
    ],
)
def test_reconciles_standings_with_season_to_date_totals(spark, audit, kind):
    published = [
        (1, 1, 7, 9.0005, 1),
        (2, 2, 7, 9.0, 1),
        (3, 3, 7, 9.0, 1),
        (4, 4, 7, None, 0),
        (5, 1, 8, 0.0, 1),
    ]
    tables = make_tables(
        spark,
        races=(
            "raceid year round",
            [(1, 2000, 1), (2, 2000, 2), (3, 2000, 3), (4, 2001, 1)],
        ),
        results=(
            f"raceid {kind}id points position",
            [(1, 7, 9.0, 1), (3, 7, 6.0, 2), (3, 7, None, None)],
        ),
        **{
            f"{kind}_standings": (
                f"{kind}standingsid raceid {kind}id points wins",
                published,
            )
        },
    )
    expected = [
        (3, 3, 7, 9.0, 15.0, 1, 1),
        (4, 4, 7, None, 0.0, 0, 0),
        (5, 1, 8, 0.0, 0.0, 1, 0),
    ]
    assert sorted_tuples(audit(tables)) == expected


def test_reconciles_constructor_points_in_both_directions(spark):
    columns = "raceid constructorid points"
    published = [(1, 1, 5.0), (1, 2, 5.0), (1, 2, 5.0), (1, 3, None), (None, 1, 1.0)]
    results = [(1, 1, 3.0), (1, 1, 2.0005), (1, 2, 5.0), (1, 4, 1.0)]
    tables = make_tables(
        spark, constructor_results=(columns, published), results=(columns, results)
    )
    assert sorted_tuples(reconcile.reconcile_constructor_points(tables)) == [
        (1, 2, 10.0, 5.0, "points_differ"),
        (1, 3, 0.0, None, "only_published"),
        (1, 4, None, 1.0, "only_results"),
    ]


def test_lap_reconciliation_assigns_first_matching_status_per_driver(spark):
    laps = [(1, driver, lap, 50) for driver in range(5) for lap in (1, 3, 3)]
    results = [
        (1, 1, 1, None, 100),
        (2, 1, 2, 2, None),
        (3, 1, 3, 2, 101),
        (9, 1, 4, 7, 1),
        (4, 1, 4, 2, 100),
    ]
    tables = make_tables(
        spark,
        lap_times=("raceid driverid lap milliseconds", laps),
        results=("resultid raceid driverid laps milliseconds", results),
    )
    assert sorted_tuples(reconcile.reconcile_laps_with_results(tables)) == [
        (1, 0, 2, 3, 100, None, None, None, "no_result"),
        (1, 1, 2, 3, 100, 1, None, 100, "laps_differ"),
        (1, 2, 2, 3, 100, 2, 2, None, "untimed"),
        (1, 3, 2, 3, 100, 3, 2, 101, "time_differs"),
        (1, 4, 2, 3, 100, 4, 2, 100, "agrees"),
    ]


def test_validates_duration_strings_against_milliseconds(spark):
    laps = "lap time milliseconds", [
        (1, "1:61.000", 121_000),
        (2, "1:01.000", 61_001),
        (3, None, 5),
        (3, None, 5),
    ]
    stops = "lap duration milliseconds", [(4, "1:00:00.000", None), (5, "20.5", 20_500)]
    assert sorted_tuples(
        reconcile.audit_duration_text(
            make_tables(spark, lap_times=laps, pit_stops=stops)
        )
    ) == [
        ("lap_times", None, None, 2, "1:01.000", 61_000, 61_001, "differs"),
        ("lap_times", None, None, 3, None, None, 5, "unreadable"),
        ("pit_stops", None, None, 4, "1:00:00.000", 3_600_000, None, "no_milliseconds"),
        ("pit_stops", None, None, 5, "20.5", None, 20_500, "unreadable"),
    ]


def test_duplicate_candidates_are_within_edit_distance_two_and_not_transitive(spark):
    dob = date(1990, 1, 1)
    names = [
        ("Ana", "Roy"),
        (" ANA", "roy "),
        ("Ana", "Royal"),
        ("Ana", "Royale"),
        ("Aná", "Roy"),
        ("Ana", ""),
    ]
    drivers = [(driver_id, *name, dob) for driver_id, name in enumerate(names)] + [
        (9, "Ana", "Roy", None)
    ]
    tables = make_tables(spark, drivers=("driverid forename surname dob", drivers))
    expected = [(0, 1, dob, 0), (0, 2, dob, 2), (1, 2, dob, 2), (2, 3, dob, 1)]
    assert sorted_tuples(duplicates.duplicate_driver_candidates(tables)) == expected


def test_profiling_distinguishes_nulls_from_missing_value_marker(spark):
    df = make_dataframe(
        spark, "id bigint, note string", [(10, ""), (-1, None), (9, None), (0, r"\N")]
    )
    assert collect_tuples(profiling.preview(df, ["id"], 2)) == [(-1, None), (0, r"\N")]
    assert collect_tuples(profiling.shape(df)) == [(4, 2)]
    assert sorted_tuples(profiling.null_counts(df)) == [("id", 0), ("note", 2)]
    missingness_df = profiling.missingness_matrix(df, "id", 10).filter(
        "column_name = 'note'"
    )
    assert sorted_tuples(missingness_df) == [
        (-1, "note", 1, 1, 0),
        (0, "note", 2, 1, 1),
        (1, "note", 1, 0, 0),
    ]


def test_counts_type_and_length_violations(spark):
    df = make_dataframe(
        spark,
        "laps string, name string",
        [("3.0", "é" * 255), ("1.5", "x" * 256), (r"\N", None)],
    )
    violations_df = integrity.count_type_violations(
        df, TableSpec.of("cars", "laps int, name string")
    )
    assert sorted_tuples(violations_df) == [
        ("laps", "int", 2, 1, 3),
        ("name", "varchar(255)", 2, 1, 256),
    ]
