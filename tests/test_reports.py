"""Tests for report values, ordering, parameters and publishing, using a championship with hand-computed results."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from lapledger.reports import standard
from lapledger.reports.adhoc import run_sql
from lapledger.sources.archive import typed_tables
from tests.championship import championship_tables
from tests.support import collect_tuples, write_archive


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return typed_tables(
        spark,
        write_archive(tmp_path_factory.mktemp("championship"), championship_tables()),
    )


def test_points_by_season_merges_same_name_drivers_and_prevents_sql_injection(tables):
    assert collect_tuples(standard.driver_points_by_season(tables, "ANA ", "roy")) == [
        (2019, 25.5),
        (2021, 0.0),
    ]
    assert collect_tuples(standard.driver_points_by_season(tables, "Bo", "Lee")) == [
        (2019, 25.0),
        (2021, 25.0),
    ]
    assert (
        collect_tuples(standard.driver_points_by_season(tables, "Bo", "x' OR '1' = '1"))
        == []
    )


def test_retirement_rate_includes_unknown_statuses_in_denominator(tables):
    assert collect_tuples(standard.retirement_rate_by_season(tables)) == [
        (2019, 1, pytest.approx(100 / 6))
    ]
    assert collect_tuples(standard.retirement_rate_by_season(tables, "%")) == []


def test_leaderboards_sort_descending_and_keep_same_name_drivers_separate(tables):
    assert collect_tuples(standard.poles_by_driver(tables)) == [
        ("Ana", "Roy", 2),
        ("Bo", "Lee", 1),
    ]
    assert collect_tuples(standard.wins_by_constructor(tables)) == [
        ("Adler", 2),
        ("AFX", 1),
    ]
    assert collect_tuples(standard.races_by_circuit(tables)) == [
        ("North Ring", "Sweden", 2),
        ("Bay Street", "Chile", 1),
    ]
    assert collect_tuples(standard.wins_by_driver(tables)) == [
        ("Ana", "Roy", 1),
        ("Bo", "Lee", 1),
        ("Bo", "Lee", 1),
    ]


def test_finishers_are_sorted_by_date(tables):
    assert collect_tuples(standard.finishers_at_position(tables, 2019, 1)) == [
        (date(2019, 3, 31), "Sweden", "North GP", "Ana", "Roy", "1"),
        (date(2019, 4, 1), "Chile", "Bay GP", "Bo", "Lee", "1"),
    ]


def test_tenure_spans_gap_years_and_sorts_longest_first(tables):
    assert collect_tuples(standard.driver_tenure_at_constructor(tables, "adler")) == [
        ("Adler", "Bo", "Lee", 3, 2019, 2021, 3),
        ("Adler", None, "Solo", 1, 2019, 2019, 1),
    ]


def test_lists_are_sorted_for_display(tables):
    names = [None, "Adler", "Äero", "AFX", "bolt"]
    assert [row.name for row in standard.constructor_names(tables).collect()] == names
    assert [
        row.name for row in standard.constructor_directory(tables).collect()
    ] == names
    assert [row.year for row in standard.season_openers(tables).collect()] == [
        2021,
        2019,
    ]


@pytest.mark.parametrize(
    "label", ["it's :year; --", "\\' OR 1=1 /*", "{races} ${java.home}", "''", "\\"]
)
def test_sql_parameters_are_bound_as_literals(spark, tables, label):
    statement = """
        WITH held AS (SELECT * FROM races WHERE year = :year)
        SELECT count(*) AS seasons, :label AS label, '{}' AS braces FROM held;"""
    assert collect_tuples(
        run_sql(spark, tables, statement, {"year": 2019, "label": label})
    ) == [(2, label, "{}")]
    assert not spark.catalog.listTables()


def test_sql_fails_on_unbound_parameter(spark, tables):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, tables, "SELECT * FROM races WHERE year = :year", {"other": 1})
