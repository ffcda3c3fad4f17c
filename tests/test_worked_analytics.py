"""Test analytics on small synthetic datasets with hand-computed results, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from lapledger.analytics import careers, laps, pit_stops, qualifying, seasons, teammates
from tests.support import make_tables, sorted_tuples

YEARS = "raceid year", [(1, 2000), (2, 2001), (3, 2003), (4, None)]
LAP_TIME_COLUMNS = "raceid driverid lap milliseconds"
LAP_POSITION_COLUMNS = "raceid driverid lap position"


def make_lap_rows(race, driver, *values):
    """Build one row per value, numbering laps from 1. Pass ``...`` to omit a lap."""
    return [
        (race, driver, lap, value)
        for lap, value in enumerate(values, start=1)
        if value is not ...
    ]


@pytest.mark.parametrize(
    ("rank", "competitor"),
    [
        (seasons.season_driver_ranking, "driverid"),
        (seasons.season_constructor_ranking, "constructorid"),
    ],
)
def test_points_ties_are_broken_by_wins_and_remaining_ties_share_rank(
    spark, rank, competitor
):
    results = [
        (1, 7, 5.0, 1),
        (1, 8, 5.0, 2),
        (1, 9, 5.0001, 3),
        (1, 6, None, None),
        (1, None, 9.0, 1),
    ]
    results += [(2, 7, 1.0, 4), (2, 7, 1.0, 4), (3, 7, 3.0, 1), (4, 7, 9.0, 1)]
    tables = make_tables(
        spark, races=YEARS, results=(f"raceid {competitor} points position", results)
    )
    assert sorted_tuples(rank(tables)) == [
        (2000, 6, 1, 0.0, 0, 4, None),
        (2000, 7, 1, 5.0, 1, 1, None),
        (2000, 8, 1, 5.0, 0, 2, None),
        (2000, 9, 1, 5.0001, 0, 2, None),
        (2001, 7, 2, 2.0, 0, 1, 5.0),
        (2003, 7, 1, 3.0, 1, 1, None),
    ]


def test_status_share_groups_by_text_and_maps_unknown_ids_to_null(spark):
    statuses = "statusid status", [(1, "Engine"), (2, "Engine"), (3, "engine")]
    results = "raceid statusid constructorid", [
        (1, 1, 5),
        (1, 2, 5),
        (1, 3, None),
        (1, 9, 5),
        (1, None, 6),
        (4, 1, 5),
    ]
    tables = make_tables(spark, races=YEARS, statuses=statuses, results=results)
    assert sorted_tuples(seasons.status_share_by_season(tables)) == [
        (2000, None, 2, 2, 40.0),
        (2000, "Engine", 2, 1, 40.0),
        (2000, "engine", 1, 0, 20.0),
    ]


def test_cube_distinguishes_null_values_from_subtotals(spark):
    tables = make_tables(
        spark,
        races=("raceid year circuitid", [(1, 2000, 1)]),
        circuits=("circuitid country", [(1, "Peru")]),
        constructors=("constructorid nationality", [(5, "Swiss")]),
        results=(
            "raceid driverid constructorid points position",
            [(1, 7, 5, 9.0, 1), (1, 7, 6, None, 2)],
        ),
    )
    cube = sorted_tuples(seasons.results_cube(tables))
    assert len(cube) == 12 and cube[:3] + cube[-1:] == [
        (0, 2000, "Peru", None, 1, 1, 0.0, 0),
        (0, 2000, "Peru", "Swiss", 1, 1, 9.0, 1),
        (1, 2000, "Peru", None, 2, 1, 9.0, 1),
        (7, None, None, None, 2, 1, 9.0, 1),
    ]


def test_career_summary_joins_do_not_fan_out(spark):
    results = [(1, 7, 5, 1, 9.0), (3, 7, 6, 3, 4.0), (99, 7, None, 4, None)]
    tables = make_tables(
        spark,
        races=YEARS,
        drivers=("driverid", [(7,), (8,)]),
        results=("raceid driverid constructorid position points", results),
        qualifying=("raceid driverid position", [(1, 7, 1), (1, 7, 1), (3, 7, 2)]),
        lap_times=(LAP_POSITION_COLUMNS, make_lap_rows(1, 7, 1, 1, 1, 2) * 2),
    )
    assert sorted_tuples(careers.driver_career_summary(tables)) == [
        (7, 3, 1, 2, 13.0, 2, 2000, 2003, 2, 3),
        (8, 0, 0, 0, 0.0, 0, None, None, 0, 0),
    ]


def test_team_spells_split_on_year_gaps_but_not_on_overlapping_teams(spark):
    results = [
        (1, 7, 5, 1.0),
        (2, 7, 5, None),
        (2, 7, 6, 2.0),
        (3, 7, 5, 4.0),
        (4, 7, 5, 8.0),
        (1, 7, None, 8.0),
    ]
    tables = make_tables(
        spark, races=YEARS, results=("raceid driverid constructorid points", results)
    )
    assert sorted_tuples(careers.driver_team_spells(tables)) == [
        (7, 5, 2000, 2001, 1, 2, 1.0),
        (7, 5, 2003, 2003, 2, 1, 4.0),
        (7, 6, 2001, 2001, 1, 1, 2.0),
    ]


def test_pre_race_form_uses_365_day_window_excluding_race_day(spark):
    days = [date(2001, 1, 1), date(2001, 1, 1), date(2002, 1, 1), date(2002, 1, 2)]
    results = [
        (0, 0, 7, 1.0, 2),
        (1, 1, 7, 2.0, 5),
        (2, 2, 7, None, None),
        (3, 3, 7, 8.0, 1),
    ]
    columns = "resultid raceid driverid points positionorder"
    tables = make_tables(
        spark, races=("raceid date", enumerate(days)), results=(columns, results)
    )
    assert sorted_tuples(careers.pre_race_form(tables)) == [
        (0, 7, days[0], 0, 0.0, None, None),
        (1, 7, days[1], 0, 0.0, None, None),
        (2, 7, days[2], 2, 3.0, 3.5, 365),
        (3, 7, days[3], 1, 0.0, None, 1),
    ]


def test_qualifying_ties_prefer_later_session_and_equal_times_share_rank(spark):
    entries = [
        (1, 1, 7, "1:00.000", "60.000", None),
        (2, 1, 8, "1:00.000", r"\N", " 1.000"),
        (3, 1, None, "1:02.000", "", "1:01.500"),
        (4, 1, 9, "fast", None, None),
        (5, None, 9, "1.000", None, None),
    ]
    tables = make_tables(
        spark, qualifying=("qualifyid raceid driverid q1 q2 q3", entries)
    )
    assert sorted_tuples(qualifying.qualifying_gap_to_best(tables)) == [
        (1, 1, 7, 60_000, "q2", 0, 1),
        (2, 1, 8, 60_000, "q1", 0, 1),
        (3, 1, None, 61_500, "q3", 1500, 3),
    ]


def test_pole_conversion_deduplicates_poles_and_uses_best_finish(spark):
    tables = make_tables(
        spark,
        circuits=("circuitid name", [(1, "Ring")]),
        races=("raceid circuitid", [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)]),
        qualifying=(
            "raceid driverid position",
            [(race, 7, 1) for race in (1, 1, 2, 3, 4, 5)] + [(1, 8, 2)],
        ),
        results=(
            "raceid driverid position",
            [(1, 7, 6), (1, 7, 1), (2, 7, 3), (3, 7, None), (5, 7, 1)],
        ),
    )
    assert sorted_tuples(qualifying.pole_conversion_by_circuit(tables)) == [
        (1, "Ring", 4, 1, 2, 2, 25.0)
    ]


def test_lap_gaps_span_minute_boundaries_and_stop_at_missing_lap(spark):
    times = (
        make_lap_rows(1, 7, 50_000, 90_000) * 2
        + make_lap_rows(1, 8, 50_000, 0, 1)
        + make_lap_rows(1, 9, 200_000, 1)
    )
    assert sorted_tuples(
        laps.lap_gaps(make_tables(spark, lap_times=(LAP_TIME_COLUMNS, times)))
    ) == [
        (1, 7, 1, 50_000, 0, None, None),
        (1, 7, 2, 140_000, 0, None, None),
        (1, 8, 1, 50_000, 0, 7, 0),
        (1, 9, 1, 200_000, 150_000, 8, 150_000),
        (1, 9, 2, 200_001, 60_001, 7, 60_001),
    ]


def test_lead_spell_ends_at_missing_lap_or_null_position(spark):
    positions = make_lap_rows(1, 7, 1, 1, ..., 1, None, 1) * 2 + make_lap_rows(
        1, 8, 2, 2, 2, 2, 2, 1, 1
    )
    assert sorted_tuples(
        laps.race_lead_spells(
            make_tables(spark, lap_times=(LAP_POSITION_COLUMNS, positions))
        )
    ) == [
        (1, 7, 1, 2, 2, False),
        (1, 7, 4, 4, 1, False),
        (1, 7, 6, 6, 1, False),
        (1, 8, 6, 7, 2, True),
    ]


def test_pace_is_relative_to_race_median(spark):
    times = (
        make_lap_rows(1, 7, 50, 75, 0) * 2
        + make_lap_rows(1, 8, 125, 400)
        + make_lap_rows(4, 7, 1)
    )
    assert sorted_tuples(
        laps.driver_season_pace(
            make_tables(spark, races=YEARS, lap_times=(LAP_TIME_COLUMNS, times))
        )
    ) == [
        (2000, 7, 1, 2, 0.5, 0.625),
        (2000, 8, 1, 2, 1.25, 2.625),
    ]


def test_circuit_record_requires_faster_time_and_breaks_ties_by_lowest_ids(spark):
    days = [date(2000, 5, day) for day in (1, 1, 2, 3)]
    times = (
        make_lap_rows(0, 8, 90, 80, 80)
        + make_lap_rows(1, 7, 80)
        + make_lap_rows(2, 6, 80, 0)
        + make_lap_rows(3, 9, 79)
    )
    races = "raceid circuitid date", [(race, 1, day) for race, day in enumerate(days)]
    tables = make_tables(spark, races=races, lap_times=(LAP_TIME_COLUMNS, times))
    assert sorted_tuples(laps.circuit_record_progression(tables)) == [
        (1, days[0], 0, 8, 2, 80, None),
        (1, days[3], 3, 9, 1, 79, 80),
    ]
    expected_fastest = [(1, 1, 9, 3, 1, 79), (1, 2, 6, 2, 1, 80), (1, 3, 7, 1, 1, 80)]
    assert (
        sorted_tuples(laps.fastest_laps_by_circuit(tables, places=3))
        == expected_fastest
    )


def test_pit_stop_ranking_uses_constructor_from_lowest_result_id(spark):
    results = "resultid raceid driverid constructorid", [
        (2, 1, 7, 4),
        (1, 1, 7, 5),
        (3, 1, 8, 6),
        (4, 1, 9, 4),
    ]
    stops = LAP_TIME_COLUMNS, make_lap_rows(1, 7, 20, 30) * 2 + make_lap_rows(
        1, 8, 25, 0
    ) + make_lap_rows(1, 9, 10, 26, 900) + make_lap_rows(1, 10, 1)
    assert sorted_tuples(
        pit_stops.pit_stop_ranking(
            make_tables(spark, races=YEARS, results=results, pit_stops=stops)
        )
    ) == [
        (2000, 4, 3, 10, 26.0, 3),
        (2000, 5, 2, 20, 25.0, 1),
        (2000, 6, 1, 25, 25.0, 1),
    ]


def test_pit_lap_ends_stint_even_without_lap_time(spark):
    times = make_lap_rows(1, 7, 99, 80, 82, 84, 120, 81, ..., 83)
    stops = [(1, 7, 5), (1, 7, 5), (1, 7, 7), (1, 7, 8)]
    tables = make_tables(
        spark,
        lap_times=(LAP_TIME_COLUMNS, times),
        pit_stops=("raceid driverid lap", stops),
    )
    assert sorted_tuples(pit_stops.stint_degradation(tables)) == [
        (1, 7, 1, 1, 5, 5, 3, 82.0, 2.0),
        (1, 7, 2, 6, 6, 1, 1, 81.0, None),
        (1, 7, 3, 8, 8, 1, 0, None, None),
    ]


def test_undercut_requires_rival_stop_within_three_laps(spark):
    positions = [
        row
        for race in (1, 2, 3)
        for row in make_lap_rows(race, 7, 2, 2, 2, 1, 1, None)
        + make_lap_rows(race, 8, 1, 1, 1, 2, 2, 2)
    ]
    stops = [(1, 7, 2), (1, 8, 3), (2, 7, 2), (2, 8, 5), (3, 7, 2), (3, 8, 6)]
    tables = make_tables(
        spark,
        lap_times=(LAP_POSITION_COLUMNS, positions),
        pit_stops=("raceid driverid lap", stops),
    )
    assert sorted_tuples(pit_stops.pit_stop_undercuts(tables)) == [
        (1, 7, 2, 8, 3, True),
        (2, 7, 2, 8, 5, None),
    ]


def test_head_to_head_counts_equal_position_order_as_draw(spark):
    results = [
        (1, 5, 7, 9),
        (1, 5, 7, 1),
        (1, 5, 8, 2),
        (2, 5, 7, 3),
        (2, 5, 8, 3),
        (2, 6, 9, 1),
        (2, 5, 6, None),
    ]
    tables = make_tables(
        spark, results=("raceid constructorid driverid positionorder", results)
    )
    assert sorted_tuples(teammates.teammate_head_to_head(tables)) == [
        (5, 7, 8, 2, 1, 0)
    ]
