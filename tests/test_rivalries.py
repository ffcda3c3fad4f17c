"""Tests for the graph and rating analyses against brute-force implementations over all driver pairs."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from lapledger.analytics import laps, ratings, teammates
from tests.support import make_tables, sorted_tuples

RESULT_COLUMNS = "raceid driverid constructorid positionorder"
YEARS = {race: [2001, 2002, 2005, None][race % 4] for race in range(15)}


@pytest.fixture(scope="module")
def results():
    """Random results with ties, duplicates, nulls, an unknown race, a single-driver race and an unbeaten driver."""
    rng = random.Random(8)
    pools = (
        [*range(16), None],
        [*range(25), 3, 3, 3, None],
        [1, 2, None],
        [*range(1, 7), None],
    )
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(130)] + [
        (1, 70, 1, 0),
        (20, 71, 1, 1),
    ]


@pytest.fixture(params=["small fields", "crowded fields"])
def field_limits(request, monkeypatch):
    """Run the test a second time with thresholds so low that races are treated as too large for one task."""
    if request.param == "crowded fields":
        for limit_name in ("_DUEL_HEAT", "_TOTAL_HEAT", "_RACES_PER_SALT"):
            monkeypatch.setattr(ratings, limit_name, 3)


def best_positions(results):
    positions_by_race = defaultdict(dict)
    for race, driver, _, position in results:
        if None not in (race, driver, position):
            positions_by_race[race][driver] = min(
                position, positions_by_race[race].get(driver, position)
            )
    return positions_by_race


def test_dominance_rank(spark, results, field_limits):
    race_positions = best_positions(results).values()
    race_counts = Counter(
        driver for positions in race_positions for driver in positions
    )
    defeats = [
        (a, b)
        for positions in race_positions
        for a, b in itertools.permutations(positions, 2)
        if positions[b] < positions[a]
    ]
    out_degree = Counter(a for a, _ in defeats)
    num_drivers = len(race_counts)
    scores = dict.fromkeys(race_counts, 1 / num_drivers)
    for _ in range(20):
        dangling_mass = sum(
            score for driver, score in scores.items() if not out_degree[driver]
        )
        inflow = {
            driver: sum(scores[a] / out_degree[a] for a, b in defeats if b == driver)
            for driver in race_counts
        }
        scores = {
            driver: 0.15 / num_drivers
            + 0.85 * (dangling_mass / num_drivers + inflow[driver])
            for driver in race_counts
        }

    actual = sorted_tuples(
        ratings.driver_dominance_rank(
            make_tables(spark, results=(RESULT_COLUMNS, results))
        )
    )
    assert actual == [
        (driver, race_counts[driver], pytest.approx(scores[driver], rel=1e-12))
        for driver in sorted(race_counts)
    ]


def test_season_ratings(spark, results, field_limits):
    years = YEARS | {20: 2002}
    elo, expected = defaultdict(lambda: 1500.0), []
    for year in (2001, 2002, 2005):
        residuals_by_driver = defaultdict(list)
        for positions in (
            positions
            for race, positions in best_positions(results).items()
            if years.get(race) == year
        ):
            for driver_a, driver_b in itertools.permutations(positions, 2):
                score = (positions[driver_a] < positions[driver_b]) + (
                    positions[driver_a] == positions[driver_b]
                ) / 2
                residuals_by_driver[driver_a].append(
                    score - 1 / (1 + 10 ** ((elo[driver_b] - elo[driver_a]) / 400))
                )
        for driver, residuals in sorted(residuals_by_driver.items()):
            previous_elo = elo[driver]
            elo[driver] += 200 * sum(residuals) / len(residuals)
            expected.append(
                pytest.approx(
                    (year, driver, len(residuals), previous_elo, elo[driver]), rel=1e-12
                )
            )

    tables = make_tables(
        spark, results=(RESULT_COLUMNS, results), races=("raceid year", years.items())
    )
    assert sorted_tuples(ratings.driver_season_ratings(tables)) == expected


def test_empty_archive_returns_no_ratings(spark):
    assert ratings.driver_dominance_rank(make_tables(spark), iterations=2).isEmpty()
    assert ratings.driver_season_ratings(make_tables(spark)).isEmpty()


def test_teammate_distance(spark):
    rng = random.Random(9)
    entries = [
        (rng.choice([*range(30), None]), rng.randrange(70), rng.choice([1, 2, None]), 1)
        for _ in range(170)
    ]
    entries += [(99, driver, 1, 1) for driver in (5, *range(100, 140))] + [
        (98, None, 1, 1),
        (98, 5, 1, 1),
    ]
    adjacency = defaultdict(set)
    for (race, a, team, _), (other_race, b, other_team, _) in itertools.permutations(
        entries, 2
    ):
        if (
            (race, team) == (other_race, other_team)
            and None not in (race, team, a, b)
            and a != b
        ):
            adjacency[a].add(b)
    frontier = {7, 8, 500}
    expected = dict.fromkeys(frontier, (0, None))
    for distance in itertools.takewhile(lambda _: frontier, itertools.count(1)):
        next_frontier = {
            teammate for driver in frontier for teammate in adjacency[driver]
        } - set(expected)
        expected |= {
            driver: (distance, min(adjacency[driver] & frontier))
            for driver in next_frontier
        }
        frontier = next_frontier
    assert 100 in expected

    drivers = [
        (7, "Ana", "Roy"),
        (8, "ANA ", "roy"),
        (500, "Ana", "Roy"),
        (9, "Äna", "Roy"),
    ]
    tables = make_tables(
        spark,
        results=(RESULT_COLUMNS, entries),
        drivers=("driverid forename surname", drivers),
    )
    actual = sorted_tuples(teammates.teammate_distance(tables, "Ana", "Roy"))
    assert actual == [(driver, *expected[driver]) for driver in sorted(expected)]
    assert teammates.teammate_distance(tables, "No", "Body").isEmpty()


def test_approx_lap_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(10)
    times = {
        1: sorted(int(rng.lognormvariate(11.4, 0.3)) for _ in range(30_000)),
        2: [5, 5, 9],
        3: [7],
    }
    rows = [
        (race, ms) for race, values in times.items() for ms in [*values, 0, None]
    ] + [(4, 1), (5, 1)]
    rng.shuffle(rows)
    races = [(1, 1), (2, 2), (3, 3), (4, None)]
    tables = make_tables(
        spark,
        lap_times=("raceid milliseconds", rows),
        races=("raceid circuitid", races),
    )
    actual = sorted_tuples(
        laps.approx_lap_quantiles(
            tables.replacing(lap_times=tables.lap_times.repartition(6))
        )
    )
    for (_, count, min_ms, *estimates, max_ms), values in zip(
        actual, times.values(), strict=True
    ):
        assert (count, min_ms, max_ms) == (len(values), values[0], values[-1])
        for p, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates, strict=True):
            min_rank = max(math.floor((p - 0.002) * count), 1)
            max_rank = min(math.ceil((p + 0.002) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_large_overlapping_teams_avoid_pairwise_expansion(spark, monkeypatch):
    row_counts = []
    original = teammates._mates_elsewhere
    monkeypatch.setattr(
        teammates,
        "_mates_elsewhere",
        lambda df: row_counts.append(original(df).count()) or original(df),
    )
    drivers_by_race = {1: range(2000), 2: range(2000), 3: range(1, 2002)}
    results = [
        (race, driver, 1, 1)
        for race, drivers in drivers_by_race.items()
        for driver in drivers
    ]
    actual_df = teammates.teammate_components(
        make_tables(spark, results=(RESULT_COLUMNS, results))
    )
    assert sorted_tuples(actual_df.groupBy("teammates").count()) == [
        (1999, 1),
        (2000, 2),
        (2001, 1999),
    ] and row_counts == [1]
