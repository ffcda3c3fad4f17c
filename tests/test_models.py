"""Tests for model accuracy on held-out seasons, data leakage, and detection of injected faults."""

import json
import random

import numpy as np
import pytest
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql.functions import expr, lit, make_date

from lapledger.models import anomalies, clusters, effects, lap_time, outcomes, queries
from lapledger.sources.archive import typed_tables
from tests.support import sample_dir, make_tables, collect_tuples, sorted_tuples


@pytest.fixture(scope="module")
def sample(spark):
    return typed_tables(spark, sample_dir("sf0.01"))


@pytest.mark.parametrize(
    ("predict", "model_class", "error_ratio"),
    [
        (outcomes.predict_podium, GeneralizedLinearRegressionModel, 1.0),
        (outcomes.predict_retirement, GeneralizedLinearRegressionModel, 1.02),
        (lap_time.predict_lap_time, LinearRegressionModel, 0.75),
    ],
)
def test_model_meets_baseline_error_ratio_and_is_saved(
    sample, tmp_path, predict, model_class, error_ratio
):
    forecast = predict(sample, str(tmp_path))
    actual, predicted, baseline = np.array(
        [row[-3:] for row in forecast.rows.collect()], float
    ).T
    abs_errors = np.abs([predicted - actual, baseline - actual])
    errors = (
        np.minimum(abs_errors, 30_000)
        if model_class is LinearRegressionModel
        else abs_errors**2
    ).mean(axis=1)
    assert [forecast.model_error, forecast.baseline_error] == pytest.approx(errors)
    assert errors[0] < error_ratio * errors[1] and (predicted != baseline).mean() > 0.9
    evaluation = json.loads((tmp_path / "evaluation.json").read_text())
    assert (
        evaluation["model_error"] == forecast.model_error
        and evaluation["rows"] == forecast.rows.count()
    )
    assert model_class.load(str(tmp_path / "model")).numFeatures == len(
        evaluation["features"]
    )


@pytest.mark.parametrize(
    "predict", [outcomes.predict_podium, outcomes.predict_retirement]
)
def test_forecast_has_no_leakage_from_same_day_or_later_outcomes(
    spark, hostile_dir, tmp_path, predict
):
    tables = typed_tables(spark, hostile_dir)
    tables = tables.replacing(
        races=tables.races.withColumn("date", make_date("year", lit(6), lit(1)))
    )
    results_df = tables.results.join(tables.races.select("raceid", "year"), "raceid")
    perturbed_df = results_df.withColumns(
        {
            name: expr(f"if(year >= 2021, 2, {name})")
            for name in ("position", "positionorder", "points", "laps")
        }
    )

    def get_predictions(source, subdir):
        df = predict(source, str(tmp_path / subdir)).rows.join(
            results_df.filter("year <= 2021"), "resultid", "semi"
        )
        return dict(collect_tuples(df.select("resultid", "probability")))

    expected = get_predictions(tables, "honest")
    assert expected and all(0 <= probability <= 1 for probability in expected.values())
    assert get_predictions(
        tables.replacing(results=perturbed_df.drop("year")), "rewritten"
    ) == pytest.approx(expected)


def test_lap_forecast_has_no_leakage_from_current_or_later_laps(sample, tmp_path):
    laps_df = sample.lap_times.join(sample.races.select("raceid", "year"), "raceid")
    slowed_df = laps_df.withColumn(
        "milliseconds", expr("milliseconds * if(year >= 2020 AND lap >= 12, 2, 1)")
    )

    def get_predictions(source, subdir):
        df = lap_time.predict_lap_time(source, str(tmp_path / subdir)).rows.filter(
            "lap = 12"
        )
        return {(row.raceid, row.driverid): row.predicted_ms for row in df.collect()}

    expected = get_predictions(sample, "honest")
    assert expected and get_predictions(
        sample.replacing(lap_times=slowed_df.drop("year")), "slowed"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_podium,
        queries.predict_retirement,
        queries.predict_lap_time,
        queries.driver_and_team_effects,
        queries.cluster_driver_profiles,
        queries.detect_lap_anomalies,
    ],
)
def test_empty_archive_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_effects_match_closed_form_ridge_solution(spark):
    rng = random.Random(11)
    rows = [
        (driver := rng.randrange(12), rng.randrange(4), driver + rng.randrange(8))
        for _ in range(300)
    ]
    rows += [(0, 0, 1)] * 150
    design = np.array(
        [[*np.eye(12)[driver], *np.eye(4)[team]] for driver, team, _ in rows]
    )
    positions = np.array([position for *_, position in rows])
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(16), design.T @ (positions - positions.mean())
    )

    rows_with_nulls = [(None, 1, 5), (1, None, 5), (1, 1, None)]
    tables = make_tables(
        spark, results=("driverid constructorid positionorder", rows + rows_with_nulls)
    )
    entities = [("driver", i) for i in range(12)] + [
        ("constructor", i) for i in range(4)
    ]
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(effects.driver_and_team_effects(tables))
    } == {
        entity: (entries, pytest.approx(effect, abs=0.01))
        for entity, entries, effect in zip(
            entities, design.sum(axis=0), coefficients, strict=True
        )
    }


def test_clusters_converge_with_lower_inertia_than_finishing_order_bins(
    sample, tmp_path
):
    rows = np.array(
        collect_tuples(
            clusters.cluster_driver_profiles(sample, str(tmp_path)).orderBy(
                "mean_order", "driverid"
            )
        )
    )
    features = rows[:, 1:4]
    labels = rows[:, 4].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    groups = [points[labels == label] for label in range(5)]
    centroids = np.array([group.mean(axis=0) for group in groups])

    def compute_inertia(point_groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in point_groups)

    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert compute_inertia(groups) < compute_inertia(np.array_split(points, 5))
    saved = json.loads((tmp_path / "clusters.json").read_text())
    assert np.allclose(
        [list(centroid.values()) for centroid in saved["centres"]], centroids, atol=0.01
    )


def test_identical_profiles_form_one_cluster(spark, tmp_path):
    rows = (
        [(driver, 3, 4, 4) for driver in (1, 2) for _ in range(5)]
        + [(3, 1, 1, 1)] * 4
        + [(3, 0, 1, 1)]
    )
    tables = make_tables(spark, results=("driverid grid positionorder position", rows))
    actual = sorted_tuples(clusters.cluster_driver_profiles(tables, str(tmp_path)))
    assert actual == [(1, 3.0, 4.0, 1.0, 0), (2, 3.0, 4.0, 1.0, 0)]


def test_timing_fault_model_has_high_recall_and_precision_on_later_seasons(
    spark, tmp_path
):
    predictions_df = queries.predict_timing_faults(
        spark, sample_dir("sf0.01"), str(tmp_path)
    ).dropna()
    corrected, flagged = np.array(
        predictions_df.selectExpr("corrected", "probability > 0.5").collect()
    ).T
    assert flagged[corrected].mean() > 0.8 and corrected[flagged].mean() > 0.9


def test_distinguishes_injected_timing_faults_from_racing_incidents(spark, tmp_path):
    """Race 1 has lap times for eight cars and race 2 for one. All times, valid and corrupted, are synthetic."""
    rng = random.Random(12)
    cars = [(1, driver) for driver in range(1, 9)] + [(2, 1)]
    injected_anomalies = {
        (1, 1, 5): (0.5, "too_fast"),
        (1, 2, 6): (2.0, "missed_crossing"),
        (1, 3, 7): (10.0, "too_slow"),
        (1, 4, 8): (0.0, "no_time"),
        (1, 5, 9): (1.08, "driver_error"),
        (1, 6, 10): (1.27, "pit_lap"),
        (1, 7, 11): (1.27, "unrecorded_stop"),
        (1, 8, 12): (1.0, "conflicting_times"),
        (2, 1, 5): (0.7, "too_fast"),
        (2, 1, 9): (2.0, "missed_crossing"),
        **{(*car, lap): (1.35, "slow_period") for car in cars for lap in (15, 16, 17)},
        **{(*car, 22): (25.0, "suspension") for car in cars},
    }
    rows = []
    for race, driver in cars:
        for lap in range(1, 31):
            factor, kind = injected_anomalies.get((race, driver, lap), (1.0, "normal"))
            milliseconds = int(factor * rng.gauss(90_000 + 300 * driver, 200))
            rows.append(
                (
                    race,
                    driver,
                    lap,
                    driver,
                    milliseconds,
                    "1:00.000" if kind == "conflicting_times" else None,
                )
            )

    tables = make_tables(
        spark,
        lap_times=("raceid driverid lap position milliseconds time", rows + rows[:20]),
        pit_stops=(
            "raceid driverid lap milliseconds",
            [(1, 6, 10, 24_000)] * 2 + [(None, None, None, 1)],
        ),
        races=("raceid circuitid", [(1, 1)]),
    )
    laps = anomalies.classify_laps(tables, str(tmp_path)).collect()
    assert len(laps) == len(rows)
    detected_anomalies = {lap[:3]: lap.kind for lap in laps if lap.kind != "normal"}
    assert detected_anomalies == {
        key: kind for key, (_, kind) in injected_anomalies.items()
    }
    assert sum(lap.timing_fault for lap in laps) == 7
