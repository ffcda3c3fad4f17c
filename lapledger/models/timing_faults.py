"""Timing fault classifier for the raw lap feed, trained on corrections in earlier seasons' published lap times."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag, lead, lit, when

from lapledger.analytics.common import join_race_columns
from lapledger.models.anomalies import with_expected_lap_time
from lapledger.models.training import (
    FIRST_TEST_YEAR,
    Forecast,
    feature_vector,
    publish_forecast,
)
from lapledger.operators.cleaning import conform
from lapledger.runtime import Scratch
from lapledger.schemas import CAR_KEY, LAP_KEY, OPERATIONAL
from lapledger.sources.tables import Tables


def _bucketize_ratio(ratio_sql: str) -> str:
    """Build SQL that bins a lap time fraction on an asinh scale, so rare large values get their own tree splits."""
    return f"round(6 * asinh(100 * ({ratio_sql})))"


_FEATURES = {
    "excess": _bucketize_ratio("excess"),
    "excess_before": _bucketize_ratio("excess_before"),
    "excess_after": _bucketize_ratio("excess_after"),
    "left_by_a_neighbour": _bucketize_ratio(
        "least(abs(excess + excess_before), abs(excess + excess_after))"
    ),
    "off_usual_pace": _bucketize_ratio("milliseconds / usual_ms - 1"),
    "field_held_up": _bucketize_ratio("expected_ms / usual_ms - 1"),
    "first_lap": "lap = 1",
    "pitted": "pitted",
    "stop_untimed": "pitted AND pit_ms IS NULL",
    "witnessed": "witnessed",
}


def predict_timing_faults(
    tables: Tables,
    feed: DataFrame,
    model_dir: str,
    first_test_year: int = FIRST_TEST_YEAR,
) -> Forecast:
    """Predict each feed lap's timing fault ``probability`` with a decision tree on that lap and adjacent laps.

    ``corrected`` is true if the published time differs from the feed's, and null if there is no published time.
    Published times are used only as labels; features come from the feed and the pit stops. The error metric is mean
    squared error, and the baseline is the correction rate in the training seasons.
    """
    with Scratch(feed.sparkSession) as scratch:
        is_training = expr(f"year < {first_test_year} AND corrected IS NOT NULL")
        label = col("corrected").cast("double")
        # Bin before saving: binned features take only a few bits each on disk, unlike the raw ratios.
        feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
        features_df = _labelled_laps(tables, feed).selectExpr(
            *LAP_KEY, "year", "milliseconds", "corrected", *feature_exprs
        )
        laps, metrics = scratch.save_measured(
            features_df, share=avg(when(is_training, label))
        )
        laps = laps.withColumns(
            {
                "label": label,
                "features": feature_vector({name: name for name in _FEATURES}),
            }
        )
        test_df, baseline = laps.filter(f"year >= {first_test_year}"), lit(
            metrics["share"] or 0.0
        )

        model, probability = None, baseline
        if metrics["share"]:
            model = DecisionTreeClassifier(
                maxDepth=8, maxBins=200, minInstancesPerNode=10
            ).fit(laps.filter(is_training))
            test_df, probability = (
                model.transform(test_df),
                vector_to_array("probability")[1],
            )
        scored_df = test_df.select(
            *LAP_KEY,
            "milliseconds",
            "corrected",
            probability.alias("probability"),
            baseline.alias("baseline"),
        )
        errors = ((col(name) - label) ** 2 for name in ("probability", "baseline"))
        return publish_forecast(
            model, {"features": _FEATURES}, scored_df, model_dir, *errors
        )


def _labelled_laps(tables: Tables, feed: DataFrame) -> DataFrame:
    """Label each timed feed lap and add the relative deviation from expected time for it and its adjacent laps."""
    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap")
    published = tables.lap_times.filter("milliseconds > 0").selectExpr(
        *LAP_KEY, "milliseconds AS final_ms"
    )
    laps = (
        with_expected_lap_time(
            tables.replacing(lap_times=conform(feed, OPERATIONAL["lap_times"])),
            notes=published,
        )
        .filter("milliseconds > 0")
        .withColumn("excess", col("ratio") - 1)
        .withColumns(
            {
                "excess_before": lag("excess").over(car_window),
                "excess_after": lead("excess").over(car_window),
            }
        )
    )
    return join_race_columns(
        laps.withColumn("corrected", expr("milliseconds != final_ms")), tables, "year"
    )
