"""Linear regression model that predicts a car's next lap time from its earlier laps in the race."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit

from lapledger.analytics.common import laps_with_stops, join_race_columns
from lapledger.models.training import (
    FIRST_TEST_YEAR,
    Forecast,
    feature_vector,
    linear_score,
    publish_forecast,
)
from lapledger.runtime import Scratch
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.sources.tables import Tables

# Per-lap errors are clipped to this value because race suspensions cannot be predicted.
MAX_ERROR_MS = 30_000

# Cauchy scale per iteration: the residual at which a lap's weight halves. It shrinks as the model learns pit stops.
_ERROR_SCALES_MS = (20_000, 3_000, 1_000)

# A car's pace is its fastest time over this many preceding laps, enough to look back past a pit stop or slow period.
_PACE_LAPS = 6

# A lap without a pit stop is attributed to a slow period if its ratio to the car's pace is in this range.
_PREVIOUS_LAP_SLOW_SQL = (
    "previous_ms / pace_ms BETWEEN 1.25 AND 1.6 AND NOT stopped_before"
)

_FEATURES = {
    "stops_now": "pitted",
    "fresh_tyres": "if(stopped_before, pace_ms, 0)",
    "after_standing_start": "if(lap = 2, pace_ms, 0)",
    "drift": "if(stopped_before, 0, least(previous_ms - pace_ms, pace_ms / 100))",
    "slow_period": f"if({_PREVIOUS_LAP_SLOW_SQL}, previous_ms - pace_ms, 0)",
}


def predict_lap_time(
    tables: Tables, model_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> Forecast:
    """Compute ``predicted_ms`` for every timed test-season lap that follows a timed lap.

    The model predicts the time lost relative to the car's recent pace and is trained on all such laps from earlier
    seasons. Its only advance knowledge of the predicted lap is whether the car pits. The error metric is mean
    absolute error, and the baseline is the previous lap's time.
    """
    with Scratch(tables.lap_times.sparkSession) as scratch:
        laps = scratch.save(_laps_with_history(tables))
        train_df = laps.filter(f"year < {first_test_year}")
        model = None if train_df.isEmpty() else _fit_robust_regression(train_df)
        return _forecast(model, laps.filter(f"year >= {first_test_year}"), model_dir)


def _fit_robust_regression(laps: DataFrame) -> LinearRegressionModel:
    """Fit by iteratively reweighted least squares with a Cauchy loss, to downweight spins and suspensions."""
    train_df = laps.withColumns(
        {
            "label": expr("double(actual_ms - pace_ms)"),
            "features": feature_vector(_FEATURES),
        }
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    prediction = lit(0.0)
    for scale_ms in _ERROR_SCALES_MS:
        model = regression.fit(
            train_df.withColumn(
                "weight", 1 / (1 + ((col("label") - prediction) / scale_ms) ** 2)
            )
        )
        prediction = linear_score(_FEATURES, model)
    return model


def _forecast(
    model: LinearRegressionModel | None, laps: DataFrame, model_dir: str
) -> Forecast:
    pace = col("pace_ms")
    prediction = greatest(
        pace + (linear_score(_FEATURES, model) if model else 0.0), pace / 2
    )
    scored_df = laps.select(
        *LAP_KEY,
        "actual_ms",
        prediction.alias("predicted_ms"),
        expr("previous_ms AS baseline"),
    )
    model_error, baseline_error = (
        expr(f"least(abs({name} - actual_ms), {MAX_ERROR_MS})")
        for name in ("predicted_ms", "baseline")
    )
    return publish_forecast(
        model,
        {"features": _FEATURES},
        scored_df,
        model_dir,
        model_error,
        baseline_error,
    )


def _laps_with_history(tables: Tables) -> DataFrame:
    """Return timed laps that directly follow a timed lap, with lag features from the car's earlier laps."""
    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap")
    history = laps_with_stops(tables).select(
        *LAP_KEY,
        "pitted",
        col("milliseconds").alias("actual_ms"),
        lag("lap").over(car_window).alias("previous_lap"),
        lag("milliseconds").over(car_window).alias("previous_ms"),
        lag("pitted").over(car_window).alias("stopped_before"),
        F.min("milliseconds")
        .over(car_window.rowsBetween(-_PACE_LAPS, -1))
        .alias("pace_ms"),
    )
    consecutive_laps = history.filter(
        "actual_ms IS NOT NULL AND previous_ms IS NOT NULL AND previous_lap + 1 = lap"
    )
    return join_race_columns(consecutive_laps.drop("previous_lap"), tables, "year")
