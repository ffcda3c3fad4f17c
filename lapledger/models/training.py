"""Shared training utilities: the train/test split by season, feature vectors, and saving models with their metrics."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, expr, lit

from lapledger.runtime import run_concurrently, write_with_metrics
from lapledger.sources import files

log = logging.getLogger(__name__)

# Seasons before this year form the training set; the rest form the test set.
FIRST_TEST_YEAR = 2020

LinearModel = LinearRegressionModel | GeneralizedLinearRegressionModel


@dataclass(frozen=True)
class Forecast:
    """Test-set predictions, with the mean errors of the model and of a simple baseline."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def feature_vector(features: Mapping[str, str]) -> Column:
    """Assemble named SQL expressions into a dense vector, replacing nulls with 0."""
    return array_to_vector(array(*_feature_columns(features)))


def linear_score(features: Mapping[str, str], model: LinearModel) -> Column:
    """Return the model's linear predictor as a column expression, to avoid building vectors when scoring."""
    terms = zip(
        _feature_columns(features), model.coefficients.toArray().tolist(), strict=True
    )
    return sum((feature * weight for feature, weight in terms), lit(model.intercept))


def _feature_columns(features: Mapping[str, str]) -> list[Column]:
    return [expr(f"coalesce(double({sql}), 0)") for sql in features.values()]


def publish_forecast(
    model: MLWritable | None,
    scoring_config: Mapping[str, object],
    scored_df: DataFrame,
    model_dir: str,
    model_error: Column,
    baseline_error: Column,
) -> Forecast:
    """Fill the new folder ``model_dir`` with the ``model``, its ``predictions`` and ``evaluation.json``.

    ``model`` is None if there was nothing to learn from, and ``recipe`` is what else it takes to apply it. The two
    errors are per row, and are averaged here.
    """
    spark = scored_df.sparkSession
    error_aggs = {
        "model_error": avg(model_error),
        "baseline_error": avg(baseline_error),
    }
    (predictions, metrics), _ = run_concurrently(
        spark,
        lambda: write_with_metrics(scored_df, f"{model_dir}/predictions", **error_aggs),
        lambda: model and model.save(f"{model_dir}/model"),
    )
    files.create_text(
        spark, f"{model_dir}/evaluation.json", json.dumps({**metrics, **scoring_config})
    )
    log.info("saved a model to %s: %s", model_dir, metrics)
    return Forecast(predictions, metrics["model_error"], metrics["baseline_error"])
