"""Logistic regression models that predict podium and retirement probabilities from pre-race features."""

from collections.abc import Mapping

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, lit

from lapledger.analytics.common import join_race_columns
from lapledger.models.training import (
    FIRST_TEST_YEAR,
    Forecast,
    feature_vector,
    linear_score,
    publish_forecast,
)
from lapledger.operators.frames import join_null_safe
from lapledger.runtime import Scratch
from lapledger.schemas import CAR_KEY
from lapledger.sources.tables import Tables

# Smoothing pseudo-count: each history starts with this many average results, shrinking short ones towards the mean.
_PRIOR_RESULTS = 10

_PODIUM_FEATURES = {
    "start": "start",
    "log_start": "ln(start)",
    "start_unknown": "start IS NULL",
    "driver_finishes": "driver_log_order",
    "driver_starts": "driver_log_start",
    "team_finishes": "team_log_order",
    "team_starts": "team_log_start",
    "team_retirements": "team_retired",
}

_RETIREMENT_FEATURES = {
    "team_retirements": "ln((team_retired + 0.001) / (1.001 - team_retired))",
    "driver_retirements": "ln((driver_retired + 0.001) / (1.001 - driver_retired))",
    "team_is_new": f"{_PRIOR_RESULTS} / (team_entries + {_PRIOR_RESULTS})",
    "log_grid": "ln(greatest(grid, 1))",
    "grid_unknown": "coalesce(grid, 0) < 1",
}


def predict_podium(
    tables: Tables, model_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> Forecast:
    """Predict the ``probability`` of a top-three finish from the starting position and driver and team history.

    The error metric is mean squared error. The baseline is the grid position's podium rate in the training seasons.
    """
    qualifying = (
        tables.qualifying.filter("position > 0")
        .groupBy(CAR_KEY)
        .agg(F.min("position").alias("qualified"))
    )
    starters = (
        join_race_columns(tables.results, tables, "year", "date")
        .join(qualifying, CAR_KEY, "left")
        .withColumn("start", expr("if(grid > 0, grid, qualified)"))
    )
    stat_exprs = {
        "podium": "(position BETWEEN 1 AND 3) IS TRUE",
        "retired": "position IS NULL",
        "log_order": "ln(position)",
        "log_start": "ln(start)",
    }
    with Scratch(starters.sparkSession) as scratch:
        examples, prior_means = _with_historical_means(
            starters, ["grid", "start"], stat_exprs, first_test_year, scratch
        )
        baseline_by_grid = (
            examples.filter("training")
            .groupBy("grid")
            .agg(avg("podium").alias("baseline"))
        )
        test_df = join_null_safe(
            examples.filter("NOT training"), baseline_by_grid, ["grid"], "left"
        )
        test_df = test_df.fillna({"baseline": prior_means["podium"]})
        return _fit_and_score(examples, test_df, "podium", _PODIUM_FEATURES, model_dir)


def predict_retirement(
    tables: Tables, model_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> Forecast:
    """Predict the ``probability`` of not being classified from historical team and driver retirement rates.

    The error metric is mean squared error. The baseline is the team's retirement rate before the race date.
    Reliability drifts between eras, so the model trained on older seasons is blended equally with the baseline.
    """
    starters = join_race_columns(
        tables.results.dropna(subset=["constructorid"]), tables, "year", "date"
    )
    with Scratch(starters.sparkSession) as scratch:
        examples, _ = _with_historical_means(
            starters,
            ["grid"],
            {"retired": "position IS NULL"},
            first_test_year,
            scratch,
        )
        test_df = examples.filter("NOT training").withColumn(
            "baseline", col("team_retired")
        )
        return _fit_and_score(
            examples, test_df, "retired", _RETIREMENT_FEATURES, model_dir, trust=0.5
        )


def _with_historical_means(
    starters: DataFrame,
    pre_race_columns: list[str],
    stat_exprs: Mapping[str, str],
    first_test_year: int,
    scratch: Scratch,
) -> tuple[DataFrame, dict[str, float]]:
    """Compute each statistic per starter, along with its ``driver_`` and ``team_`` means over earlier dates.

    Also returns each statistic's mean over the training seasons, which is the prior used for smoothing.
    """
    starters, metrics = scratch.save_measured(
        starters.selectExpr(
            "resultid",
            "driverid",
            "constructorid",
            "date",
            f"year < {first_test_year} AS training",
            *pre_race_columns,
            *(f"double({sql}) AS {name}" for name, sql in stat_exprs.items()),
        ),
        **{name: expr(f"avg(if(training, {name}, NULL))") for name in stat_exprs},
    )
    prior_means = {name: metrics[name] or 0.0 for name in stat_exprs}
    examples = starters
    for prefix, key in (("driver", "driverid"), ("team", "constructorid")):
        defaults = {
            f"{prefix}_entries": 0,
            **{f"{prefix}_{name}": mean for name, mean in prior_means.items()},
        }
        examples = examples.join(
            _running_means(starters, key, prefix, prior_means), [key, "date"], "left"
        ).fillna(defaults)
    return scratch.save(examples), prior_means


def _running_means(
    starters: DataFrame, key: str, prefix: str, prior_means: Mapping[str, float]
) -> DataFrame:
    """Compute smoothed running means per key, excluding the current race date.

    The window runs over daily aggregates, so its size does not depend on a driver's or team's entries per day.
    """
    history_window = (
        Window.partitionBy(key)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(aggregate: Column) -> Column:
        return coalesce(F.sum(aggregate).over(history_window), lit(0))

    return starters.groupBy(key, "date").agg(
        sum_preceding(count("*")).alias(f"{prefix}_entries"),
        *(
            (
                (sum_preceding(F.sum(name)) + _PRIOR_RESULTS * mean)
                / (sum_preceding(count(name)) + _PRIOR_RESULTS)
            ).alias(f"{prefix}_{name}")
            for name, mean in prior_means.items()
        ),
    )


def _fit_and_score(
    examples: DataFrame,
    test_df: DataFrame,
    label: str,
    features: Mapping[str, str],
    model_dir: str,
    trust: float = 1,
) -> Forecast:
    """Fit a logistic regression, score the test set and publish the forecast.

    ``trust`` is the model's weight when blended with the baseline. Falls back to the baseline if there are no
    training rows.
    """
    train_df = examples.filter("training").select(
        label, feature_vector(features).alias("features")
    )
    model, probability = None, col("baseline")
    if not train_df.isEmpty():
        model = GeneralizedLinearRegression(
            labelCol=label, family="binomial", regParam=0.001, tol=1e-3
        ).fit(train_df)
        probability = (
            trust / (1 + exp(-linear_score(features, model)))
            + (1 - trust) * probability
        )
    scored_df = test_df.select(
        "resultid",
        col(label).cast("boolean"),
        probability.alias("probability"),
        "baseline",
    )
    model_error, baseline_error = (
        expr(f"pow({name} - int({label}), 2)") for name in ("probability", "baseline")
    )
    scoring_config = {"features": features, "trust": trust}
    return publish_forecast(
        model, scoring_config, scored_df, model_dir, model_error, baseline_error
    )
