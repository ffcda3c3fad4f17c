"""Entry points that train and apply models on an archive export, saving to a new shared directory by default."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.models import (
    anomalies,
    clusters,
    effects,
    lap_time,
    outcomes,
    timing_faults,
)
from lapledger.runtime import new_output_path
from lapledger.schemas import LAP_FEED
from lapledger.sources.archive import typed_tables


def predict_podium(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the podium probability and actual outcome for each starter in the test set."""
    forecast = outcomes.predict_podium(
        typed_tables(spark, data_dir), model_dir or new_output_path(spark)
    )
    return forecast.rows.drop("baseline")


def predict_retirement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the probability of not being classified and the actual outcome for each starter in the test set."""
    forecast = outcomes.predict_retirement(
        typed_tables(spark, data_dir), model_dir or new_output_path(spark)
    )
    return forecast.rows.drop("baseline")


def predict_lap_time(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual time for each lap in the test set."""
    forecast = lap_time.predict_lap_time(
        typed_tables(spark, data_dir), model_dir or new_output_path(spark)
    )
    return forecast.rows.drop("baseline")


def driver_and_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's and team's effect on finishing position."""
    return effects.driver_and_team_effects(typed_tables(spark, data_dir))


def cluster_driver_profiles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the career profile of each driver with enough starts, assigned to one of five clusters."""
    return clusters.cluster_driver_profiles(
        typed_tables(spark, data_dir), model_dir or new_output_path(spark)
    )


def detect_lap_anomalies(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return anomalous laps with their likely cause and a timing fault flag."""
    laps = anomalies.classify_laps(
        typed_tables(spark, data_dir), model_dir or new_output_path(spark)
    )
    return laps.filter("kind != 'normal'")


def predict_timing_faults(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the fault probability of each test-set lap in the timing feed, and whether it was corrected."""
    feed = spark.read.schema(LAP_FEED.ddl).parquet(
        f"{data_dir}/{LAP_FEED.name}.parquet"
    )
    tables = typed_tables(spark, data_dir)
    return timing_faults.predict_timing_faults(
        tables, feed, model_dir or new_output_path(spark)
    ).rows.drop("baseline")
