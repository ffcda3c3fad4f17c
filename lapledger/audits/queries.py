"""Audit queries that run directly on an archive export."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.audits import duplicates, reconcile
from lapledger.sources.archive import typed_tables


def reconcile_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published driver standings that do not match the race results."""
    return reconcile.reconcile_driver_standings(typed_tables(spark, data_dir))


def reconcile_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published constructor standings that do not match the race results."""
    return reconcile.reconcile_constructor_standings(typed_tables(spark, data_dir))


def reconcile_constructor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races where a constructor's published points do not match the total scored by its cars."""
    return reconcile.reconcile_constructor_points(typed_tables(spark, data_dir))


def reconcile_laps_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's recorded laps with the lap count and race time in its result."""
    return reconcile.reconcile_laps_with_results(typed_tables(spark, data_dir))


def audit_duration_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps and pit stops whose duration string is unparseable or does not match their milliseconds."""
    return reconcile.audit_duration_text(typed_tables(spark, data_dir))


def duplicate_driver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of driver records that are likely duplicates of the same person."""
    return duplicates.duplicate_driver_candidates(typed_tables(spark, data_dir))
