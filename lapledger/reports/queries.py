"""Report queries that run directly on an archive export."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.reports import standard
from lapledger.reports.adhoc import run_sql
from lapledger.sources.archive import typed_tables

CIRCUIT_TOTALS_STATEMENT = """
    SELECT year, circuitid, count(*) AS entries, sum(points) AS total_points, :label AS label
    FROM results JOIN races USING (raceid)
    WHERE year BETWEEN :first_year AND :last_year
    GROUP BY year, circuitid
"""


def poles_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time pole positions per driver."""
    return standard.poles_by_driver(typed_tables(spark, data_dir))


def wins_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time wins per driver."""
    return standard.wins_by_driver(typed_tables(spark, data_dir))


def wins_by_constructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time wins per constructor."""
    return standard.wins_by_constructor(typed_tables(spark, data_dir))


def races_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the races held at each circuit."""
    return standard.races_by_circuit(typed_tables(spark, data_dir))


def circuit_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all circuits with their coordinates."""
    return standard.circuit_locations(typed_tables(spark, data_dir))


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all drivers with their nationality and URL."""
    return standard.driver_directory(typed_tables(spark, data_dir))


def constructor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all constructors by name, with their nationality and URL."""
    return standard.constructor_directory(typed_tables(spark, data_dir))


def constructor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all constructor names in sorted order."""
    return standard.constructor_names(typed_tables(spark, data_dir))


def season_openers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of each season's opening race."""
    return standard.season_openers(typed_tables(spark, data_dir))


def sql_with_params(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2017,
    last_year: int = 2022,
    label: str = "it's :first_year; --",
) -> DataFrame:
    """Aggregate entries and points per season and circuit with a parameterized query. Any ``label`` text is safe."""
    params = {"first_year": first_year, "last_year": last_year, "label": label}
    return run_sql(
        spark, typed_tables(spark, data_dir), CIRCUIT_TOTALS_STATEMENT, params
    )
