"""Load and publish jobs for an archive export. Output is written to a new shared directory by default."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.frames import records_to_dataframe
from lapledger.plans.registration import register_sign_ups
from lapledger.runtime import new_output_path
from lapledger.schemas import TableSpec
from lapledger.sources.archive import cleaned_tables, raw_tables, typed_tables
from lapledger.sources.store import TableStore

TEAM_SEASONS = TableSpec.of(
    "team_seasons",
    "year int, constructorid bigint, entries bigint, total_points double",
    "year",
    "constructorid",
)

TEAM_SEASONS_STATEMENT = """
    SELECT year, constructorid, count(*) AS entries, sum(points) AS total_points
    FROM results JOIN races USING (raceid)
    WHERE year IS NOT NULL AND constructorid IS NOT NULL
    GROUP BY year, constructorid
"""


def append_if_absent(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Submit all drivers for registration and return the outcome for each."""
    store = TableStore(spark, store_dir or new_output_path(spark))
    return register_sign_ups(store, raw_tables(spark, data_dir).drivers)
