"""Readers for the archive export: a directory with one ``<table>.parquet`` file or directory per raw table."""

from pyspark.sql import SparkSession

from lapledger.operators.cleaning import clean, coerce
from lapledger.schemas import RAW
from lapledger.sources.store import TableStore
from lapledger.sources.tables import Tables


def raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the exported tables unmodified."""
    return Tables(
        lambda name: spark.read.schema(RAW[name].ddl).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )


def cleaned_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the exported tables without the columns that staging drops."""
    raw = raw_tables(spark, data_dir)
    return Tables(lambda name: clean(raw[name], name))


def typed_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the operational tables in ``data_dir``, falling back to its export cast to the operational schemas.

    Constraints are not enforced on an export, so consumers must handle orphaned and duplicate rows.
    """
    store = TableStore(spark, data_dir)
    if store.exists("races"):
        return store.tables()
    cleaned = cleaned_tables(spark, data_dir)
    return Tables(lambda name: coerce(cleaned[name]))
