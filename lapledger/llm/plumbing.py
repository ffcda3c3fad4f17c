"""Shared Spark helpers for the corpus operators: column handling, Python UDFs, sampling and shuffle cleanup."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from lapledger.llm.arrays import BATCH_BYTES, text_batches
from lapledger.runtime import new_output_path
from lapledger.sources import files

_PACKAGE_DIR = Path(__file__).parents[1]
_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ship_lock = threading.Lock()


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def pack_row_struct(df: DataFrame, *excluded: str) -> Column:
    """Pack all but the ``excluded`` columns into a ``row`` struct, to avoid collisions with an operator's columns."""
    return struct(*columns_except(df, excluded)).alias("row")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any with the same names.

    The struct is unpacked by a generator, so downstream filters read its fields instead of recomputing it.
    """
    unpacked = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(unpacked).columns), unpacked)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors as a zip, so they can import it even if it is not installed."""
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    with _ship_lock:
        if any(
            path.endswith(f"/{archive_name}") for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_output_path(spark)}/{archive_name}"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], pa.Array],
    data_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of whole ``text`` values in an Arrow UDF. Nulls are passed as empty strings."""
    ship_library(docs.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_batches(batch, batch_bytes):
                yield batch_fn(texts)

    return arrow_udf(process_batches, data_type)("text")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes, in hash order. The result does not depend on partitioning."""
    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 1) / 2.0**63
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(size)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once the step is saved, without waiting for garbage collection."""
    previous_value = spark.conf.get(_REMOVE_SHUFFLE_FILES)
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, previous_value)
