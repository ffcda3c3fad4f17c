"""Size-based repartitioning that keeps per-task memory bounded as tables grow.

Spark never increases the configured number of shuffle partitions, and coalesces them by compressed size. Lap data
compresses so well that a single such partition can take gigabytes of memory to aggregate or sort.
"""

from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

from lapledger.sources import files

ROWS_PER_TASK = 600_000

# Approximate size of one lap row in Parquet. Wider rows count as multiple rows.
_STORED_ROW_BYTES = 6


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from input file sizes, without a scan. Return 0 if there are no input files."""
    return (
        sum(files.size(rows.sparkSession, unquote(path)) for path in rows.inputFiles())
        // _STORED_ROW_BYTES
    )


def repartition_by_size(
    rows: DataFrame, by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Hash-partition by the given columns, targeting about ``ROWS_PER_TASK`` rows per partition.

    Aggregations and windows whose keys include those columns then need no further shuffle. ``row_count`` defaults to
    an estimate from the input files. Inputs that are small or not file-backed use the session's partition count.
    """
    num_partitions = ceil(
        (estimate_row_count(rows) if row_count is None else row_count) / ROWS_PER_TASK
    )
    if num_partitions <= 1:
        return rows.repartition(*by)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *by
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition on the first two key columns for grouping. Co-locating a car's laps halves their compressed size."""
    return repartition_by_size(rows, key[:2], row_count)
