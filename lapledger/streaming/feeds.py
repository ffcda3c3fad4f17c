"""Streaming file sources and exactly-once micro-batch writes to stored tables.

These jobs use no watermarks, because late data must always be processed. Per-lap and per-stop state is therefore
kept in Parquet tables, and each micro-batch reads only the buckets for its own races. Spark's state store is used
only for running totals, which need one state row per report row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapledger.operators.cleaning import clean, coerce
from lapledger.schemas import RAW, TableSpec
from lapledger.sources.store import TableStore


def read_feed(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a raw table's Parquet files from a directory, converting rows to the operational schema."""
    reader = spark.readStream.schema(RAW[table].ddl).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return coerce(clean(reader.parquet(source_dir), table))


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's table store, checkpoint location and trigger interval.

    With an ``interval`` such as ``"30 seconds"`` the job keeps running. Without one it processes all available
    data and stops. Either way, restarting with the same target resumes from the checkpoint.
    """

    store: TableStore
    progress_dir: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. It must be idempotent: the last batch is replayed after a crash."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.progress_dir)

    def append_once(self, spec: TableSpec, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed to the table. Call only from ``process_batch``."""
        query_key = "stream " + self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if self.store.notes(spec.name).get(query_key, -1) < batch_id:
            self.store.append(spec, batch_df, **{query_key: batch_id})
