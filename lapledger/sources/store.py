"""A directory of Parquet tables with atomic commits.

Spark's Parquet writer can leave a table partially written. Here rows first go to a *staged write* that is invisible
to readers and can be validated. They become part of the table when a small commit file references them::

    <root>/<table>/data/<write_id>/[bucket=<n>/]part-*.parquet
    <root>/<table>/commits/0000000007.json

Incrementally updated tables are hash-bucketed by one column, usually the race id, so that an update reads and
rewrites only the affected buckets.

Each commit also stores metadata (``notes``), such as the files already loaded, so a job's progress is always
consistent with its data. Each table assumes a single writer at a time.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count_if, expr, isnotnull, struct, when

from lapledger.operators.cleaning import conform
from lapledger.operators.frames import records_to_dataframe, union_with_table_name
from lapledger.runtime import Scratch, observe_metrics
from lapledger.schemas import TableSpec
from lapledger.sources import files
from lapledger.sources.tables import Tables

# Config key for the bucket count of new tables. Defaults to one bucket per cluster core.
BUCKETS_SETTING = "spark.lapledger.buckets"

# Tiered compaction: once a bucket has this many directories at one level, they are merged into one at the next.
_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class StagedWrite:
    """Rows written for a table but not yet committed, with the metrics collected during the write."""

    folder: files.ManagedFolder
    paths: Sequence[str]
    rows: DataFrame
    metrics: Mapping[str, Any]

    @property
    def row_count(self) -> int:
        return self.metrics["rows"]

    def discard(self) -> None:
        self.folder.remove()


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. ``paths`` maps each of its data directories to its compaction level."""

    version: int
    ddl: str
    bucket_by: str | None
    buckets: int
    paths: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def bucket(self) -> Column:
        return expr(
            f"pmod(xxhash64(bigint({self.bucket_by})), {self.buckets})"
            if self.bucket_by
            else "0"
        )

    def paths_in(self, buckets: Collection[int]) -> list[str]:
        return [path for path in self.paths if _parse_bucket_id(path) in buckets]


class TableStore:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def create(self, *specs: TableSpec) -> None:
        """Create an empty table for each spec. Existing tables are left unchanged."""
        num_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        for spec in specs:
            if not self.exists(spec.name):
                self._commit(
                    spec.name, _Commit(0, spec.ddl, spec.bucket_by, num_buckets)
                )

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self._commit_file(name, 0))

    def names(self) -> list[str]:
        return [
            path.split("/")[-3]
            for path in files.glob_paths(self.spark, self._commit_file("*", 0))
        ]

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the table's commit metadata. Each entry persists until a later commit overwrites it."""
        return self._current(name).notes

    def is_empty(self, name: str) -> bool:
        return not self._current(name).paths

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame.

        If given, ``near`` must contain the bucketing column, and the scan is pruned to the buckets of its values.
        """
        current = self._current(name)
        paths = list(current.paths)
        if paths and near is not None:
            paths = current.paths_in(
                {
                    bucket
                    for (bucket,) in near.select(current.bucket).distinct().collect()
                }
            )
        return self._read_paths(name, current.ddl, paths)

    def tables(self) -> Tables:
        return Tables(self.read)

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        """Count the rows of each table in a single job."""
        counts = (
            union_with_table_name({name: self.read(name).select() for name in names})
            .groupBy("table_name")
            .count()
        )
        return dict.fromkeys(names, 0) | dict(counts.collect())

    def draft(self, name: str, rows: DataFrame, **metrics: Column) -> StagedWrite:
        """Stage rows for a table without making them visible to readers."""
        current = self._current(name)
        folder = self._new_folder(name)
        write_metrics = _write(
            rows, current, folder, [], buckets=collect_set(current.bucket), **metrics
        )
        return self._drafted(name, current, folder, write_metrics)

    def draft_judged(
        self, spec: TableSpec, validated_df: DataFrame, **metrics: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """In one write, stage rows with a null ``reason`` for the table and the rest for its quarantine table."""
        current = self._current(spec.name)
        staging = self._new_folder(spec.name)
        rows = validated_df.withColumn(
            "table_name", when(isnotnull("reason"), spec.name)
        )
        rows = conform(rows, spec.quarantine).withColumn("refused", isnotnull("reason"))
        specs_by_partition = {"false": spec, "true": spec.quarantine}
        for partition in specs_by_partition:
            in_partition = expr(f"refused = {partition}")
            metrics[partition] = struct(
                count_if(in_partition), collect_set(when(in_partition, current.bucket))
            )
        write_metrics = _write(rows, current, staging, ["refused"], **metrics)

        staged_writes = []
        for partition, table in specs_by_partition.items():
            folder, (row_count, buckets) = (
                self._new_folder(table.name),
                write_metrics[partition],
            )
            if row_count:
                files.move(
                    self.spark, f"{staging.path}/refused={partition}", folder.path
                )
            table_metrics = write_metrics | {"rows": row_count, "buckets": buckets}
            staged_writes.append(
                self._drafted(
                    table.name, replace(current, ddl=table.ddl), folder, table_metrics
                )
            )
        staging.remove()
        return staged_writes[0], staged_writes[1]

    def publish(
        self,
        name: str,
        *staged_writes: StagedWrite,
        replace: bool = False,
        **notes: Any,
    ) -> None:
        """Commit staged writes atomically, appending to the table or overwriting it if ``replace`` is set."""
        current = self._current(name)
        self._merge_small_folders(
            name,
            self._advance(
                name, current, current.paths if replace else (), staged_writes, notes
            ),
        )

    def clear(self, name: str) -> None:
        if not self.is_empty(name):
            self.publish(name, replace=True)

    def append(self, spec: TableSpec, rows: DataFrame, **notes: Any) -> int:
        """Append rows, matching columns by name, and return the number of rows written."""
        staged = self.draft(spec.name, conform(rows, spec))
        self.publish(spec.name, staged, **notes)
        return staged.row_count

    def replace(self, spec: TableSpec, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the table and return the number of rows written."""
        staged = self.draft(spec.name, conform(rows, spec))
        self.publish(spec.name, staged, replace=True, **notes)
        return staged.row_count

    def upsert(
        self, spec: TableSpec, rows: DataFrame, match_on: Sequence[str] = ()
    ) -> int:
        """Upsert rows on the ``match_on`` columns, which default to the primary key.

        Only the buckets of the incoming rows are searched for matches and rewritten. Returns the input row count.
        """
        current = self._current(spec.name)
        with Scratch(self.spark) as scratch:
            incoming, write_metrics = scratch.save_measured(
                conform(rows, spec), buckets=collect_set(current.bucket)
            )
            if write_metrics["rows"]:
                affected_paths = current.paths_in(set(write_metrics["buckets"]))
                existing = self._read_paths(spec.name, current.ddl, affected_paths)
                merged = incoming.unionByName(
                    existing.join(incoming, list(match_on or spec.key), "anti")
                )
                self._advance(
                    spec.name,
                    current,
                    affected_paths,
                    [self.draft(spec.name, merged)],
                    {},
                )
        return write_metrics["rows"]

    def compact(self, name: str, cluster_by: Sequence[str]) -> None:
        """Compact a table into full-sized files. Unbucketed tables are range-partitioned by ``cluster_by``."""
        current = self._current(name)
        df = self._read_paths(name, current.ddl, current.paths)
        if not current.bucket_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        self._advance(name, current, current.paths, [self.draft(name, df)], {})

    def superseded(self, name: str) -> list[str]:
        """List data files outside the current snapshot. Includes staged files, so call only when no job is writing."""
        current = self._current(name)
        data_dir = f"{self.root}/{name}/data"
        if not files.exists(self.spark, data_dir):
            return []
        all_files = (
            self.spark.read.schema(current.ddl)
            .parquet(data_dir, recursiveFileLookup=True)
            .inputFiles()
        )
        return sorted(set(all_files) - set(self.read(name).inputFiles()))

    def _merge_small_folders(self, name: str, current: _Commit) -> None:
        """Compact by level, keeping directories per bucket and write amplification logarithmic in the append count."""
        for level in count():
            level_paths = [
                path
                for path, path_level in current.paths.items()
                if path_level == level
            ]
            full_buckets = {
                bucket
                for bucket, size in Counter(map(_parse_bucket_id, level_paths)).items()
                if size >= _MERGE_FAN_IN
            }
            if not full_buckets:
                return
            paths_to_merge = [
                path for path in level_paths if _parse_bucket_id(path) in full_buckets
            ]
            staged = self.draft(
                name, self._read_paths(name, current.ddl, paths_to_merge)
            )
            current = self._advance(
                name, current, paths_to_merge, [staged], {}, level + 1
            )

    def _new_folder(self, name: str) -> files.ManagedFolder:
        return files.ManagedFolder(self.spark, f"{self.root}/{name}/data")

    def _drafted(
        self,
        name: str,
        current: _Commit,
        folder: files.ManagedFolder,
        metrics: Mapping[str, Any],
    ) -> StagedWrite:
        paths = [
            f"{folder.name}/bucket={bucket}" if current.bucket_by else folder.name
            for bucket in metrics["buckets"]
        ]
        return StagedWrite(
            folder, paths, self._read_paths(name, current.ddl, paths), metrics
        )

    def _read_paths(self, name: str, ddl: str, paths: Collection[str]) -> DataFrame:
        if not paths:
            return records_to_dataframe(self.spark, [], ddl).limit(0)
        return self.spark.read.schema(ddl).parquet(
            *(f"{self.root}/{name}/data/{path}" for path in paths)
        )

    def _commit_file(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/commits/{version:010d}.json"

    def _current(self, name: str) -> _Commit:
        """Return the latest commit. Versions are contiguous, so binary search avoids listing a long commit log."""
        if not self.exists(name):
            raise LookupError(f"there is no table {name} in {self.root}")

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return _Commit(
            **json.loads(
                files.read_text(self.spark, self._commit_file(name, latest_version))
            )
        )

    def _advance(
        self,
        name: str,
        current: _Commit,
        paths_to_remove: Iterable[str],
        staged_writes: Sequence[StagedWrite],
        notes: dict[str, Any],
        level: int = 0,
    ) -> _Commit:
        removed_paths = set(paths_to_remove)
        paths = {
            path: path_level
            for path, path_level in current.paths.items()
            if path not in removed_paths
        }
        paths |= {path: level for staged in staged_writes for path in staged.paths}
        next_commit = replace(
            current,
            version=current.version + 1,
            paths=paths,
            notes=current.notes | notes,
        )
        self._commit(name, next_commit)
        for staged in staged_writes:
            if not staged.paths:
                staged.discard()
        return next_commit

    def _commit(self, name: str, commit: _Commit) -> None:
        files.create_text(
            self.spark,
            self._commit_file(name, commit.version),
            json.dumps(asdict(commit)),
        )


def _parse_bucket_id(path: str) -> int:
    return int(path.partition("/bucket=")[2] or 0)


def _write(
    rows: DataFrame,
    commit: _Commit,
    folder: files.ManagedFolder,
    partition_by: list[str],
    **metrics: Column,
) -> dict[str, Any]:
    """Write rows, partitioned by bucket if the table is bucketed. Large buckets are split across tasks and files."""
    if commit.bucket_by:
        partition_by = [*partition_by, "bucket"]
        rows = rows.withColumn("bucket", commit.bucket).hint("rebalance", "bucket")
        rows = rows.sortWithinPartitions(*partition_by, commit.bucket_by)
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(folder.path, partitionBy=partition_by or None)
    return observation.get
