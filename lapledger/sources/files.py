"""Small-file operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the name, size and modification time of a file or each file in a directory. Rewrites change the hash."""
    file_system, hadoop_path = _resolve(spark, path)
    statuses = file_system.listStatus(hadoop_path)
    metadata = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. Raise ``FileExistsError`` if the destination exists."""
    file_system, target = _resolve(spark, destination)
    if file_system.exists(target):
        raise FileExistsError(
            f"{destination} already exists; is another job writing to the same place?"
        )
    file_system.mkdirs(file_system.makeQualified(target).getParent())
    if not file_system.rename(_resolve(spark, source)[1], target):
        raise OSError(f"could not move {source} to {destination}")


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.pending"
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create(spark, path, text.encode())


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a temporary output path, then move it to ``folder`` once the write completes.

    A failed write leaves the existing output unchanged. On success, the previous output is archived in a sibling
    ``_superseded`` directory. Raises ``FileExistsError`` if ``folder`` contains anything other than Spark output.
    """
    _output_exists(spark, folder)
    parent, name = qualify_path(spark, folder).rsplit("/", 1)
    temp_path = f"{parent}/_{name}.{uuid4().hex}.pending"
    yield temp_path
    archive_existing_output(spark, folder)
    move(spark, temp_path, folder)


def archive_existing_output(spark: SparkSession, folder: str) -> None:
    """Move any existing output to a sibling ``_superseded`` directory."""
    if _output_exists(spark, folder):
        parent, name = qualify_path(spark, folder).rsplit("/", 1)
        move(spark, folder, f"{parent}/_superseded/{name}.{uuid4().hex}")


def _output_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the path exists. Raise ``FileExistsError`` if it holds anything other than Spark output."""
    file_system, target = _resolve(spark, folder)
    _, output_glob = _resolve(spark, folder + "/{part-*,_SUCCESS}")
    path_exists = file_system.exists(target)
    if path_exists and len(file_system.globStatus(output_glob) or ()) != len(
        file_system.listStatus(target)
    ):
        raise FileExistsError(
            f"{folder} holds something other than earlier output and is not replaced"
        )
    return path_exists


class ManagedFolder:
    """A directory with a unique random name. It is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.delete(hadoop_path, True)
