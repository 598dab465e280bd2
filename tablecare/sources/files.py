"""File operations that Spark does not expose, built on the Hadoop FileSystem API to support any cluster storage."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tablecare.session import new_scratch_path


class ScratchFolder:
    """A randomly named temporary directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "work")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def data_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths of files matching ``pattern`` in ``folder`` or its partition directories."""
    top_level_files = [
        posixpath.basename(path)
        for path in matching_paths(spark, f"{folder}/{pattern}")
    ]
    return top_level_files + [
        "/".join(path.split("/")[-2:])
        for path in matching_paths(spark, f"{folder}/*=*/{pattern}")
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files within a file system, tolerating moves that another process has already completed."""
    for folder in set(map(posixpath.dirname, targets.values())):
        make_folder(spark, folder)
    for source, target in targets.items():
        fs, target_path = _get_filesystem_and_path(spark, target)
        if not fs.rename(_to_hadoop_path(spark, source), target_path) and not fs.exists(
            target_path
        ):
            raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _to_hadoop_path(spark, path)):
        raise OSError(f"could not publish {path}")


def data_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory, excluding markers and checksums. Reads only metadata."""
    return _content_length(spark, path) - sum(
        _content_length(spark, hidden)
        for hidden in matching_paths(spark, f"{path}/[_.]*")
    )


def _content_length(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
