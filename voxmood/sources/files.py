"""Utilities for small metadata files on any Hadoop file system available to the Spark session."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the session's default file system and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI, as Arrow expects."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, size and modification time (microseconds) via a paginated listing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield status.getPath().getName(), status.getLen(), 1000 * status.getModificationTime()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise FileExistsError if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class FileSequence:
    """A log of immutable files, versioned sequentially from 1. The latest is the current state."""

    def __init__(self, spark: SparkSession, folder: str, extension: str):
        self._spark = spark
        self._folder = folder
        self._extension = extension

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.{self._extension}"

    def last_number(self) -> int:
        """Return the latest version, or 0 if none. Exponential search avoids listing the folder."""

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> bytes:
        return read_file(self._spark, self._path(version))

    def create(self, version: int, content: bytes) -> None:
        """Create the file for ``version``. If two writers use the same one, the second fails."""
        create_file(self._spark, self._path(version), content)
