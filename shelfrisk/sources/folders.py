"""File and directory utilities for any Hadoop file system that Spark is configured to use."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this file last, after all task output is committed.
_SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to `path` completed, based on its `_SUCCESS` marker."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether the file's contents start with `prefix`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return all(stream.read() == byte for byte in prefix)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory within the same file system. `new_path` must not exist."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not rename {path} to {new_path}")


class TemporaryDirectory:
    """A temporary directory that is deleted by `remove` or, unless `outlive` is set, on application exit.

    Its path is `prefix` plus a random suffix, so cleanup never deletes pre-existing data.
    """

    def __init__(self, spark: SparkSession, prefix: str, outlive: bool = False) -> None:
        self.path = f"{prefix}_{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        if not outlive:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
