"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Add a completion marker to a directory. Not every cluster writes ``_SUCCESS`` files."""
    make_dirs(spark, f"{path}/{COMPLETION_MARKER}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``mark_complete`` was called since the directory was last overwritten."""
    return exists(spark, f"{path}/{COMPLETION_MARKER}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Search a directory recursively and return the path of the first non-hidden file.

    Return None if there is no such file or the directory does not exist.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []:
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            data_file = (
                f"{path}/{name}"
                if status.isFile()
                else find_data_file(spark, f"{path}/{name}")
            )
            if data_file:
                return data_file
    return None


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partition directories directly under ``path``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in children(spark, path)
        if name.startswith(prefix)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Raise ``OSError`` if ``target`` exists or the rename fails."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")
