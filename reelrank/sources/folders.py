"""Directory utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this marker last, so its presence means that the write is complete.
_SUCCESS_MARKER = "_SUCCESS"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` has a success marker."""
    return is_file(spark, f"{path}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a success marker under ``path`` to record that the associated work is complete."""
    file_system, marker = _resolve_hadoop_path(spark, f"{path}/{_SUCCESS_MARKER}")
    file_system.create(marker).close()


def list_complete_children(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names of completed subdirectories of ``path`` matching glob ``pattern``."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{path}/{pattern}/{_SUCCESS_MARKER}"
    )
    statuses = file_system.globStatus(marker_glob) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def iter_children(spark: SparkSession, path: str, pattern: str) -> Iterator[str]:
    """Return a lazy iterator over the names under ``path`` that match the glob ``pattern``."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return (
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory to ``new_path``, which must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, path)
    if not file_system.rename(source, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
