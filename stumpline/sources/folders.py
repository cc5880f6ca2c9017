"""Atomic writes of plain Parquet folders, so that interrupted jobs can be resumed."""

import hashlib
import uuid
from collections.abc import Callable
from posixpath import dirname, join

from pyspark.sql import DataFrame, SparkSession


class FolderConflictError(FileExistsError):
    """Raised when an existing folder is not the completed output for the requested inputs."""


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can access."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and folders matching a path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def write_once(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame], origin: str = ""
) -> DataFrame:
    """Return the table at ``path``, building and writing it first if it does not exist.

    The table is written to a hidden staging folder and then renamed. ``origin`` identifies its
    inputs; a table with a different origin raises an error instead of being reused or overwritten.
    """
    marker = f"_FROM-{hashlib.sha256(origin.encode()).hexdigest()[:16]}"
    fs, target_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(target_path):
        staging_path = join(dirname(path), f"_unfinished-{uuid.uuid4().hex}")
        build_df().write.parquet(staging_path)
        fs.create(
            _resolve_hadoop_path(spark, f"{staging_path}/{marker}")[1], False
        ).close()
        fs.rename(_resolve_hadoop_path(spark, staging_path)[1], target_path)
    if not fs.exists(_resolve_hadoop_path(spark, f"{path}/{marker}")[1]):
        raise FolderConflictError(
            f"{path} was not made from these inputs; choose a new folder."
        )
    return spark.read.parquet(path)
