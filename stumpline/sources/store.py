"""Versioned Parquet sinks for recurring jobs that may be interrupted at any point.

Each write goes to a new folder and is committed by creating a marker file. Readers never see
partial writes, reruns can detect completed work, and nothing is overwritten or deleted.
Each folder is named ``<number>-<since>-<label>`` and supersedes earlier versions from ``since`` on.
A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stumpline.session import settings
from stumpline.sources.schemas import empty_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]

VERSION_COLUMN = "_version"
_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = r"[\w.-]*"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<since>\d+)-(?P<label>{_LABEL_PATTERN})"
)

# Concurrent writers keep one file open per partition, so tasks need not sort by partition first.
# Each open file buffers one row group. A task that exceeds the limit sorts its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_ROW_GROUP_BYTES = 8 * 2**20


def latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the most recently written row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in rows.columns if name not in (*keys, VERSION_COLUMN)
        ]
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, VERSION_COLUMN).alias(name) for name in value_cols)
        )

    return merge


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that sums each key's values across versions."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in rows.columns if name not in (*keys, VERSION_COLUMN)
        ]
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    return merge


@dataclass(frozen=True)
class _Version:
    number: int
    since: int
    label: str
    path: str


class _VersionFolders:
    """Manages a table's version folders on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(f"{self._root}/{pattern}")) or []
        return [status.getPath().toString() for status in statuses]

    def committed(self) -> list[_Version]:
        """Return the committed versions, oldest first."""
        return self._parse(
            dirname(marker) for marker in self.glob(f"*/{_COMMIT_MARKER}")
        )

    def parts(self, version: _Version) -> list[str]:
        return self.glob(f"{basename(version.path)}/*=*")

    def next_path(self, replacing: Sequence[_Version], label: str = "") -> str:
        """Return the next version's path, numbered after all others, including uncommitted ones."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label takes letters, digits, '.', '-' and '_', not {label!r}."
            )
        number = 1 + max(
            (version.number for version in self._parse(self.glob("*"))), default=0
        )
        since = min((version.since for version in replacing), default=number)
        return f"{self._root}/{number:08d}-{since:08d}-{label}"

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def commit(self, path: str) -> None:
        self._files.create(self._path(f"{path}/{_COMMIT_MARKER}"), False).close()

    @staticmethod
    def _parse(paths: Iterable[str]) -> list[_Version]:
        versions = [
            _Version(int(match["number"]), int(match["since"]), match["label"], path)
            for path in paths
            if (match := _FOLDER_NAME_PATTERN.fullmatch(basename(path)))
        ]
        return sorted(versions, key=lambda version: version.number)


def _get_active_versions(versions: list[_Version]) -> list[_Version]:
    """Return the versions that have not been superseded, oldest first."""
    active: list[_Version] = []
    for version in reversed(versions):
        if not active or version.number < active[-1].since:
            active.append(version)
    return active[::-1]


def _get_latest_partitions(folders: _VersionFolders) -> dict[_Version, list[str]]:
    """Map each active version, newest first, to its partition paths that are not superseded."""
    seen: set[str] = set()
    latest = {}
    for version in reversed(_get_active_versions(folders.committed())):
        latest[version] = [
            path for path in folders.parts(version) if basename(path) not in seen
        ]
        seen.update(map(basename, latest[version]))
    return latest


def list_superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List a table's files and folders that later versions have superseded.

    The storage owner may delete them once active readers have finished; only time-travel reads
    need them. Commit markers are excluded because they record which loads were applied.
    """
    folders = _VersionFolders(spark, path)
    latest_partitions = _get_latest_partitions(folders)
    superseded = []
    for version in folders.committed():
        if version in latest_partitions:
            superseded += set(folders.parts(version)) - set(latest_partitions[version])
        else:
            entries = folders.glob(f"{basename(version.path)}/*")
            superseded += [
                entry for entry in entries if basename(entry) != _COMMIT_MARKER
            ]
    return sorted(superseded)


class IncrementalTable:
    """A versioned table to which each run appends only its new rows.

    ``merge_fn`` merges rows from multiple versions into the table's current rows; without it,
    versions are simply unioned. The rows within a single write must already be merged.

    With a ``fan_in`` of 16, every 16th write compacts the previous 15, every 256th the previous
    255, and so on. Readers therefore open few folders, and older rows are rewritten less often.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: MergeFunction | None = None,
        fan_in: int = 16,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._spark = spark
        self._folders = _VersionFolders(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._fold = merge_fn
        self._fan_in = fan_in

    def add(self, rows: DataFrame, label: str = "") -> bool:
        """Append rows unless the label is already committed. Return whether a write occurred."""
        versions = self._folders.committed()
        if label and any(version.label == label for version in versions):
            return False
        to_compact = self._due_for_compaction(versions)
        path = self._folders.next_path(to_compact, label)
        self._combine(
            [*map(self._scan, to_compact), rows.to(self._schema)]
        ).write.parquet(path)
        self._folders.commit(path)
        return True

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        path = self._folders.next_path(self._folders.committed())
        rows.to(self._schema).write.parquet(path)
        self._folders.commit(path)
        return self.read()

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current table, or its snapshot at the version labelled ``as_of``."""
        versions = self._folders.committed()
        if as_of is not None:
            labels = [version.label for version in versions]
            if as_of not in labels:
                raise KeyError(f"No write is labelled {as_of!r}.")
            versions = versions[: labels.index(as_of) + 1]
        return self._combine(
            [self._scan(version) for version in _get_active_versions(versions)]
        )

    def _due_for_compaction(self, versions: list[_Version]) -> list[_Version]:
        write_count, span = len(versions) + 1, 1
        while write_count % (span * self._fan_in) == 0:
            span *= self._fan_in
        return _get_active_versions(versions[write_count - span :])

    def _scan(self, version: _Version) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(version.path)

    def _combine(self, dfs: list[DataFrame]) -> DataFrame:
        if not dfs:
            return empty_dataframe(self._spark, self._schema)
        if self._fold is None or len(dfs) == 1:
            return reduce(DataFrame.union, dfs)
        versioned = [
            df.withColumn(VERSION_COLUMN, F.lit(index)) for index, df in enumerate(dfs)
        ]
        return self._fold(reduce(DataFrame.union, versioned)).to(self._schema)


class PartitionedTable:
    """A table partitioned by one column, whose partitions can be read and replaced individually."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        self._spark = spark
        self._folders = _VersionFolders(spark, path)
        self._schema = schema
        self._column = partition_col

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._folders.committed())

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, replacing=self._folders.committed(), parts=())

    def replace_parts(self, rows: DataFrame, parts: Iterable[int] = ()) -> None:
        """Replace the partitions in ``rows``, plus those in ``parts`` even if they have no rows."""
        self._write(rows, replacing=(), parts=parts)

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Supports partition pruning."""
        scans = []
        for version, partition_paths in _get_latest_partitions(self._folders).items():
            if partition_paths:
                reader = self._spark.read.schema(self._schema).option(
                    "basePath", version.path
                )
                scans.append(
                    reader.parquet(*partition_paths).select(*self._schema.names)
                )
        if not scans:
            return empty_dataframe(self._spark, self._schema)
        return reduce(DataFrame.union, scans)

    def _write(
        self, rows: DataFrame, replacing: Sequence[_Version], parts: Iterable[int]
    ) -> None:
        path = self._folders.next_path(replacing)
        # Avoid shuffling by the partition column so that large partitions are written in parallel.
        writer = rows.to(self._schema).write.partitionBy(self._column)
        with settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        for partition_value in parts:
            self._folders.make_folder(f"{path}/{self._column}={partition_value}")
        self._folders.commit(path)
