"""Helpers for building small tables and for comparing results with DuckDB."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stumpline.operators.skew import HOT_KEY_ROWS_SETTING
from stumpline.sources.archive import TABLE_SCHEMAS

CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    HOT_KEY_ROWS_SETTING: "5",
}

DEFAULT_DELIVERY = {
    "match_id": 1,
    "innings_no": 1,
    "over_id": 1,
    "ball_id": 1,
    "striker": 1,
    "bowler": 2,
    "runs_scored": 0,
    "extra_runs": 0,
    "wides": 0,
    "noballs": 0,
    "lbw": False,
    "bowler_wicket": False,
}


def make_delivery(**overrides: object) -> dict:
    """Build a delivery record that defaults to a legal dot ball, applying any overrides."""
    return {**DEFAULT_DELIVERY, **overrides}


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from mappings, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_archive(
    folder: Path, tables: Mapping[str, list[dict]], part: str = "part-0"
) -> str:
    """Write one Parquet part file for each given table and return the archive path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(TABLE_SCHEMAS[name], rows)
        pq.write_table(table, table_dir / f"{part}.parquet", row_group_size=500)
    return str(folder)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, archive_dir: str) -> pa.Table:
    """Run a query in DuckDB with the archive's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(archive_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicate counts, regardless of order."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, archive_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, archive_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(table_name: str, df: DataFrame) -> int:
    """Run the query and count the table's file scans in the final physical plan."""
    df.collect()
    final_plan = physical_plan(df).partition("== Initial Plan ==")[0]
    return final_plan.count(f"{table_name}.parquet")


@dataclass
class TaskMetrics:
    """Aggregated task metrics: the maximum for peak memory, and sums for the rest."""

    task_memory: int = 0
    rows_read: int = 0
    shuffled_rows: int = 0
    disk_bytes: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Yield the block's task metrics, populated on exit from an event log in a new ``folder``."""
    folder.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    metrics = TaskMetrics()
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task := json.loads(line).get("Task Metrics"):
            shuffle = task["Shuffle Write Metrics"]
            metrics.task_memory = max(
                metrics.task_memory, task["Peak Execution Memory"]
            )
            metrics.rows_read += task["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += shuffle["Shuffle Records Written"]
            metrics.disk_bytes += (
                shuffle["Shuffle Bytes Written"] + task["Disk Bytes Spilled"]
            )
            metrics.disk_bytes += task["Output Metrics"]["Bytes Written"]
