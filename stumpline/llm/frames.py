"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

S = TypeVar("S")
T = TypeVar("T")


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], *col_names: str
) -> DataFrame:
    """Build a small DataFrame from string literals, which avoids starting a Python worker."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    array_type = "array<struct<{}>>".format(
        ", ".join(f"{name}: string" for name in col_names)
    )
    return spark.range(1, numPartitions=1).select(F.inline(records.cast(array_type)))


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def in_fold(name: str, n_folds: int, fold: int) -> Column:
    """Check whether the stringified id's CRC-32 modulo ``n_folds`` is ``fold``. False for nulls."""
    return (F.crc32(column(name).cast("string")) % n_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def broadcast_with_worker_cache(
    spark: SparkSession, payload: S, factory: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast ``payload`` and return a getter that caches ``factory(payload)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"seed": payload})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["seed"])
        return cache["built"]

    return get_or_create


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a dataclass of plain values and return a getter for use in tasks.

    Only the fields are sent, because a broadcast cannot reference classes executors cannot import.
    """
    model_cls = type(model)
    return broadcast_with_worker_cache(
        spark, vars(model), lambda fields: model_cls(**fields)
    )
