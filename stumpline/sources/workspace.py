"""Durable storage for intermediate results, so that they survive executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stumpline-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/stumpline/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage, truncating its lineage."""
    folder = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def write_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage via Parquet, which provides column pruning and accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class LoopState:
    """Context manager for a DataFrame that is replaced on each iteration of a loop.

    Each iteration is checkpointed, and the current one is also cached. Besides avoiding rereads,
    caching gives the planner accurate size statistics. An uncached checkpoint inherits its plan's
    size estimate, which grows across iterative joins until query planning stalls.

    The named aggregates are computed on each iteration and stored in ``metrics``.
    """

    def __init__(self, **aggregates: Column):
        metric_exprs = {"rows": F.count("*"), **aggregates}
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in metric_exprs.items()
        ]
        self._current: DataFrame | None = None
        self.metrics: dict[str, Any] = {}

    def advance(self, df: DataFrame) -> DataFrame:
        """Set ``df`` as the current state. Earlier states stay readable from their checkpoints."""
        checkpointed_df = checkpoint(df)
        self._release()
        self._current = checkpointed_df.persist()
        self.metrics = checkpointed_df.agg(*self._aggregates).first().asDict()
        return checkpointed_df

    def _release(self) -> None:
        if self._current is not None:
            self._current.unpersist()

    def __enter__(self) -> "LoopState":
        return self

    def __exit__(self, *_: object) -> None:
        self._release()
