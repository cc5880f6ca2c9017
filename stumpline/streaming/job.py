"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stumpline.session import (
    ROCKSDB_STATE_SETTINGS,
    SHUFFLE_PARTITIONS_KEY,
    get_fixed_partition_count,
    settings,
)
from stumpline.sources.store import MergeFunction, IncrementalTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    When restarted on the same folder, a job resumes from its checkpoint. No job sets a watermark,
    because deliveries can arrive weeks late and must still be counted. State therefore never
    expires, and is kept in RocksDB unless the session configures another state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), else ``availableNow``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/progress")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = self._spark.conf
        state_conf = {
            key: conf.get(key, None) or value
            for key, value in ROCKSDB_STATE_SETTINGS.items()
        }
        # A query copies these settings at startup, and its state partition count never changes.
        state_conf[SHUFFLE_PARTITIONS_KEY] = str(get_fixed_partition_count(self._spark))
        with settings(self._spark, state_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in update output mode."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write a micro-batch. After a crash, the last batch is replayed with the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def _table(
        self, name: str, schema: StructType | str, merge_fn: MergeFunction | None = None
    ) -> IncrementalTable:
        return IncrementalTable(self._spark, f"{self._folder}/{name}", schema, merge_fn)
