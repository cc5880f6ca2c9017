"""Ingest match CSV files as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.operators.prepare import prepare_matches
from stumpline.sources import schemas
from stumpline.sources.csv_files import read_declared_stream
from stumpline.streaming.job import StreamJob


def read_match_stream(
    spark: SparkSession, landing_dir: str, *, in_parts: bool = False, **options: str
) -> DataFrame:
    """Stream matches from the CSV files in a folder, with each row's source ``file_name``.

    Set ``in_parts`` for large exports, each a ``file_name=<name>`` partition of files with headers.
    """
    if in_parts:
        schema = schemas.extend_schema(schemas.MATCH, "file_name string")
        return read_declared_stream(spark, landing_dir, schema, **options)
    matches = read_declared_stream(spark, landing_dir, schemas.MATCH, **options)
    # Spark percent-encodes the file name. Escape "+" so url_decode does not turn it into a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return matches.withColumn("file_name", F.url_decode(encoded_name))


class MatchFileLoader(StreamJob):
    """Prepares rows from ``read_match_stream`` and appends each file's rows exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        extra_columns = (
            "year int, month int, day int, win_margin_category string, toss_match_winner string,"
            " file_name string"
        )
        self._matches = self._table(
            "matches", schemas.extend_schema(schemas.MATCH, extra_columns)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return prepare_matches(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self._matches.add(batch_df, label)

    def result(self) -> DataFrame:
        return self._matches.read()
