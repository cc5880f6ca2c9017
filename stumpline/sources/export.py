"""Convert between Spark and pandas DataFrames for use with single-machine tools."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_LOCAL_ROWS = 100_000


class ExportTooLargeError(ValueError):
    """Raised when a result exceeds the row limit for an in-memory export."""


def export_pandas(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> pd.DataFrame:
    """Collect all rows to pandas in order, raising instead of truncating above ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ExportTooLargeError(
            f"The result has more than {max_rows} rows; write it to files."
        )
    return table.to_pandas(integer_object_nulls=True)


def import_pandas(
    spark: SparkSession, pandas_df: pd.DataFrame, schema: StructType
) -> DataFrame:
    """Convert a small pandas DataFrame to Spark via Arrow, regardless of session settings."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pandas_df, preserve_index=False), schema
    )
