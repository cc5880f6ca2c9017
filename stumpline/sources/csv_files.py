"""Read CSV files with a header, using an explicit or inferred schema.

Empty and missing fields are read as null and extra fields are ignored. A field that cannot be
parsed as its type becomes null without dropping the row. Strings keep their case and whitespace,
and ``NULL`` stays a string. Additional reader options, such as ``dateFormat``, are passed to Spark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from stumpline.functions.parsing import convert_type

# The exports follow RFC 4180: quotes are escaped by doubling and backslashes are literal.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _file_options(options: dict[str, str]) -> dict[str, str]:
    return {**CSV_DIALECT, "header": "true", **options}


def read_declared(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position and ignoring header names."""
    return spark.read.options(**_file_options(options)).csv(path, schema=schema)


def read_declared_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream CSV files as they arrive in a folder, parsing them as ``read_declared`` does."""
    return spark.readStream.options(**_file_options(options)).csv(path, schema=schema)


def read_inferred(
    spark: SparkSession, path: str, expected: StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV files using lowercased header names and types inferred from all values.

    Inferred types depend on the data: 0/1 flags are inferred as integers, and one non-numeric
    value turns an ID column into strings. Columns in ``expected`` are therefore cast to the type
    given there, so that downstream jobs see the same types on every load.
    """
    expected = expected or StructType()
    inferred = (
        spark.read.options(**_file_options(options)).csv(path, inferSchema=True).schema
    )
    df = read_declared(spark, path, build_parsing_schema(inferred, expected), **options)
    return cast_to_schema(df, expected)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write a new folder of CSV files that round-trip through this module's readers."""
    df.write.options(**_file_options(options)).csv(path)


def build_parsing_schema(inferred: StructType, expected: StructType) -> StructType:
    """Return the inferred schema with lowercase names, using strings to avoid lossy casts.

    For example, numeric-looking names must keep their leading zeros, and long IDs must not be
    parsed as doubles because one of them has a fraction. Expected date columns are always parsed
    by the reader, which knows their format, so that one malformed value does not affect the rest.
    """
    expected_types = {field.name: field.dataType for field in expected}
    fields = []
    for field in inferred:
        name = field.name.lower()
        source_type = (
            DateType() if expected_types.get(name) == DateType() else field.dataType
        )
        is_lossless = _is_lossless_cast(
            source_type, expected_types.get(name, source_type)
        )
        fields.append(StructField(name, source_type if is_lossless else StringType()))
    return StructType(fields)


def _is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, IntegralType):
        return isinstance(target_type, IntegralType | BooleanType)
    return source_type == target_type


def cast_to_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Cast the columns in ``expected`` to its types, leaving other columns unchanged."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            field.name: convert_type(
                F.col(field.name), actual_types[field.name], field.dataType
            )
            for field in expected
            if actual_types.get(field.name, field.dataType) != field.dataType
        }
    )
