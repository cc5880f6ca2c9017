"""CSV files that have landed as a table of raw lines: ``file_name, line_no, line, landed_at``.

Lines follow the rules of ``csv_files`` and go through the same parser. Each is parsed where it
lies, so a very large file is spread over tasks like any other data.
"""

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stumpline.functions.parsing import infer_narrowest_type
from stumpline.sources.csv_files import (
    CSV_DIALECT,
    cast_to_schema,
    build_parsing_schema,
)
from stumpline.sources.schemas import empty_dataframe

SOURCE_METADATA_COLUMNS = ("file_name", "line_no", "landed_at")

# The types a column can be given, narrowest first, with the kinds of value that each holds.
# A column that fits none of them is a string.
_INFERABLE_TYPES = {
    "int": (IntegerType(), ["int"]),
    "bigint": (LongType(), ["int", "bigint"]),
    "double": (DoubleType(), ["int", "bigint", "double"]),
    "date": (DateType(), ["date"]),
    "timestamp": (TimestampNTZType(), ["date", "timestamp"]),
    "boolean": (BooleanType(), ["boolean"]),
}

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"?'


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold a record: neither a header nor blank."""
    return lines.filter((F.col("line_no") > 1) & F.col("line").rlike(r"\S"))


def record(schema: StructType) -> Column:
    """The line as a struct of ``schema``, bound by position."""
    return F.from_csv("line", F.lit(schema.json()), CSV_DIALECT)


def parse_text_record(names: list[str]) -> Column:
    """The line as a struct of its first fields, unconverted."""
    return record(StructType([StructField(name, StringType()) for name in names]))


def field_count() -> Column:
    """The number of fields in the line; commas inside a quoted field do not separate."""
    unquoted = F.regexp_replace("line", _QUOTED_FIELD_PATTERN, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1


def load_declared(
    lines: DataFrame, schema: StructType, *, with_origin: bool = False
) -> DataFrame:
    """One row of ``schema`` per data line, optionally with the file and line it came from."""
    origin = SOURCE_METADATA_COLUMNS if with_origin else ()
    return (
        filter_data_lines(lines)
        .withColumn("record", record(schema))
        .select("record.*", *origin)
    )


def load_inferred(
    lines: DataFrame, expected: StructType, *, with_origin: bool = False
) -> DataFrame:
    """One row per data line, named by the header and typed by inference.

    As in ``csv_files.read_inferred``, the columns named in ``expected`` end up with its types.
    """
    schema = build_parsing_schema(infer_schema(lines) or expected, expected)
    return cast_to_schema(
        load_declared(lines, schema, with_origin=with_origin), expected
    )


def read_header_names(lines: DataFrame) -> list[str]:
    """The lower-cased fields of the first file's header; empty if no file has one."""
    header = (
        lines.filter(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    )
    return [name.lower() for name in next(csv.reader([header.line]))] if header else []


def infer_column_types(lines: DataFrame) -> DataFrame:
    """``position, column_name, inferred_type`` for every header field, from all its values.

    A column gets the narrowest type that holds every value, whatever the order of the lines.
    """
    names = read_header_names(lines)
    if not names:
        report = StructType.fromDDL(
            "position int, column_name string, inferred_type string"
        )
        return empty_dataframe(lines.sparkSession, report)
    slots = [f"field_{index}" for index in range(len(names))]
    # Headers stay in as rows of nulls, so that a column without values is reported too.
    records = lines.select(
        F.when(F.col("line_no") > 1, parse_text_record(slots)).alias("record")
    )
    fields = records.select(F.posexplode(F.array("record.*")).alias("index", "text"))
    kinds = fields.select("index", infer_narrowest_type(F.col("text")).alias("kind"))
    fitting = [
        F.when(F.bool_and(F.col("kind").isin(holds)), name)
        for name, (_, holds) in _INFERABLE_TYPES.items()
    ]
    types = kinds.groupBy("index").agg(
        F.coalesce(*fitting, F.lit("string")).alias("inferred_type")
    )
    return types.select(
        (F.col("index") + 1).alias("position"),
        F.get(F.lit(names), "index").alias("column_name"),
        "inferred_type",
    )


def infer_schema(lines: DataFrame) -> StructType:
    """The result of ``infer_column_types`` as a schema."""
    types = {name: kind for name, (kind, _) in _INFERABLE_TYPES.items()}
    return StructType(
        [
            StructField(
                column.column_name, types.get(column.inferred_type, StringType())
            )
            for column in sorted(infer_column_types(lines).collect())
        ]
    )
