"""Strict parsing of CSV fields. Malformed values become null instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Inf|[+-]?Infinity)\z"
)
DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?\z"


def _cast_if_matches(text: Column, pattern: str, target_type: DataType | str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(target_type))


def parse_boolean(text: Column) -> Column:
    """Parse ``1`` or ``true`` as true, and other integers or ``false`` as false, ignoring case."""
    return F.when(text.rlike(r"(?i)\A(?:\+?0*1|true)\z"), True).when(
        text.rlike(INTEGER_PATTERN) | (F.lower(text) == "false"), False
    )


def convert_type(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a loaded column to the target type. A numeric flag is true only when it equals 1."""
    if source_type == target_type:
        return value
    if isinstance(target_type, BooleanType):
        return (
            value == 1 if isinstance(source_type, NumericType) else parse_boolean(value)
        )
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return _cast_if_matches(value, INTEGER_PATTERN, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return _cast_if_matches(value, DATE_PATTERN, target_type)
    return value.try_cast(target_type)


def infer_narrowest_type(text: Column) -> Column:
    """Return the name of the narrowest type that fits the field, or null for an empty field."""
    numeric_type = (
        F.when(~text.rlike(INTEGER_PATTERN), "double")
        .when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    # Fast path: most fields are short integers, which are much cheaper to detect without a regex.
    is_short_number = (F.octet_length(text) <= 9) & (
        F.ltrim(text, F.lit(string.digits)) == ""
    )
    return (
        F.when(is_short_number, "int")
        .when(text.rlike(NUMBER_PATTERN), numeric_type)
        .when(_cast_if_matches(text, DATE_PATTERN, "date").isNotNull(), "date")
        .when(
            _cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), "boolean")
        .when(text.isNotNull(), "string")
    )
