"""Predicates for missing values."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stumpline.functions.text import normalize_label

# Strings the exports use for missing values, lower-cased and trimmed.
NULL_PLACEHOLDERS = ("", "null", "n/a")


def all_not_null(*columns: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_placeholder(text: Column | str) -> Column:
    """Check whether the text is a placeholder for a missing value."""
    return normalize_label(text).isin(*NULL_PLACEHOLDERS)
