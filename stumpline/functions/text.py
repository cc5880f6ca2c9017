"""Text cleaning and formatting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed when normalizing a name: everything except ASCII letters, digits and spaces.
NON_NAME_CHARS_PATTERN = "[^a-zA-Z0-9 ]"


def normalize_name(name: Column | str) -> Column:
    """Lower-case the name and remove punctuation and accented letters, preserving all spaces."""
    return F.lower(F.regexp_replace(name, NON_NAME_CHARS_PATTERN, ""))


def normalize_label(text: Column | str) -> Column:
    """Lower-case and trim the text so that manually entered labels can be compared."""
    return F.lower(F.trim(text))


def lower_and_remove_spaces(name: Column | str) -> Column:
    """Lower-case ASCII letters and remove spaces, tabs and no-break spaces."""
    spaces = " \t\N{NO-BREAK SPACE}"
    return F.translate(name, string.ascii_uppercase + spaces, string.ascii_lowercase)


def format_decimal(value: Column, scale: int) -> Column:
    """Format a number to at most ``scale`` decimal places, with no exponent or trailing zeros."""
    decimal_str = value.try_cast(f"decimal(38, {scale})").cast("string")
    return F.regexp_replace(decimal_str, r"\.0*$|(\.\d*[1-9])0+$", "$1")
