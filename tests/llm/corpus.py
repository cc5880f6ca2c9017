"""Synthetic text and DataFrames for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe, make_records

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka ro mi tu ne sa lo vi pe du ga zo".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic sentences of synthetic words with occasional line breaks."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        separator = rng.choice([". ", ". ", ".\n"]) if i % 9 == 8 else " "
        parts.append((word.capitalize() if i % 9 == 0 else word) + separator)
    return "".join(parts).rstrip(" .\n") + "."


LONG_TEXT = generate_text(99, 60_000)

# Nulls, empty and blank text, non-Latin scripts, very long text, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "One"),
    (905, "Two  words\n"),
    (906, "ÉCOLE École\u00a0İstanbul 日本語のテキスト 🙂🙂 e\u0301 \x00 \u2003x\x85"),
    (907, "12 345 ... !!!"),
    (908, LONG_TEXT),
    (909, generate_text(98, 40)),
    (909, generate_text(98, 40)),
    (909, generate_text(97, 40)),
    (None, generate_text(96, 40)),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(
        spark, DOCUMENT_SCHEMA, make_records("doc_id text", *rows)
    ).coalesce(2)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output and intermediate columns."""
    extra_columns = [*column_names.split(), "id", "count", "odd.name", "with`tick"]
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in dict.fromkeys(extra_columns))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
