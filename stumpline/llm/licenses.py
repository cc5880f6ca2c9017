"""Licence notice detection with MinHash LSH (Broder, 1997) over sliding windows of text.

A window is four consecutive shingles (word bigrams). Template windows are indexed by their MinHash
bands, and any template that shares a band with a document window is a candidate. A candidate
matches if the window's context contains enough of the template's shingles, compared exactly.

Windows overlap by half, so any three consecutive words fall within one window. That window has a
Jaccard similarity of at least 1/3 with a window of any template containing the same three words,
and the number of bands is chosen to retrieve this worst case with a given probability. Windows
without two adjacent template shingles cannot qualify, so they are filtered out before MinHashing.

Only built-in functions are used, and only candidate contexts are shuffled, not whole documents.
Templates and their bands are broadcast up to a size threshold, above which a salted join is used.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.frames import (
    column,
    let,
    create_literal_table,
    read_table,
    sanitize_text,
)
from stumpline.operators.skew import salted_join

JoinFunction = Callable[[DataFrame, DataFrame, list[str]], DataFrame]

DEFAULT_BROADCAST_BYTES = 2**25
WINDOW_SHINGLES = 4
WINDOW_STEP = 2
HASHES_PER_BAND = 2
# Jaccard similarity of two four-shingle windows that share two shingles.
MIN_SIMILARITY = 2 / (2 * WINDOW_SHINGLES - 2)

# Size of a bucket hash plus a template id.
_BYTES_PER_BAND = 16
_WORD_PATTERN = r"\d+\.\d+|[\p{L}\p{N}]+"


class LicenseTemplate(NamedTuple):
    """A licence identifier, its category of terms, and the notice text to match."""

    license: str
    terms: str
    notice: str


# Standard wording of common licence notices, with SPDX identifiers where available.
COMMON_NOTICES = (
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("GPL-2.0", "copyleft", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "copyleft", "GNU General Public License, version 3"),
    LicenseTemplate(
        "GPL-2.0",
        "copyleft",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    LicenseTemplate(
        "GPL-3.0",
        "copyleft",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    LicenseTemplate("LGPL", "copyleft", "GNU Lesser General Public License"),
    LicenseTemplate("AGPL-3.0", "copyleft", "GNU Affero General Public License"),
    LicenseTemplate("CC-BY-4.0", "permissive", "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "permissive", "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "copyleft", "CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0", "copyleft", "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseTemplate("CC-BY-NC-4.0", "non-commercial", "CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0",
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    LicenseTemplate("CC-BY-NC-SA-4.0", "non-commercial", "CC BY-NC-SA 4.0"),
    LicenseTemplate("CC0-1.0", "public domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain",
    ),
)


def compute_num_bands(collision_probability: float) -> int:
    """Return the fewest bands for windows at ``MIN_SIMILARITY`` to collide with this probability."""
    if not 0 < collision_probability < 1:
        raise ValueError("The collision probability must lie strictly between 0 and 1.")
    band_miss_probability = 1 - MIN_SIMILARITY**HASHES_PER_BAND
    return math.ceil(math.log(1 - collision_probability, band_miss_probability))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _build_shingles(words: Column) -> Column:
    """Return the distinct word bigrams as strings. Requires at least one word."""

    def build_bigrams(tokens: Column) -> Column:
        left_words, right_words = (
            F.slice(tokens, start, F.size(tokens) - 1) for start in (1, 2)
        )
        return F.zip_with(
            left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
        )

    return F.array_distinct(let(words, build_bigrams))


def _windows(rows: DataFrame, step: int) -> tuple[DataFrame, list[Column]]:
    """Return one row per window ``start`` in ``words``, plus the shingle hash expressions.

    A window that runs past the end repeats the last shingle, leaving its shingle set unchanged.
    """
    last_pos = F.size("words") - 2
    starts = F.sequence(F.lit(0), F.greatest(last_pos - 1, F.lit(0)), F.lit(step))
    positions = (
        F.least(F.col("start") + offset, last_pos) for offset in range(WINDOW_SHINGLES)
    )
    hashes = [
        F.xxhash64(F.get("words", pos), F.get("words", pos + 1)) for pos in positions
    ]
    return rows.withColumn("start", F.explode(starts)), hashes


def _explode_lsh_bands(windows_df: DataFrame, n_bands: int) -> DataFrame:
    """Explode each window into one row per LSH band and compute its ``bucket`` from ``hashes``."""
    hashes = [F.col("hashes")[pos] for pos in range(WINDOW_SHINGLES)]
    seeds = (F.col("band") * HASHES_PER_BAND + idx for idx in range(HASHES_PER_BAND))
    minhashes = (
        F.least(*(F.xxhash64(seed, shingle) for shingle in hashes)) for seed in seeds
    )
    bands_df = windows_df.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(n_bands)))
    )
    return bands_df.withColumn("bucket", F.xxhash64(*minhashes))


def _get_window_context(
    words: str, start: Column, radius: Column
) -> tuple[Column, Column]:
    """Return the words within ``radius`` of the window at ``start``, and its offset among them."""
    offset = F.least(start, radius)
    return (
        F.slice(words, start - offset + 1, offset + WINDOW_SHINGLES + 1 + radius),
        offset,
    )


def _broadcast_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(F.broadcast(lookup), keys)


def _find_candidates(
    tokenized_df: DataFrame,
    templates_df: DataFrame,
    n_bands: int,
    max_radius: int,
    join_fn: JoinFunction,
) -> DataFrame:
    """Pair each window and its ``context`` with every ``template`` that shares an LSH bucket."""
    template_windows_df, hashes = _windows(templates_df, step=1)
    template_windows_df = template_windows_df.withColumn("hashes", F.array(*hashes))
    vocabulary = [
        row[0]
        for row in template_windows_df.select(F.explode("hashes")).distinct().collect()
    ]
    buckets_df = (
        _explode_lsh_bands(template_windows_df, n_bands)
        .select("bucket", "template")
        .distinct()
    )

    windows_df, hashes = _windows(tokenized_df, WINDOW_STEP)
    is_known = [shingle.isin(vocabulary) for shingle in hashes]
    context, offset = _get_window_context("words", F.col("start"), F.lit(max_radius))
    prefiltered_df = windows_df.filter(
        reduce(operator.or_, (a & b for a, b in pairwise(is_known)))
    ).select(
        "id",
        "start",
        context.alias("context"),
        offset.alias("offset"),
        F.array(*hashes).alias("hashes"),
    )
    collisions_df = join_fn(
        _explode_lsh_bands(prefiltered_df, n_bands), buckets_df, ["bucket"]
    )
    return collisions_df.select(
        "id", "start", "context", "offset", "template"
    ).distinct()


def scan_licenses(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[LicenseTemplate] = COMMON_NOTICES,
    min_containment: float = 0.8,
    collision_probability: float = 0.9999,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Detect licence notices and return one row per document and licence.

    Returns ``key``, ``license``, ``terms``, the highest ``containment`` and ``near_word``, the word
    offset of the first matching window. Case and punctuation are ignored. If several templates
    match one window, such as two versions of a licence, the one with the highest containment is
    kept; ties go to the longer template, then to the name that sorts last. Templates need at least
    three words. Represent a long licence by a few distinctive sentences, since the context carried
    by each candidate grows with the longest template. If the templates and their bands exceed
    ``max_broadcast_bytes``, a shuffle join is used instead, with the same results.

    Null and empty texts produce no rows, and long texts are not truncated. Rows with the same key,
    including null, are reported as one document. Other columns are ignored. Empty input or an
    empty template list returns no rows.
    """
    templates_df = create_literal_table(
        docs_df.sparkSession, templates, *LicenseTemplate._fields
    ).select(
        F.xxhash64(*LicenseTemplate._fields).alias("template"),
        "license",
        "terms",
        _words(F.col("notice")).alias("words"),
    )
    word_counts = [row[0] for row in templates_df.select(F.size("words")).collect()]
    if min(word_counts, default=3) < 3:
        raise ValueError("Every template needs at least three words.")
    tokenized_df = docs_df.select(
        column(key).alias("id"), _words(sanitize_text(text)).alias("words")
    )
    max_radius = math.ceil(max(word_counts, default=0) / min_containment)
    n_bands = compute_num_bands(collision_probability)
    text_bytes = sum(
        len(field.encode()) for template in templates for field in template
    )
    can_broadcast = (
        text_bytes + sum(word_counts) * n_bands * _BYTES_PER_BAND <= max_broadcast_bytes
    )
    join_fn = _broadcast_join if can_broadcast else salted_join
    candidates_df = _find_candidates(
        tokenized_df, templates_df, n_bands, max_radius, join_fn
    )

    templates_df = templates_df.withColumn("shingles", _build_shingles(F.col("words")))
    radius = F.ceil(F.size("words") / min_containment).cast("int")
    context, _ = _get_window_context("context", F.col("offset"), radius)
    containment = F.size(
        F.array_intersect("shingles", _build_shingles(context))
    ) / F.size("shingles")
    match = F.struct(
        containment.alias("containment"), F.size("shingles"), "license", "terms"
    )
    return (
        join_fn(candidates_df, templates_df, ["template"])
        .select(
            "id", "start", F.xxhash64("context").alias("digest"), match.alias("match")
        )
        .groupBy("id", "start", "digest")
        .agg(F.max("match").alias("match"))
        .filter(F.col("match.containment") >= min_containment)
        .groupBy("id", "match.license", "match.terms")
        .agg(
            F.max("match.containment").alias("containment"),
            F.min("start").alias("near_word"),
        )
        .withColumnRenamed("id", key)
    )


def licenses_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scan all documents in the corpus for common licence notices."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))
