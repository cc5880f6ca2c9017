"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and each document's overlapping passages are run as queries.
Every retrieved candidate is then verified by measuring how much of its question and its answer
appears verbatim in the document. Case, punctuation and whitespace are ignored.

The index is broadcast, so the documents are never shuffled. To bound its size, a benchmark larger
than ``max_index_bytes`` is sharded into several indexes, with one pass per shard. Term statistics
are computed over the whole benchmark, so sharding does not affect scores.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from stumpline.llm.arrays import (
    GOLDEN_RATIO_64,
    CharNormalizer,
    sizes_to_offsets,
    mix64,
    ngram_hashes,
    get_group_positions,
    rebatch_by_bytes,
)
from stumpline.llm.bm25 import SCORE_SCALE, Bm25Index, CollectionStats
from stumpline.llm.frames import column, read_table, share, sanitize_text
from stumpline.sources.workspace import write_scratch

_LEAK_SCHEMA = (
    "score double, question_overlap double, answer_overlap double, leaked string"
)
_QUESTION_ANSWER_PATTERN = r"(?s)\A(.*(?:[.!?:]\s|\n))\s*+(\S.*)\z"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying leaks.

    Items are indexed in evenly sized parts of at most ``part_words``. Passages are twice that long
    and overlap by half, so a copied part always fits within one passage. A passage retrieves an
    item if its BM25 score for a part is at least that of the part's lowest-scoring shingle. Every
    leak contains a shingle, so none is missed, even if it spans several passages. Index terms are
    n-grams of ``term_words`` words: bigrams keep posting lists short even for a large benchmark.

    A word in an item is *matched* if it is in a shingle of ``shingle_words`` words that also occurs
    in the document. The item has leaked if at least ``min_overlap`` of its question or its answer
    is matched, with at least ``min_words`` matched in total (every word, for a shorter item).
    Regardless of length, it has also leaked if the document contains ``run_words`` consecutive
    words from it. Such a run is attributed to the question or answer that contains its middle word.
    """

    part_words: int = 32
    term_words: int = 2
    shingle_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    max_index_bytes: int = 2**23
    run_words: int = 13

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError(f"Every setting must be positive: {self}")
        if not self.term_words <= self.shingle_words <= self.run_words:
            raise ValueError(
                f"A term must fit in a shingle, and a shingle in a run: {self}"
            )


def _hash_words(
    texts: list[str], normalizer: CharNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each alphanumeric word and the word count of each text."""
    codes, sizes = normalizer.fold(texts)
    in_word = codes != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    positions = np.arange(lengths.sum()) - np.repeat(
        sizes_to_offsets(lengths)[:-1], lengths
    )
    char_hashes = mix64(codes[in_word] + positions.view(np.uint64) * GOLDEN_RATIO_64)
    hashes = np.add.reduceat(char_hashes, sizes_to_offsets(lengths)[:-1])
    return hashes, np.diff(np.searchsorted(starts, sizes_to_offsets(sizes)))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values) < np.searchsorted(
        sorted_values, values, "right"
    )


@dataclass(frozen=True)
class _Benchmark:
    """Concatenated word hashes of the items (question, then answer) and their lookup indexes."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    question_words: np.ndarray
    item_of_part: np.ndarray
    vocabulary: pd.Index
    shingles: pd.Index

    def verify(
        self,
        item_idx: int,
        shingles: np.ndarray,
        runs: np.ndarray,
        search: LeakSearchConfig,
    ) -> tuple | None:
        """Verify a candidate item against a document's sorted shingle and run hashes.

        Returns ``(question_overlap, answer_overlap, leaked)``, or None if nothing has leaked.
        """
        words = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
        is_shared = _isin_sorted(ngram_hashes(words, search.shingle_words), shingles)
        if not is_shared.any():
            return None
        is_matched = np.convolve(is_shared, np.ones(search.shingle_words)) > 0
        field_masks = np.split(is_matched, [self.question_words[item_idx]])
        overlaps = [float(mask.mean()) if len(mask) else None for mask in field_masks]
        has_min_words = is_matched.sum() >= min(search.min_words, len(words))
        run_starts = np.flatnonzero(
            _isin_sorted(ngram_hashes(words, search.run_words), runs)
        )
        in_question = run_starts + search.run_words // 2 < self.question_words[item_idx]
        has_runs = in_question.any(), (~in_question).any()
        leaked_fields = [
            field
            for field, overlap, has_run in zip(
                ("question", "answer"), overlaps, has_runs
            )
            if has_run or (has_min_words and (overlap or 0) >= search.min_overlap)
        ]
        if not leaked_fields:
            return None
        return *overlaps, " and ".join(leaked_fields)


def _hash_terms(
    words: np.ndarray, sizes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text and the n-gram count per text."""
    counts = np.maximum(sizes - (ngram_size - 1), 0)
    rows, positions = get_group_positions(counts)
    return (
        ngram_hashes(words, ngram_size)[sizes_to_offsets(sizes)[rows] + positions],
        counts,
    )


def _parse_items(
    items: pa.Table | pa.RecordBatch, search: LeakSearchConfig
) -> tuple[_Benchmark, np.ndarray, np.ndarray]:
    """Return the tokenized benchmark, plus the part id and term id of each term occurrence."""
    pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    words, sizes = _hash_words(
        [text for pair in pairs for text in pair], CharNormalizer(digits=True)
    )
    lengths = sizes[::2] + sizes[1::2]
    hashes, n_terms = _hash_terms(words, lengths, search.term_words)
    n_parts = -(-n_terms // search.part_words)
    item_idx, positions = get_group_positions(n_terms)
    parts = (
        sizes_to_offsets(n_parts)[item_idx]
        + positions * n_parts[item_idx] // n_terms[item_idx]
    )
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    benchmark = _Benchmark(
        ids=items["item_id"].to_pylist(),
        words=words,
        bounds=sizes_to_offsets(lengths),
        question_words=sizes[::2],
        item_of_part=get_group_positions(n_parts)[0],
        vocabulary=pd.Index(vocabulary),
        shingles=pd.Index(
            _hash_terms(words, lengths, search.shingle_words)[0]
        ).unique(),
    )
    return benchmark, parts, terms


def _count_terms(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Aggregate statistics for each term.

    ``uses`` counts its occurrences, ``spread`` the parts that contain it (document frequency), and
    ``opens`` the parts that start with it. ``indexes`` lists the shards it appears in.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            benchmark, parts, terms = _parse_items(batch, search)
            columns = {
                "term": benchmark.vocabulary.to_numpy()[terms].view(np.int64),
                "index": batch["index"].take(benchmark.item_of_part[parts]),
                "is_new": ~pd.Index(
                    parts * len(benchmark.vocabulary) + terms
                ).duplicated(),
                "opens": np.diff(parts, prepend=-1) != 0,
            }
            yield pa.record_batch(columns)

    occurrences = items.mapInArrow(
        extract_occurrences, "term long, index long, is_new boolean, opens boolean"
    )
    return occurrences.groupBy("term").agg(
        F.count("*").alias("uses"),
        F.count_if("is_new").alias("spread"),
        F.count_if("opens").alias("opens"),
        F.collect_set("index").alias("indexes"),
    )


def _compute_min_scores(
    benchmark: _Benchmark,
    parts: np.ndarray,
    term_scores: np.ndarray,
    search: LeakSearchConfig,
) -> np.ndarray:
    """Compute each part's minimum score against a passage that contains one of its shingles.

    A shingle that crosses a part boundary is assigned to the part containing its middle term.
    """
    shingle_size = search.shingle_words - search.term_words + 1
    item_idx = benchmark.item_of_part[parts]
    starts = np.arange(len(parts) - shingle_size + 1)
    shingles = starts[
        item_idx[starts] == item_idx[starts + shingle_size - 1], None
    ] + np.arange(shingle_size)
    shingle_parts = parts[shingles[:, shingle_size // 2]]
    scores = (term_scores[shingles] * (parts[shingles] == shingle_parts[:, None])).sum(
        axis=1
    )
    min_scores = np.ones(len(benchmark.item_of_part))
    np.minimum.at(min_scores, shingle_parts, scores)
    return np.maximum(min_scores, 1 / SCORE_SCALE)


def _build_indexes(
    items: DataFrame, search: LeakSearchConfig
) -> Iterator[tuple[_Benchmark, Bm25Index, np.ndarray]]:
    """Deduplicate and shard the items, yielding ``(benchmark, index, min_scores)`` per shard.

    Shards are bounded in size and weighted with statistics from the whole benchmark.
    """
    text_cols = (sanitize_text(name).alias(name) for name in ("question", "answer"))
    items = write_scratch(
        items.select("item_id", *text_cols).distinct(), "benchmark-items"
    )
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat("question", F.lit(" "), "answer")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / search.max_index_bytes)
    items = items.withColumn("index", F.pmod(F.xxhash64(*items.columns), n_shards))
    term_counts = write_scratch(_count_terms(items, search), "benchmark-terms")
    totals = [
        total or 0 for total in term_counts.agg(F.sum("opens"), F.sum("uses")).first()
    ]
    for shard_id in range(n_shards):
        shard_items = items.filter(F.col("index") == shard_id)
        benchmark, parts, terms = _parse_items(shard_items.toArrow(), search)
        shard_terms = (
            term_counts.filter(F.array_contains("indexes", shard_id))
            .select("term", "spread")
            .toArrow()
        )
        term_order = np.argsort(shard_terms["term"].to_numpy().view(np.uint64))
        global_stats = CollectionStats(
            *totals, shard_terms["spread"].to_numpy()[term_order]
        )
        index = Bm25Index.build(parts, terms, whole=global_stats)
        yield benchmark, index, _compute_min_scores(
            benchmark, parts, index.gains(parts, terms), search
        )


def _has_shared_shingle(
    words: np.ndarray,
    sizes: np.ndarray,
    benchmark: _Benchmark,
    search: LeakSearchConfig,
) -> np.ndarray:
    """Return a mask of texts that share a shingle with any item. Only these can contain a leak."""
    hashes, counts = _hash_terms(words, sizes, search.shingle_words)
    shared_idx = np.flatnonzero(benchmark.shingles.get_indexer(hashes) >= 0)
    return np.diff(np.searchsorted(shared_idx, sizes_to_offsets(counts))) > 0


def _find_leaks_in_texts(
    words: np.ndarray,
    sizes: np.ndarray,
    benchmark: _Benchmark,
    index: Bm25Index,
    min_scores: np.ndarray,
    search: LeakSearchConfig,
) -> list[list[tuple]]:
    hashes, n_terms = _hash_terms(words, sizes, search.term_words)
    terms = benchmark.vocabulary.get_indexer(hashes)
    may_leak = np.repeat(_has_shared_shingle(words, sizes, benchmark, search), n_terms)
    query_term_idx = np.flatnonzero((terms >= 0) & may_leak)
    rows, positions = (
        values[query_term_idx] for values in get_group_positions(n_terms)
    )
    # Passages are sliding windows: passage n of a text covers strides n and n + 1.
    n_passages = np.maximum((n_terms - 1) // search.part_words, 1)
    first_passage = sizes_to_offsets(n_passages)[rows]
    stride = positions // search.part_words
    queries = np.concatenate(
        [
            first_passage + np.maximum(stride - 1, 0),
            first_passage + np.minimum(stride, n_passages[rows] - 1),
        ]
    )
    passage_to_row, _ = get_group_positions(n_passages)
    candidates: dict[int, dict[int, float]] = defaultdict(dict)
    for passage, part, score in index.search(
        queries, np.tile(terms[query_term_idx], 2), min_scores
    ):
        scores = candidates[passage_to_row[passage]]
        item_idx = benchmark.item_of_part[part]
        scores[item_idx] = max(score, scores.get(item_idx, 0))

    leaks = [[] for _ in sizes]
    offsets = sizes_to_offsets(sizes)
    for row, scores in candidates.items():
        doc_words = words[offsets[row] : offsets[row + 1]]
        shingles = np.sort(ngram_hashes(doc_words, search.shingle_words))
        runs = np.sort(ngram_hashes(doc_words, search.run_words))
        for item_idx, score in sorted(scores.items()):
            if leak := benchmark.verify(item_idx, shingles, runs, search):
                leaks[row].append((benchmark.ids[item_idx], score, *leak))
    return leaks


def _find_leaks_per_index(
    items: DataFrame, text_col: str, search: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one array column per index shard, listing the shard's items leaked in each text."""
    spark = items.sparkSession
    id_field = StructField("item_id", items.schema["item_id"].dataType)
    return_type = ArrayType(StructType([id_field, *StructType.fromDDL(_LEAK_SCHEMA)]))
    arrow_type = to_arrow_type(return_type)

    def build_leaks_column(shard: tuple[_Benchmark, Bm25Index, np.ndarray]) -> Column:
        get_benchmark, get_index = (share(spark, obj) for obj in shard[:2])
        min_scores = spark.sparkContext.broadcast(shard[2])

        @F.arrow_udf(return_type)
        def benchmark_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            normalizer = CharNormalizer(digits=True)
            for texts in rebatch_by_bytes(batches):
                words, sizes = _hash_words(texts.to_pylist(), normalizer)
                leaks = _find_leaks_in_texts(
                    words, sizes, get_benchmark(), get_index(), min_scores.value, search
                )
                yield pa.array(leaks, arrow_type)

        return benchmark_leaks(sanitize_text(text_col))

    return map(build_leaks_column, _build_indexes(items, search))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item. ``items`` has ``item_id, question, answer``.

    The output columns are ``id_col``, ``item_id``, ``score`` (the best passage's normalized BM25
    score), ``question_overlap`` and ``answer_overlap`` (null if that field has no words), and
    ``leaked`` (the question, the answer or both).

    Null and empty texts never match, and long texts are not truncated. A null question or answer
    is treated as empty, and an item shorter than a shingle never matches. Items are deduplicated,
    tied items are all reported, and each duplicate document gets its own rows. Null ids are passed
    through, extra columns are ignored, and the result is empty if either input is empty.
    """
    all_leaks = None
    for leaks_col in _find_leaks_per_index(items, text_col, search):
        shard_leaks = docs.select(column(id_col), F.inline(leaks_col))
        all_leaks = shard_leaks if all_leaks is None else all_leaks.union(shard_leaks)
    return all_leaks


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would report, leaving all columns unchanged."""
    for shard_id, leaks_col in enumerate(
        _find_leaks_per_index(items, text_col, search)
    ):
        # Materialize between passes so that a worker holds only one index in memory at a time.
        input_docs = write_scratch(docs, "decontaminated") if shard_id else docs
        docs = input_docs.filter(F.size(leaks_col) == 0)
    return docs


def split_questions_and_answers(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Split each item's text into a question and an answer.

    The last sentence is the answer. A single-sentence item becomes a question with an empty answer.
    """
    text = sanitize_text(text_col)
    question, answer = (
        F.regexp_extract(text, _QUESTION_ANSWER_PATTERN, group) for group in (1, 2)
    )
    return items.select(
        column(id_col).alias("item_id"),
        F.when(answer == "", text).otherwise(question).alias("question"),
        answer.alias("answer"),
    )


def benchmark_leaks_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with how much of its question and answer."""
    items = split_questions_and_answers(read_table(spark, corpus_dir, "benchmark"))
    return find_leaks(read_table(spark, corpus_dir, "documents"), items)
