"""Test the log-frequency Bloom filter against exact counts, and scores against a Python model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from stumpline.llm import scoring
from stumpline.llm.arrays import sizes_to_offsets, mix64
from stumpline.llm.log_bloom import LogFrequencyFilter, build_shard, get_shard_ids
from stumpline.llm.scoring import Smoothing, score_texts, train_ngram_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    split_on_whitespace,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_tuples

TRAINING_DOCUMENTS = [
    (n, generate_text(n, 120)) for n in range(40)
] + EDGE_CASE_DOCUMENTS
UNSEEN_DOCUMENTS = [
    (100, generate_text(100, 80)),
    (101, "école ONE never-seen words"),
    (102, "ÉCOLE"),
]
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def tokens(text: str | None) -> list[str]:
    return ["", *split_on_whitespace(ascii_lower(text)), ""]


def reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    counts = Counter(
        tuple(words[end - length : end])
        for words in (tokens(text) for _, text in TRAINING_DOCUMENTS)
        for end in range(2, len(words) + 1)
        for length in range(1, min(order, end) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    smoothing = Smoothing()

    def quantized_count(ngram: list[str]) -> float:
        count = counts[tuple(ngram)]
        return count and 0.75 * 2 ** count.bit_length() - 0.5

    def probability(ngram: list[str]) -> float:
        if len(ngram) == 1:
            return (quantized_count(ngram) + 0.5) / smoothed_total
        weight = smoothing.weight / (quantized_count(ngram[:-1]) + smoothing.half_trust)
        return weight * quantized_count(ngram) + (
            1 - weight * quantized_count(ngram[:-1])
        ) * probability(ngram[1:])

    expected = []
    for doc_id, text in rows:
        words = tokens(text)
        exact_counts = [counts[(word,)] for word in words[1:]]
        ngrams = (words[max(end - order, 0) : end] for end in range(2, len(words) + 1))
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in exact_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        expected.append(
            (
                doc_id,
                len(exact_counts),
                sum(map(bool, exact_counts)),
                sum(unigram_counts),
                base_score,
                score,
            )
        )
    return expected


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys, absent_keys = mix64(np.arange(1, 100_001, dtype=np.uint64)).reshape(2, -1)
    counts = np.random.default_rng(9).zipf(1.8, len(keys))
    shard_ids = get_shard_ids(keys, 3)
    shards = [
        build_shard(keys[shard_ids == n], counts[shard_ids == n]) for n in range(3)
    ]
    bloom = LogFrequencyFilter(
        3, 0, sizes_to_offsets([len(s) for s in shards]), np.concatenate(shards)
    )

    level_error = bloom.levels(keys) - [int(count).bit_length() for count in counts]

    assert (
        level_error.min() == 0
        and (level_error > 0).mean() < 0.015
        and (level_error > 1).mean() < 0.001
    )
    assert (bloom.counts(absent_keys) > 0).mean() < 0.015
    assert set(bloom.counts(keys[(level_error == 0) & (counts < 8)])) == {1, 2.5, 5.5}


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, order):
    model = train_ngram_model(
        documents(spark, TRAINING_DOCUMENTS), order=order, text_bytes_per_shard=200_000
    )
    docs = add_conflicting_columns(
        documents(spark, TRAINING_DOCUMENTS + UNSEEN_DOCUMENTS),
        "score n_tokens key place",
    )

    scored_df = score_texts(docs, model)

    actual = collect_tuples(scored_df.select(*SCORE_COLUMNS))
    expected = reference_scores(TRAINING_DOCUMENTS + UNSEEN_DOCUMENTS, order)
    assert model.n_shards > 1 and "Exchange" not in physical_plan(scored_df)
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.01
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"),
    [
        pytest.param(10, 2**20, id="empty shards"),
        pytest.param(2_000, 20_000, id="copied shards"),
    ],
)
def test_shuffle_scoring_matches_broadcast_scoring(spark, shard_bytes, block_bytes):
    training_df = documents(spark, TRAINING_DOCUMENTS[:2])
    model = train_ngram_model(training_df, order=3, text_bytes_per_shard=shard_bytes)
    docs = add_conflicting_columns(
        documents(spark, TRAINING_DOCUMENTS + UNSEEN_DOCUMENTS),
        "score keys row block scores",
    )

    shuffle_scores = score_texts(
        docs, model, max_broadcast_bytes=0, block_bytes=block_bytes
    )

    broadcast_scores = score_texts(docs, model)
    assert shuffle_scores.columns == broadcast_scores.columns
    assert_same_rows(shuffle_scores, collect_tuples(broadcast_scores))
    assert score_texts(documents(spark, []), model, max_broadcast_bytes=0).isEmpty()


def test_scores_depend_on_word_order_and_beat_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = scoring.ngram_scores_query(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert sum(row.n_tokens for row in rows if not row.held_out) == rows[0].train_tokens
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

    model = train_ngram_model(documents(spark, [(1, "the cat sat on a mat")] * 200))
    docs = documents(spark, [(1, "the cat sat on a mat"), (2, "mat a on sat cat the")])
    original_row, reversed_row = score_texts(docs, model).collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > reversed_row.score


def test_empty_tables(spark):
    model = train_ngram_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).isEmpty()
    scored_df = score_texts(documents(spark, [(1, "two words")]), model)
    assert collect_tuples(scored_df.select(*SCORE_COLUMNS)) == [(1, 3, 0, 0, 0.0, 0.0)]
