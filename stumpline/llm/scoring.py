"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenised on whitespace with A-Z lower-cased, followed by an end token, which also serves
as the history of the first word. All n-grams in the training texts are counted, without pruning.
Counts are pre-aggregated map-side and shuffled as packed arrays; each shard is built by a single
task.

A model within the broadcast threshold is broadcast, so scoring needs no shuffle. A larger model
stays distributed and gives the same scores: each block of texts sends its distinct n-grams to their
shards as sorted arrays and receives one byte per n-gram. No step creates a row per token.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from stumpline.llm.arrays import (
    Tally,
    split_on_whitespace,
    sizes_to_offsets,
    ngram_hashes,
    get_group_positions,
    find_run_starts,
    rebatch_by_bytes,
)
from stumpline.llm.frames import (
    temp_column_name,
    in_fold,
    read_table,
    share,
    sanitize_text,
    with_struct_fields,
)
from stumpline.llm.log_bloom import (
    LogFrequencyFilter,
    build_shard,
    get_shard_ids,
    levels_to_counts,
)
from stumpline.sources.workspace import write_scratch

DEFAULT_BROADCAST_BYTES = 256 * 2**20
DEFAULT_BLOCK_BYTES = 2**22

_SLICE_BYTES = 2**19
_KEYS_PER_BATCH = 2**21
# Per-row overhead, so that empty texts also count towards the block size.
_BYTES_PER_ROW = 16
# Each shard replica serves as many key lookups as there are tokens in this many blocks.
_BLOCKS_PER_REPLICA = 4
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation, down to unigrams with additive ``pseudo_count`` smoothing.

    A history's interpolation weight is at most ``weight``, and reaches half of that when the history
    has been seen ``half_trust`` times. The remaining weight goes to the next lower order.
    """

    weight: float = 0.3
    half_trust: float = 100.0
    pseudo_count: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` has each shard's ``filter`` and its exact ``words, counts``."""

    shards: DataFrame
    n_shards: int
    order: int
    train_tokens: int
    distinct_tokens: int
    size_in_bytes: int


@dataclass(frozen=True)
class _Vocabulary:
    """Exact unigram counts for the baseline score, sorted by key and starting at sentinel key 0."""

    words: np.ndarray
    counts: np.ndarray

    def exact(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, keys, "right") - 1
        return self.counts[indices].astype(np.int64) * (self.words[indices] == keys)


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, and the number of key rows per text.

    Keys have one column per n-gram length. Each text starts with a row for the end token as history.
    Unigram keys are odd and all others are even; 0 marks an n-gram that would start before its text.
    """
    tokens = [[b"", *words, b""] for words in split_on_whitespace(texts)]
    sizes = np.array([len(text_tokens) for text_tokens in tokens])
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(tokens)), np.uint64)
    _, positions = get_group_positions(sizes)
    keys = np.zeros((len(hashes), order), np.uint64)
    keys[:, 0] = hashes | 1
    for history_len in range(1, order):
        ngram_keys = ngram_hashes(hashes, history_len + 1) >> 1 << 1
        keys[history_len:, history_len] = ngram_keys * (
            positions[history_len:] >= history_len
        )
    return keys, sizes


def _count_and_pack_ngrams(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Count n-grams within each partition, emitting packed ``keys`` and ``counts`` per ``shard``."""

    def flush_counts(counter: Tally) -> pa.RecordBatch:
        keys, counts = counter.drain()
        shard_ids = get_shard_ids(keys, n_shards)
        starts = find_run_starts(shard_ids)
        shard_ranges = list(pairwise([*starts, len(keys)]))
        arrays = {
            name: pa.array(
                [values[start:stop].tobytes() for start, stop in shard_ranges],
                pa.binary(),
            )
            for name, values in (("keys", keys), ("counts", counts.astype(np.uint32)))
        }
        return pa.record_batch({"shard": shard_ids[starts], **arrays})

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Tally()
        for chunk in rebatch_by_bytes(
            (batch["text"] for batch in batches), _SLICE_BYTES
        ):
            keys, sizes = _compute_ngram_keys(chunk, order)
            keys[sizes_to_offsets(sizes)[:-1]] = 0
            counter.add(keys[keys != 0])
            if counter.size >= _KEYS_PER_BATCH:
                yield flush_counts(counter)
        yield flush_counts(counter)

    return texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")


def _build_shard(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = Tally()
    for batch in batches:
        for packed in zip(batch["keys"], batch["counts"]):
            keys, counts = (values.as_py() for values in packed)
            counter.add(
                np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32)
            )
    keys, counts = counter.drain()
    is_unigram = keys & 1 == 1
    shard = {
        "shard": key[0].as_py(),
        "filter": build_shard(keys, counts).tobytes(),
        "words": keys[is_unigram].tobytes(),
        "counts": counts[is_unigram].tobytes(),
        "tokens": int(counts[is_unigram].sum()),
        "distinct_tokens": int(is_unigram.sum()),
    }
    yield pa.RecordBatch.from_pylist([shard | {"filter_bytes": len(shard["filter"])}])


def train_ngram_model(
    docs: DataFrame,
    text: str = "text",
    order: int = 2,
    text_bytes_per_shard: int = 2**24,
) -> NgramModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, including duplicate rows.

    A null or empty text counts as one end token. The number of shards is ``order`` times the total
    text size divided by ``text_bytes_per_shard``, which bounds the memory needed to build a shard.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts = docs.select(sanitize_text(text).alias("text"))
    text_bytes = docs.agg(F.sum(F.octet_length(sanitize_text(text)))).first()[0]
    n_shards = math.ceil(order * (text_bytes or 1) / text_bytes_per_shard)
    schema = (
        "shard long, filter binary, words binary, counts binary, "
        "tokens long, distinct_tokens long, filter_bytes long"
    )
    by_shard = _count_and_pack_ngrams(texts, order, n_shards).groupBy("shard")
    shards = write_scratch(by_shard.applyInArrow(_build_shard, schema), "ngram-model")
    shard_bytes = F.col("filter_bytes") + F.length("words") + F.length("counts")
    totals = shards.agg(
        F.sum("tokens"), F.sum("distinct_tokens"), F.sum(shard_bytes)
    ).first()
    return NgramModel(shards, n_shards, order, *(total or 0 for total in totals))


def _load_shards(
    shards: Iterable[Mapping], n_shards: int, first_shard: int, filter_bytes: np.ndarray
) -> tuple[LogFrequencyFilter, _Vocabulary]:
    """Concatenate shards by id, regardless of input order. This also sorts the vocabulary."""
    offsets = sizes_to_offsets(filter_bytes)
    buffer = np.zeros(offsets[-1], np.uint8)
    words = {-1: np.zeros(1, np.uint64)}
    counts = {-1: np.zeros(1, np.uint8)}
    for shard in shards:
        idx = shard["shard"] - first_shard
        buffer[offsets[idx] : offsets[idx + 1]] = np.frombuffer(
            shard["filter"], np.uint8
        )
        words[idx] = np.frombuffer(shard["words"], np.uint64)
        exact = np.frombuffer(shard["counts"], np.int64)
        counts[idx] = exact.astype(np.min_scalar_type(exact.max(initial=0)))
    vocabulary = _Vocabulary(
        *(
            np.concatenate([parts.pop(idx) for idx in sorted(parts)])
            for parts in (words, counts)
        )
    )
    return LogFrequencyFilter(n_shards, first_shard, offsets, buffer), vocabulary


@dataclass(frozen=True)
class _Scorer:
    """Computes per-text scores from the counts for the keys returned by ``_compute_ngram_keys``."""

    train_tokens: int
    distinct_tokens: int
    smoothing: Smoothing

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        alpha = self.smoothing.pseudo_count
        return (counts + alpha) / (
            self.train_tokens + alpha * (self.distinct_tokens + 1)
        )

    def __call__(
        self, estimates: np.ndarray, exact: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        text_indices, positions = get_group_positions(sizes)
        counts = np.minimum(estimates[:, 0], self.train_tokens)
        probability = self._unigram(counts)
        for history_len in range(1, estimates.shape[1]):
            history_counts = np.roll(counts, 1) * (positions >= history_len)
            # An n-gram is never more frequent than its parts; this cap removes many false positives.
            counts = np.minimum(
                estimates[:, history_len], np.minimum(counts, history_counts)
            )
            weight = self.smoothing.weight / (
                history_counts + self.smoothing.half_trust
            )
            probability = weight * counts + (1 - weight * history_counts) * probability

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values * (positions > 0))

        scores = {
            "n_tokens": sizes.astype(np.int64) - 1,
            "n_known": sum_per_text(exact > 0).astype(np.int64),
            "train_tokens": np.full(len(sizes), self.train_tokens),
            "base_score": sum_per_text(np.log10(self._unigram(exact))),
            "score": sum_per_text(np.log10(probability)),
        }
        return pa.record_batch(scores).to_struct_array()


def _score_by_broadcast(
    docs: DataFrame, text: str, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    filter_bytes = np.zeros(model.n_shards, np.int64)
    for shard_id, size in model.shards.select("shard", "filter_bytes").collect():
        filter_bytes[shard_id] = size
    model_parts = _load_shards(
        model.shards.toLocalIterator(), model.n_shards, 0, filter_bytes
    )
    bloom, vocabulary = (share(docs.sparkSession, part) for part in model_parts)
    order = model.order

    @F.arrow_udf(_SCORE_SCHEMA)
    def ngram_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, _SLICE_BYTES):
            keys, sizes = _compute_ngram_keys(texts, order)
            factorized = [pd.factorize(key_column) for key_column in keys.T]
            estimates = [
                bloom().counts(unique_keys)[codes] for codes, unique_keys in factorized
            ]
            codes, words = factorized[0]
            yield scorer(
                np.column_stack(estimates), vocabulary().exact(words)[codes], sizes
            )

    return with_struct_fields(docs, ngram_scores(sanitize_text(text)))


def _compute_block_keys(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    parts = (
        _compute_ngram_keys(chunk, order)
        for chunk in rebatch_by_bytes(block["text"].chunks, _SLICE_BYTES)
    )
    keys, sizes = zip(*parts)
    return np.concatenate(keys), np.concatenate(sizes)


def _build_lookup_requests(blocks: GroupedData, order: int, n_shards: int) -> DataFrame:
    """Return the sorted, distinct ``keys`` that each ``block`` needs from each ``shard``."""

    def build_block_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(_compute_block_keys(block, order)[0], axis=None)
        keys = keys[find_run_starts(keys)]
        shard_ids = get_shard_ids(keys, n_shards)
        starts = find_run_starts(shard_ids)
        requests = {
            "block": pa.repeat(block["block"][0], len(starts)),
            "shard": shard_ids[starts],
            "keys": pa.ListArray.from_arrays(
                np.append(starts, len(keys)), keys.view(np.int64)
            ),
        }
        return pa.table(requests)

    return blocks.applyInArrow(
        build_block_requests, "block long, shard long, keys array<long>"
    )


def _lookup_counts(
    requests: DataFrame, model: NgramModel, n_replicas: int
) -> DataFrame:
    """Look up the Bloom filter ``levels`` and ``exact`` unigram counts for each request's keys.

    Each shard is replicated ``n_replicas`` times to keep groups small regardless of request volume.
    """
    n_shards = model.n_shards

    def probe_shard(
        group_key: tuple[pa.Scalar, ...], shard_requests: pa.Table, shard: pa.Table
    ) -> pa.Table:
        filter_bytes = shard["filter_bytes"].to_numpy().sum(keepdims=True)
        bloom, vocabulary = _load_shards(
            shard.to_pylist(), n_shards, group_key[0].as_py(), filter_bytes
        )
        key_lists = shard_requests["keys"].combine_chunks()
        keys = key_lists.flatten().to_numpy().view(np.uint64)
        offsets = sizes_to_offsets(key_lists.value_lengths().to_numpy())
        is_unigram = keys & 1 == 1
        levels = bloom.levels(keys).astype(np.int8)
        exact = vocabulary.exact(keys[is_unigram])
        responses = {
            "block": shard_requests["block"],
            "shard": shard_requests["shard"],
            "levels": pa.ListArray.from_arrays(offsets, levels),
            "exact": pa.ListArray.from_arrays(
                sizes_to_offsets(is_unigram)[offsets], exact
            ),
        }
        return pa.table(responses)

    replicas = model.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return (
        requests.withColumn("copy", (F.col("block") % n_replicas).cast("int"))
        .groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(
            probe_shard,
            "block long, shard long, levels array<tinyint>, exact array<long>",
        )
    )


def _score_by_shuffle(
    docs: DataFrame, text: str, model: NgramModel, scorer: _Scorer, block_bytes: int
) -> DataFrame:
    order = model.order

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, sizes = _compute_block_keys(block, order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        # Keys are range-partitioned, so sorting by shard aligns the responses with the sorted keys.
        responses = responses.sort_by("shard")
        levels, unigram_counts = (
            responses[name].combine_chunks().flatten().to_numpy()
            for name in ("levels", "exact")
        )
        exact = np.zeros(len(unique_keys), np.int64)
        exact[unique_keys & 1 == 1] = unigram_counts
        scores = scorer(levels_to_counts(levels)[inverse], exact[inverse[:, 0]], sizes)
        return pa.table({"row": block["row"], "scores": scores})

    row_id_col = temp_column_name()
    scores_col = temp_column_name()
    docs_with_ids = write_scratch(
        docs.withColumn(row_id_col, F.monotonically_increasing_id()), "scored-rows"
    )
    texts = docs_with_ids.select(
        F.col(row_id_col).alias("row"), sanitize_text(text).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("row"), n_blocks)).groupBy(
        "block"
    )
    n_replicas = math.ceil(order * n_blocks / (model.n_shards * _BLOCKS_PER_REPLICA))
    responses = _lookup_counts(
        _build_lookup_requests(blocks, order, model.n_shards), model, n_replicas
    )
    schema = (
        StructType().add("row", "long").add("scores", StructType.fromDDL(_SCORE_SCHEMA))
    )
    scores = (
        blocks.cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
        .toDF(row_id_col, scores_col)
    )
    return with_struct_fields(
        docs_with_ids.join(scores, row_id_col), F.col(scores_col)
    ).drop(row_id_col, scores_col)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    text: str = "text",
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every row.

    ``score`` is the text's log10 probability using the Bloom filter's counts. ``base_score`` uses
    exact unigram counts instead, and ``n_known`` counts the tokens seen in training. A model larger
    than ``max_broadcast_bytes`` is queried in blocks of about ``block_bytes`` of text.

    A null or empty text counts as one end token, and long texts are not truncated. Duplicate texts
    are retained and get identical scores. A model trained on empty input gives every token
    probability 1. Existing columns with the five result names are overwritten, and empty input
    returns no rows.
    """
    scorer = _Scorer(model.train_tokens, model.distinct_tokens, smoothing)
    if model.size_in_bytes <= max_broadcast_bytes:
        return _score_by_broadcast(docs, text, model, scorer)
    return _score_by_shuffle(docs, text, model, scorer, block_bytes)


def ngram_scores_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a model trained on the corpus, holding out a fifth from training."""
    docs = read_table(spark, corpus_dir, "documents")
    docs = docs.select("doc_id", "text", in_fold("doc_id", 5, 1).alias("held_out"))
    return score_texts(docs, train_ngram_model(docs.filter(~F.col("held_out")))).drop(
        "text"
    )
