"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored transposed, with one bit per language in each slot, so ANDing the probed slots gives a
bitmask of the languages that contain an n-gram. The predicted language is the one with the highest
hit rate after correcting for each filter's false positive rate.

Training counts the n-grams of all labelled texts, pre-aggregating in each task before the shuffle.
Prediction needs no shuffle. The broadcast is ``2 ** slot_bits`` bits per language for any corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    CharNormalizer,
    Tally,
    ngram_hashes,
    release_memory,
    rebatch_by_bytes,
    iter_batch_slices,
)
from stumpline.llm.frames import (
    column,
    in_fold,
    read_table,
    share,
    sanitize_text,
    with_struct_fields,
)
from stumpline.sources.workspace import write_scratch

UNDETERMINED = "und"
# During n-gram counting, the low byte of each hash stores the language id.
MAX_LANGUAGES = 256

_NGRAM_HASH_MASK = ~np.uint64(MAX_LANGUAGES - 1)
_COUNTS_PER_BATCH = 2**21


def _extract_ngrams(
    texts: pa.Array, normalizer: CharNormalizer, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-gram hashes for words (letter runs between two boundary markers)."""
    codes, sizes = normalizer.fold(texts.to_pylist())
    row_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    for start in range(0, len(codes), SLICE_BYTES):
        for order in orders:
            block = codes[start : start + SLICE_BYTES + order - 1]
            count, is_letter = max(len(block) - order + 1, 0), block != 0
            shifted = [is_letter[offset : offset + count] for offset in range(order)]
            is_in_word = (
                np.all(shifted[1:-1], axis=0) if order > 2 else np.any(shifted, axis=0)
            )
            positions = np.flatnonzero(is_in_word)
            yield row_indices[start + positions], ngram_hashes(block, order)[
                positions
            ] & _NGRAM_HASH_MASK


def _slots(hashes: np.ndarray, slot_bits: int, probes: int) -> Iterator[np.ndarray]:
    for _ in range(probes):
        yield (hashes >> 64 - slot_bits).view(np.int64)
        hashes = hashes * GOLDEN_RATIO_64


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters. Bit ``n`` of each row in ``slots`` corresponds to ``languages[n]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    probes: int
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bitmask of the languages whose filters contain it."""
        probed_slots = _slots(hashes, len(self.slots).bit_length() - 1, self.probes)
        return np.bitwise_and.reduce(
            [self.slots.take(slot, axis=0) for slot in probed_slots]
        )

    def identify(
        self, texts: pa.Array, normalizer: CharNormalizer
    ) -> tuple[list[str], np.ndarray]:
        """Return each text's language and n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), 8 * self.slots.shape[1]))
        byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        for row_indices, hashes in _extract_ngrams(texts, normalizer, self.orders):
            # A per-text histogram of mask bytes counts the hits for eight languages at once.
            for byte_idx, masks in enumerate(self.masks(hashes).T):
                histogram = np.bincount(
                    row_indices * 256 + masks, minlength=256 * len(texts)
                )
                histogram = histogram.reshape(len(texts), 256)
                hits[:, 8 * byte_idx : 8 * byte_idx + 8] += histogram @ byte_to_bits
            totals += histogram.sum(axis=1)
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        scores = scores.clip(0, 1)
        best_matches = zip(scores.argmax(axis=1), totals)
        predictions = [
            self.languages[idx] if total else UNDETERMINED
            for idx, total in best_matches
        ]
        return predictions, scores.max(axis=1)


def _count_ngrams(
    labelled_df: DataFrame, languages: list[str], orders: tuple[int, ...]
) -> DataFrame:
    """Count n-grams per language as ``gram`` (hash), ``number`` (language id) and ``times``."""
    lang_to_id = {language: idx for idx, language in enumerate(languages)}

    def flush_counts(counter: Tally) -> pa.RecordBatch:
        keys, counts = counter.drain()
        return pa.record_batch({"key": keys.view(np.int64), "times": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = CharNormalizer(digits=False)
        counter = Tally()
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"])
        ):
            lang_ids = np.array(
                [lang_to_id[name] for name in chunk["lang"].to_pylist()], np.uint64
            )
            for row_indices, hashes in _extract_ngrams(
                chunk["text"], normalizer, orders
            ):
                counter.add(hashes | lang_ids[row_indices])
                if counter.size >= _COUNTS_PER_BATCH:
                    yield flush_counts(counter)
        yield flush_counts(counter)
        release_memory()

    lang_id = F.col("key").bitwiseAND(MAX_LANGUAGES - 1)
    return (
        labelled_df.mapInArrow(count_partition, "key long, times long")
        .groupBy("key")
        .agg(F.sum("times").alias("times"))
        .select(
            (F.col("key") - lang_id).alias("gram"), lang_id.alias("number"), "times"
        )
    )


def train_language_filters(
    docs_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    orders: tuple[int, ...] = (2, 4),
    min_freq: float = 2e-6,
    min_freq_ratio: float = 0.2,
    slot_bits: int = 21,
    probes: int = 3,
) -> LanguageFilters:
    """Train one Bloom filter per language from all rows with a non-null ``lang`` label.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_freq`` and at least ``min_freq_ratio`` times its highest frequency in any language. The
    first threshold caps a filter at ``1 / min_freq`` n-grams to prevent saturation; the second
    excludes quotations and mislabelled texts. Duplicate rows are all counted, and labels whose
    texts contain no letters are skipped. Raises ``ValueError`` above ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs_df.filter(column(lang).isNotNull()).select(
        sanitize_text(text).alias("text"), column(lang).cast("string").alias("lang")
    )
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang} has more than {MAX_LANGUAGES} languages.")
    counts_df = write_scratch(
        _count_ngrams(labelled_df, labels, orders), "language-ngrams"
    )
    totals_df = counts_df.groupBy("number").agg(F.sum("times").alias("total"))
    freq = F.col("times") / F.col("total")
    threshold = F.greatest(F.lit(min_freq), min_freq_ratio * F.col("top_share"))
    frequent_ngrams_df = (
        counts_df.join(F.broadcast(totals_df), "number")
        .withColumn("top_share", F.max(freq).over(Window.partitionBy("gram")))
        .filter(freq >= threshold)
        .select("number", "total", "gram")
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        for slot in _slots(
            ngrams["gram"].to_numpy().view(np.uint64), slot_bits, probes
        ):
            bits[slot] = True
        packed = pa.array([np.packbits(bits).tobytes()])
        return ngrams.select(["number", "total"])[:1].append_column("bits", packed)

    filters_df = frequent_ngrams_df.groupBy("number").applyInArrow(
        build_filter, "number long, total long, bits binary"
    )
    filters = sorted(filters_df.collect(), key=lambda row: (-row.total, row.number))
    slots = np.zeros((2**slot_bits, -(-len(filters) // 8)), np.uint8)
    false_positive_rates = np.zeros(len(filters))
    for idx, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        slots[:, idx // 8] |= bits << idx % 8
        false_positive_rates[idx] = (bits.sum() / (len(bits) + 1)) ** probes
    languages = tuple(labels[row.number] for row in filters)
    return LanguageFilters(languages, orders, probes, slots, false_positive_rates)


def _predict_language(
    spark: SparkSession, text: str, filters: LanguageFilters
) -> Column:
    get_filters = share(spark, filters)

    @F.arrow_udf("lang_pred string, score double")
    def language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = CharNormalizer(digits=False)
        for texts in rebatch_by_bytes(batches):
            fields = map(pa.array, get_filters().identify(texts, normalizer))
            yield pa.StructArray.from_arrays(list(fields), ["lang_pred", "score"])

    return language_udf(sanitize_text(text))


def identify_language(
    docs_df: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams matching that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated. Ties are broken by most training text, then by
    language name. All rows are preserved, including duplicates, and existing ``lang_pred`` and
    ``score`` columns are replaced. Empty input returns no rows.
    """
    return with_struct_fields(
        docs_df, _predict_language(docs_df.sparkSession, text, filters)
    )


def keep_known_languages(
    docs_df: DataFrame,
    filters: LanguageFilters,
    text: str = "text",
    min_score: float = 0.35,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in a trained language. The schema is unchanged."""

    def is_known(prediction: Column) -> Column:
        return (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )

    return docs_df.filter(
        F.exists(
            F.array(_predict_language(docs_df.sparkSession, text, filters)), is_known
        )
    )


def languages_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs_df = read_table(spark, corpus_dir, "documents")
    docs_df = docs_df.select(
        "doc_id", "text", "lang", in_fold("doc_id", 4, 2).alias("held_out")
    )
    filters = train_language_filters(docs_df.filter(~F.col("held_out")))
    return identify_language(docs_df, filters).drop("text", "lang")
