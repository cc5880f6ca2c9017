"""Validate, deduplicate and apply scorers' corrections. Shared by batch and streaming jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.functions.cricket import DELIVERY_KEY
from stumpline.functions.nulls import all_not_null
from stumpline.operators.skew import salted_join
from stumpline.session import fits_broadcast
from stumpline.sources.workspace import write_scratch

# Maximum number of 64-bit words in the Bloom filter of delivery keys, which caps its broadcast
# size. A saturated filter only passes more false positives to the exact join.
_FILTER_WORDS = 2**19


def is_upsert() -> Column:
    """Check whether the correction is an upsert rather than a delete."""
    return F.lower("change_type") == "upsert"


def is_valid_correction() -> Column:
    """Check that the correction has a complete delivery key and a known change type. Never null."""
    is_known_type = F.lower("change_type").isin("upsert", "delete")
    return all_not_null(*DELIVERY_KEY, "change_type") & is_known_type


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per delivery key, breaking ties by highest id.

    This is idempotent and order-independent: previous results can be passed in again with new
    corrections, so late and duplicate messages are safe.
    """
    order_cols = ["issued_at", "correction_id"]
    value_cols = [
        name for name in corrections.columns if name not in (*DELIVERY_KEY, *order_cols)
    ]
    return (
        corrections.filter(is_valid_correction())
        .groupBy(*DELIVERY_KEY)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("winner"))
        .select(*DELIVERY_KEY, "winner.*")
    )


def unusable_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct invalid corrections with a rejection ``reason``."""
    reason = F.when(all_not_null(*DELIVERY_KEY), "unknown_change").otherwise(
        "missing_key"
    )
    return (
        corrections.filter(~is_valid_correction())
        .distinct()
        .withColumn("reason", reason)
    )


def _bloom_word_and_mask() -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a row's delivery key."""
    # Equal values of different types hash differently, hence the cast.
    key_hash = F.xxhash64(*(F.col(name).try_cast("bigint") for name in DELIVERY_KEY))
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    return F.pmod(key_hash, _FILTER_WORDS), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def get_uncorrected_deliveries(
    deliveries: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Return the deliveries whose key is not in the materialized ``latest_corrections``.

    If there are too many keys to broadcast, a Bloom filter of them is broadcast instead. Only
    deliveries that might match are shuffled for the anti join.
    """
    corrected_keys = latest_corrections.select(*DELIVERY_KEY)
    if fits_broadcast(corrected_keys):
        return salted_join(deliveries, corrected_keys, DELIVERY_KEY, "anti")
    word_index, mask = _bloom_word_and_mask()
    words = corrected_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bloom_filter = F.broadcast(write_scratch(words, "position-filter"))
    probed = deliveries.join(bloom_filter, word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unmatched = probed.filter(~might_match).drop(*words.columns)
    candidates = probed.filter(might_match).drop(*words.columns)
    return salted_join(candidates, corrected_keys, DELIVERY_KEY, "anti").unionByName(
        unmatched
    )


def apply_corrections(deliveries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest valid upsert or delete for each delivery key."""
    # Materialize so the actual size is known; broadcasting a small set avoids shuffling deliveries.
    latest_corrections = write_scratch(winning_corrections(corrections), "winners")
    uncorrected = get_uncorrected_deliveries(deliveries, latest_corrections)
    corrected = uncorrected.unionByName(
        latest_corrections.filter(is_upsert()), allowMissingColumns=True
    )
    return corrected.select(*deliveries.columns)
