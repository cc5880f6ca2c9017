"""Training sequence packing with vector bin packing (Panigrahy et al., 2011).

A sequence has three limits: tokens, segments, and tokens that contribute to the loss. It is filled
using the dot-product heuristic: among the examples that still fit, pick the one whose demand vector
has the largest dot product with the remaining capacity. This pairs long prompts with long
completions, which packing by length alone cannot do.

Each task tokenizes and packs its own partition in pools of bounded size, so there is no shuffle or
key skew. A pool fills thousands of sequences and leaves only the last one underfilled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stumpline.llm.arrays import release_memory
from stumpline.llm.frames import (
    column,
    broadcast_with_worker_cache,
    read_table,
    sanitize_text,
)
from stumpline.llm.tokenizing import CachingEncoder, load_tokenizer

POOL_BYTES, POOL_ROWS = 2**23, 4096

_ID_BYTES = 4
_SEQUENCES_PER_TASK = 2**32
_SEGMENT_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def pack_by_dot_product(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a sequence id and token offset, given its (tokens, segments, loss tokens).

    Demands and remaining capacity are normalized by the limits. Ties go to the earlier item.
    """
    capacity = np.array(astuple(limits))
    if (demands > capacity).any():
        raise ValueError("An item exceeds the limits on its own.")
    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    pending = demands.T.astype(float, order="C")
    sequence_id = 0
    remaining = capacity
    n_pending = len(demands)
    while n_pending:
        candidates = np.flatnonzero((pending <= remaining[:, None]).all(axis=0))
        if not len(candidates):
            sequence_id, remaining = sequence_id + 1, capacity
            continue
        scores = (
            pending.take(candidates, axis=1) * (remaining / capacity**2)[:, None]
        ).sum(axis=0)
        best_idx = candidates[scores.argmax()]
        sequence_ids[best_idx], offsets[best_idx] = (
            sequence_id,
            limits.tokens - remaining[0],
        )
        remaining = remaining - demands[best_idx]
        pending[:, best_idx] = np.inf
        n_pending -= 1
    return sequence_ids, offsets


def _split_into_segments(
    tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, loss tokens) for the fewest segments that each fit in a sequence."""
    start = 0
    while start < tokens:
        loss_start = max(start, prompt_tokens)
        stop = min(tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop - start, max(stop - loss_start, 0)
        start = stop


def _rebatch_into_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition's rows into bounded pools, regardless of the input batch size."""
    chunks, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        row_sizes = pc.add(
            pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
        )
        start = 0
        for stop, row_bytes in enumerate(row_sizes.to_pylist(), 1):
            n_bytes, n_rows = n_bytes + row_bytes, n_rows + 1
            if n_bytes >= POOL_BYTES or n_rows == POOL_ROWS:
                yield pa.concat_batches([*chunks, batch[start:stop]])
                chunks, n_bytes, n_rows, start = [], 0, 0, stop
        chunks.append(batch[start:])
    if n_rows:
        yield pa.concat_batches(chunks)


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: CachingEncoder,
    eos_id: int,
    limits: SequenceLimits,
    first_sequence_id: int,
) -> pa.RecordBatch:
    prompts = encoder.encode(pool["prompt"])
    eos = np.array([eos_id], np.uint32)
    examples = [
        np.concatenate([prompt, completion, eos], dtype="<u4")
        for prompt, completion in zip(prompts, encoder.encode(pool["text"]))
    ]
    segments = [
        (row, len(ids), *segment)
        for row, ids in enumerate(examples)
        for segment in _split_into_segments(len(ids), len(prompts[row]), limits)
    ]
    row_indices, doc_tokens, starts, lengths, loss_tokens = np.array(
        segments, np.int64
    ).T
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    sequence_ids, offsets = pack_by_dot_product(demands, limits)
    token_ids = [
        examples[row][start : start + n].tobytes()
        for row, start, n in zip(row_indices, starts, lengths)
    ]
    columns = {
        "id": pool["id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "sequence_id": first_sequence_id + sequence_ids,
        "offset": offsets,
        "loss_tokens": loss_tokens,
        "token_ids": pa.array(token_ids, pa.binary()),
    }
    return pa.record_batch(columns).take(np.lexsort([offsets, sequence_ids]))


def pack_examples(
    examples_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per segment with its sequence assignment.

    An example consists of its ``prompt`` tokens (excluded from the loss), its ``text`` tokens and
    ``eos_id``. It is split only if it exceeds a limit on its own. Returns ``key``, the segment's
    ``start`` and ``length`` within the example's ``doc_tokens``, its ``sequence_id`` (unique, not
    consecutive) and ``offset``, the number of trailing ``loss_tokens``, and its ``token_ids`` as
    little-endian uint32 values.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with null keys. Other columns are ignored,
    and empty input returns no rows. Packing depends on row order within each partition, so read
    the input from stored files to keep task retries deterministic.
    """
    get_encoder = broadcast_with_worker_cache(
        examples_df.sparkSession, load_tokenizer(tokenizer_path), CachingEncoder
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _rebatch_into_pools(batches):
            segments = _pack_pool(pool, get_encoder(), eos_id, limits, next_sequence_id)
            next_sequence_id = segments["sequence_id"][-1].as_py() + 1
            yield segments
            release_memory()

    input_df = examples_df.select(
        column(key).alias("id"),
        (sanitize_text(prompt) if prompt else F.lit("")).alias("prompt"),
        sanitize_text(text).alias("text"),
    )
    id_field = StructField("id", input_df.schema["id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_SEGMENT_SCHEMA)])
    return input_df.mapInArrow(pack_partition, schema).withColumnRenamed("id", key)


def assemble_sequences(
    segments_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate packed segments into one training-ready row per sequence.

    Returns ``sequence_id``, ``token_ids``, and the per-segment ``lengths`` and ``loss_tokens``. A
    sequence is padded to the token limit unless its length is already a power of two.
    """
    segment = F.struct("offset", "length", "loss_tokens", "token_ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum("length").alias("used"),
    )
    token_ids = F.aggregate(
        "segments.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(
        limits.tokens
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        F.rpad(token_ids, (padded_length * _ID_BYTES).cast("int"), padding).alias(
            "token_ids"
        ),
        F.col("segments.length").alias("lengths"),
        "segments.loss_tokens",
    )


def with_checksums(segments_df: DataFrame) -> DataFrame:
    """Insert ``ids_crc32``, the CRC-32 of ``token_ids``, after the ``length`` column."""
    columns = [column(name) for name in segments_df.columns]
    columns.insert(
        segments_df.columns.index("length") + 1, F.crc32("token_ids").alias("ids_crc32")
    )
    return segments_df.select(*columns)


def packed_pieces_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each segment's position."""
    segments_df = pack_examples(read_table(spark, corpus_dir, "documents"))
    return with_checksums(segments_df).drop("token_ids")
