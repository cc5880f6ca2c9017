"""Test that packing preserves token IDs and respects the token, segment and loss-token limits."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stumpline.llm import packing, tokenizing
from stumpline.llm.packing import SequenceLimits, pack_by_dot_product
from stumpline.llm.tokenizing import CachingEncoder, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_dataframe, physical_plan, make_records

TOKENIZER = load_tokenizer()
ENCODER = CachingEncoder(TOKENIZER)
FRAGMENTS = [
    *" \n\t\r.,'1aZéà日🙂\u00a0\u2003\u3000\x85\x1c",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(segments) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            prev.length for prev in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_tokenizer(texts):
    actual = ENCODER.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in actual] == [
        encode_token_ids(text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 100)
    for text in (generate_text(seed, 900) for seed in range(3)):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == encode_token_ids(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "Some  Words,\nhere"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert CachingEncoder(tokenizer).encode(pa.array([text]))[0].tolist() == expected


def test_dot_product_packing_pairs_complementary_segments():
    high_loss, low_loss = [50, 1, 45], [50, 1, 5]
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    sequence_ids, offsets = pack_by_dot_product(
        np.array([low_loss, low_loss, high_loss, high_loss]), limits
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1] and offsets.tolist() == [50, 50, 0, 0]


def test_each_token_appears_in_exactly_one_segment(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(n, rng.randint(1, 900))) for n in range(150)
    ] + EDGE_CASE_DOCUMENTS
    docs = add_conflicting_columns(
        documents(spark, rows), "start length offset prompt sequence_id"
    )

    packed_df = packing.with_checksums(packing.pack_examples(docs))
    segments = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            segment = ids[start : start + 2048]
            expected[
                doc_id,
                start,
                len(segment),
                zlib.crc32(segment),
                len(ids),
                segment.tobytes(),
            ] += 1
    assert (
        Counter((*segment[:5], bytes(segment.token_ids)) for segment in segments)
        == expected
    )
    lengths = [
        sum(segment.length for segment in sequence)
        for sequence in group_by_sequence(segments)
    ]
    assert max(lengths) == 2048 and sum(lengths) > 0.95 * 2048 * len(lengths)
    assert "Exchange" not in physical_plan(packed_df)


def test_instruction_packing_respects_limits_and_pads_sequences(spark):
    rng = random.Random(4)
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    rows = [
        (n, generate_text(n, rng.randint(1, 40)), generate_text(-n, rng.randint(1, 20)))
        for n in range(80)
    ]
    rows += [(n, None, "Ok") for n in range(80, 90)]
    examples = make_dataframe(
        spark, "n int, ask string, reply string", make_records("n ask reply", *rows)
    )

    packed_df = packing.pack_examples(examples.coalesce(1), "n", "reply", "ask", limits)
    segments = packed_df.collect()
    sequences = packing.assemble_sequences(packed_df, limits).collect()
    sequences_by_id = {row.sequence_id: row for row in sequences}

    loss_tokens = Counter()
    for sequence in group_by_sequence(segments):
        length = sum(segment.length for segment in sequence)
        assert (
            length <= 96
            and len(sequence) <= 3
            and sum(s.loss_tokens for s in sequence) <= 40
        )
        row, padded_len = sequences_by_id[sequence[0].sequence_id], (
            length if length.bit_count() == 1 else 96
        )
        assert row.token_ids == b"".join(s.token_ids for s in sequence).ljust(
            4 * padded_len, b"\0"
        )
        assert row.lengths == [segment.length for segment in sequence]
        for segment in sequence:
            loss_tokens[segment.n] += segment.loss_tokens
    assert loss_tokens == {n: len(encode_token_ids(reply)) + 1 for n, _, reply in rows}


def test_pools_are_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 10)
    rows = pa.record_batch({"prompt": [""] * 7, "text": ["abcd"] * 6 + ["x" * 50]})
    for batch_size in (1, 2, 7):
        batches = (
            rows[start : start + batch_size] for start in range(0, 7, batch_size)
        )
        assert [len(pool) for pool in packing._rebatch_into_pools(batches)] == [3, 3, 1]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert packing.pack_examples(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
