"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stumpline.llm import simhash
from stumpline.llm.simhash import SimHashConfig
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    split_on_whitespace,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_clusters(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(set(fingerprints), 2):
        if (a ^ b).bit_count() <= radius:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = []
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in clusters[fp]
        ]
        cluster_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append((doc_id, f"{fp:016x}", cluster_id, len(member_ids)))
    return expected


def make_near_duplicate_chains() -> list[tuple]:
    """Generate chains of texts with one word changed per step, plus many exact duplicates."""
    rng = random.Random(6)
    texts = [generate_text(7, 50)] * 60
    for seed in range(6):
        words = generate_text(seed, 300).split()
        for _ in range(20):
            words[rng.randrange(300)] = f"w{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark):
    rows = (
        make_near_duplicate_chains()
        + EDGE_CASE_DOCUMENTS
        + [(950, "four words tie here")]
    )
    docs = add_conflicting_columns(
        documents(spark, rows), "fingerprint component_id bits root identity"
    )
    expected = reference_clusters(rows, 3)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 30
    assert_same_rows(simhash.near_duplicate_classes(docs), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_keeps_one_row_per_cluster_with_small_tiles(spark):
    rows = make_near_duplicate_chains() + EDGE_CASE_DOCUMENTS
    docs = add_conflicting_columns(documents(spark, rows), "root identity")

    deduplicated_df = simhash.drop_near_duplicates(
        docs, settings=SimHashConfig(tile_size=2)
    )

    clustered_rows = zip(rows, reference_clusters(rows, 3))
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row, assignment in clustered_rows if row[0] == assignment[2]},
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_tile_pairs_are_bounded_pruned_by_popcount_and_cover_all_near_pairs(
    spark, radius
):
    rng = random.Random(8)
    base_fp = rng.getrandbits(63)
    near_fps = {
        base_fp ^ sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(300)
    }
    fingerprints = (
        near_fps
        | {base_fp, 0, -1, -(2**63)}
        | {rng.getrandbits(64) - 2**63 for _ in range(600)}
    )
    df = make_dataframe(spark, "bits bigint", [{"bits": fp} for fp in fingerprints])

    def popcount(bits: int) -> int:
        return (bits % 2**64).bit_count()

    tile_pairs = collect_tuples(
        simhash.build_tile_pairs(df, SimHashConfig(radius=radius, tile_size=16))
    )

    assert max(len(tile) for pair in tile_pairs for tile in pair) <= 32
    assert all(
        0 <= popcount(right[0]) - popcount(left[0]) <= radius
        for left, right in tile_pairs
    )
    candidate_pairs = {
        frozenset((a, b)) for left, right in tile_pairs for a in left for b in right
    }
    near_pairs = {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if popcount(a ^ b) <= radius
    }
    assert (
        near_pairs <= candidate_pairs
        and len(candidate_pairs) < len(fingerprints) ** 2 / 3
    )


@pytest.mark.parametrize(("n_zones", "filings"), [(2**16, 4), (2**22, 10), (2**28, 20)])
def test_lsh_buckets_have_full_recall_and_few_collisions_at_scale(
    spark, n_zones, filings
):
    rng = random.Random(5)
    base_fp = rng.getrandbits(64)
    near_fps = [
        base_fp ^ sum(1 << bit for bit in flipped)
        for flipped in combinations(range(64), 3)
    ]
    random_fps = [rng.getrandbits(64) for _ in range(5_000)]

    def get_buckets(fingerprints: list[int]) -> list[list[int]]:
        df = make_dataframe(
            spark, "bits bigint", [{"bits": fp - 2**63} for fp in fingerprints]
        )
        buckets_df = df.select(
            F.array(*simhash.get_lsh_buckets(F.col("bits"), n_zones, radius=3))
        )
        return [row[0] for row in buckets_df.collect()]

    base_buckets = set(*get_buckets([base_fp]))
    assert len(base_buckets) == filings and all(
        base_buckets.intersection(buckets) for buckets in get_buckets(near_fps)
    )
    random_buckets = [
        bucket for buckets in get_buckets(random_fps) for bucket in buckets
    ]
    assert (
        len(random_buckets) - len(set(random_buckets))
        <= filings * len(random_fps) ** 2 / n_zones + 5
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).isEmpty()
