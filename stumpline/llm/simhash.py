"""Near-duplicate clustering with SimHash (Charikar, STOC 2002) and exact tiled comparison.

Distinct fingerprints are grouped into tiles of equal popcount. Each pair of tiles is compared
exhaustively with NumPy's XOR and bit count, unless their popcounts differ by more than the Hamming
radius, which rules out any match.

Popcounts alone prune only half of all tile pairs, so tiles are also grouped into LSH buckets (the
``zone`` column). If fingerprints are split into ``radius + k`` parts, near duplicates match on at
least ``k`` parts and share the bucket those parts hash to (Manku et al., WWW 2007). Larger corpora
use a larger ``k`` to keep buckets small. Neither filter produces false negatives. Exact duplicates
share one fingerprint, large (bucket, popcount) cells are split into several tiles, and tasks emit a
spanning forest instead of every matching pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stumpline.llm.arrays import split_on_whitespace, rebatch_by_bytes
from stumpline.llm.frames import column, temp_column_name, read_table, sanitize_text
from stumpline.operators.components import find_component_roots
from stumpline.operators.skew import salted_join
from stumpline.sources.workspace import write_scratch

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15
_TILES_PER_BUCKET = 8
_EDGES_PER_BATCH = 2**20
_CELL_KEY = ["zone", "ones"]


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between near duplicates, and tile size."""

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.tile_size < 1 or not 0 <= self.radius < BITS:
            raise ValueError(f"A setting is out of range: {self}")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bitwise majority of its shingle hashes."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            fingerprints = [
                _compute_fingerprint(words, shingle_words)
                for words in split_on_whitespace(texts)
            ]
            yield pa.array(fingerprints, pa.int64())

    return simhash(text)


def compute_num_key_parts(n_buckets: int, radius: int) -> int:
    """Choose the number of fingerprint parts in an LSH bucket key.

    More parts distinguish more buckets but require more hash tables.
    """

    def estimate_cost(n_key_parts: int) -> float:
        n_parts = radius + n_key_parts
        return math.comb(n_parts, n_key_parts) / min(
            n_buckets, 2 ** (n_key_parts * (BITS // n_parts))
        )

    return min(range(1, BITS - radius + 1), key=estimate_cost)


def get_lsh_buckets(bits: Column, n_buckets: int, radius: int) -> list[Column]:
    """Return one LSH bucket per hash table. Fingerprints within the radius share at least one."""
    n_key_parts = compute_num_key_parts(n_buckets, radius)
    width = BITS // (radius + n_key_parts)
    parts = (
        F.shiftrightunsigned(F.shiftleft(bits, part_idx * width), BITS - width)
        for part_idx in range(radius + n_key_parts)
    )
    return [
        table_idx * n_buckets + F.pmod(F.xxhash64(*key_parts), n_buckets)
        for table_idx, key_parts in enumerate(combinations(parts, n_key_parts))
    ]


def build_tile_pairs(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Build candidate (``left``, ``right``) tile pairs from materialized, distinct ``bits``."""
    n_buckets = math.ceil(
        fingerprints.count() / (settings.tile_size * _TILES_PER_BUCKET)
    )
    buckets = get_lsh_buckets(
        F.col("bits"), max(n_buckets, settings.radius + 1), settings.radius
    )
    bucketed = fingerprints.select(
        "bits",
        F.explode(F.array(*buckets)).alias("zone"),
        F.bit_count("bits").alias("ones"),
    )
    cells = bucketed.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / settings.tile_size).alias("tiles")
    )
    cells = write_scratch(cells, "simhash-cells")
    tiles = (
        salted_join(bucketed, cells, _CELL_KEY)
        .groupBy(*_CELL_KEY, F.pmod(F.xxhash64("bits"), "tiles").alias("tile"))
        .agg(F.collect_list("bits").alias("right"))
    )
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + settings.radius))
    left_tiles = tiles.select(
        F.col("right").alias("left"),
        F.col("ones").alias("left_ones"),
        F.col("tile").alias("left_tile"),
        "zone",
        candidate_popcounts.alias("ones"),
    )
    first_tile = F.when(
        F.col("ones") == F.col("left_ones"), F.col("left_tile")
    ).otherwise(0)
    return (
        left_tiles.join(cells, _CELL_KEY)
        .withColumn("tile", F.explode(F.sequence(first_tile, F.col("tiles") - 1)))
        .join(tiles, [*_CELL_KEY, "tile"])
        .select("left", "right")
    )


def _spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    """Reduce the edges to a forest linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})


def _find_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, n_buffered = [], 0
        for batch in batches:
            for pair in zip(batch["left"], batch["right"]):
                left, right = (tile.values.to_numpy() for tile in pair)
                # View as unsigned: for signed integers, NumPy counts the absolute value's bits.
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                match_idx = np.flatnonzero(distances <= settings.radius)
                left_idx, right_idx = np.divmod(match_idx, len(right))
                endpoints = np.stack([left[left_idx], right[right_idx]])
                edges.append(endpoints[:, endpoints[0] != endpoints[1]])
                n_buffered += 1 + edges[-1].shape[1]
                if n_buffered >= _EDGES_PER_BATCH:
                    yield _spanning_forest(edges)
                    edges, n_buffered = [], 0
        if edges:
            yield _spanning_forest(edges)

    # A retried task may produce a different forest, so materialize the edges before any shuffle.
    forests = build_tile_pairs(fingerprints, settings).mapInArrow(
        compare_tiles, "a long, b long"
    )
    return write_scratch(forests, "simhash-links")


def _row_identity(id_col: str, text_col: str) -> Column:
    """Build a row key that handles null and duplicate ids. Rows with a non-null id sort first."""
    return F.struct(
        column(id_col).isNull().alias("anonymous"),
        column(id_col).alias("id"),
        F.xxhash64(column(text_col)).alias("digest"),
    )


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, settings: SimHashConfig
) -> DataFrame:
    """Return each row's ``identity``, fingerprint (``bits``) and connected component ``root``."""
    bits = fingerprint(sanitize_text(text_col), settings.shingle_words)
    fingerprints = docs.select(
        _row_identity(id_col, text_col).alias("identity"), bits.alias("bits")
    )
    fingerprints = write_scratch(fingerprints, "simhash-fingerprints")
    distinct = write_scratch(fingerprints.select("bits").distinct(), "simhash-distinct")
    roots = find_component_roots(_find_duplicate_edges(distinct, settings)).toDF(
        "bits", "root"
    )
    members = salted_join(
        fingerprints, write_scratch(roots, "simhash-roots"), ["bits"], "left"
    )
    return members.withColumn("root", F.coalesce("root", "bits"))


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Return each row's ``id_col``, hex ``fingerprint``, ``component_id`` and ``component_size``.

    A cluster is a connected component of the near-duplicate graph, identified by its smallest id.
    Text shorter than a shingle is treated as a single shingle. Null and empty texts have
    fingerprint zero and are matched like any other; long texts are not truncated. A bit set in
    exactly half of the hashes is 0.

    Duplicate rows are all returned and counted. ``component_id`` is null only if every id in the
    cluster is null, and sharing an id does not by itself connect two rows. Other columns are
    ignored, and empty input returns no rows.
    """
    members = write_scratch(
        _assign_components(docs, id_col, text_col, settings), "simhash-members"
    )
    components = members.groupBy("root").agg(
        F.min("identity.id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(members, components.hint("rebalance"), ["root"]).select(
        F.col("identity.id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest id, with all columns unchanged."""
    identity_col = temp_column_name()
    members = _assign_components(docs, id_col, text_col, settings)
    canonical = (
        members.groupBy("root")
        .agg(F.min("identity").alias(identity_col))
        .select(identity_col)
    )
    # Duplicate rows are first collapsed map-side. The join reuses the deduplication shuffle only if
    # both keys have exactly the same type, and a struct read back from storage has nullable fields.
    join_key = _row_identity(id_col, text_col).cast(
        canonical.schema[identity_col].dataType
    )
    deduplicated = docs.withColumn(identity_col, join_key).dropDuplicates(
        [identity_col]
    )
    return deduplicated.join(canonical, identity_col, "semi").drop(identity_col)


def simhash_classes_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, corpus_dir, "documents"))
