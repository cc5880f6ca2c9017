"""A log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007).

A key with count ``c`` is inserted once per level from 1 to ``1 + floor(log2 c)``, using different
hash functions at each level. A lookup probes successive levels until the first miss. Most n-grams
are rare, so they use few bits. Each level of overestimation requires another false positive, so
the probability of an error decays quickly with its size.

The filter is sharded by key range so that tasks can build it in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stumpline.llm.arrays import GOLDEN_RATIO_64, mix64

# Together these give a false positive rate of about 1% per probe.
BITS_PER_ENTRY, HASHES = 10, 5
# Number of high-order key bits used to select the shard.
SHARD_KEY_BITS = 31

_MIN_SHARD_BYTES = 2**10


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key. Shard ids are non-decreasing in key order."""
    return (keys >> 64 - SHARD_KEY_BITS).view(np.int64) * n_shards >> SHARD_KEY_BITS


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the midpoint of its count range: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, np.ldexp(0.75, levels, dtype=float) - 0.5, 0)


def _iter_bit_positions(
    keys: np.ndarray, level: int, n_bits: np.ndarray
) -> Iterator[np.ndarray]:
    hashes = mix64(keys + np.uint64(level))
    step = hashes * GOLDEN_RATIO_64
    for _ in range(HASHES):
        yield ((hashes >> 32) * n_bits >> 32).view(np.int64)
        hashes += step


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's packed bit array from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    n_bits = 8 * max(int(levels.sum()) * BITS_PER_ENTRY // 8, _MIN_SHARD_BYTES)
    bits = np.zeros(n_bits, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _iter_bit_positions(keys, level, np.uint64(n_bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated consecutive shards starting at ``first_shard``; ``bounds`` are byte offsets."""

    n_shards: int
    first_shard: int
    bounds: np.ndarray
    content: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's highest level. May overestimate, but never underestimates."""
        shards = get_shard_ids(keys, self.n_shards) - self.first_shard
        starts = self.bounds[shards]
        n_bits = 8 * np.diff(self.bounds).view(np.uint64)[shards]
        levels = np.zeros(len(keys), np.int64)
        active_indices, level = np.flatnonzero(n_bits), 0
        while len(active_indices):
            level += 1
            is_set = np.ones(len(active_indices), np.uint8)
            active_starts = starts[active_indices]
            for positions in _iter_bit_positions(
                keys[active_indices], level, n_bits[active_indices]
            ):
                probed_bytes = self.content.take(active_starts + (positions >> 3))
                is_set &= probed_bytes >> (positions.astype(np.uint8) & 7)
            active_indices = active_indices[is_set.view(bool)]
            levels[active_indices] = level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count from its level."""
        return levels_to_counts(self.levels(keys))
