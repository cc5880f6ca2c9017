"""NumPy helpers for work on a batch of texts inside a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text; slices this small keep them in the cache.
SLICE_BYTES = 2**18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def release_memory() -> None:
    """Hand freed memory back. Workers outlive their tasks, and would otherwise keep their peak."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and only the GNU one has this call.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts; each exceeds ``max_bytes`` by less than its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    run = (np.cumsum(sizes) - sizes) // max_bytes
    for start, stop in pairwise([*find_run_starts(run).tolist(), len(texts)]):
        yield slice(start, stop)


def rebatch_by_bytes(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same texts in the same order, in batches of about ``max_bytes``."""
    for texts in batches:
        yield from (texts[span] for span in iter_batch_slices(texts, max_bytes))
        release_memory()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end: each element's group, and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys one to one, so that every bit depends on all the others."""
    keys = (keys ^ (keys >> 30)) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values."""
    count = max(len(values) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for step in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += values[step : step + count]
    return mix64(hashes)


def split_on_whitespace(texts: pa.Array) -> Iterator[list[bytes]]:
    """Each text's runs of anything but ASCII white space, in UTF-8 and with A-Z lower-cased."""
    return (text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist())


def to_code_points(text: str) -> np.ndarray:
    """The text as one number per character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class CharNormalizer:
    """Lower-cases letters of any script, keeps digits if asked to, and turns the rest into 0."""

    def __init__(self, digits: bool):
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = codes.view("U1")
        is_kept = (
            np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
        )
        self._table = np.where(is_kept, codes, 0)
        for code in np.flatnonzero(is_kept & np.strings.isupper(characters)):
            self._table[code] = ord(chr(code).lower()[0])

    def fold(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts end to end, each between two zeros, and their lengths with those zeros."""
        codes = self._table.take(to_code_points("".join(f" {text} " for text in texts)))
        return codes, np.array([len(text) + 2 for text in texts], np.int64)


class Tally:
    """Counts 64-bit keys. ``size`` is the number of entries held, for callers to bound memory."""

    _MERGE_FROM = 2**20

    def __init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self._parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Count each key once, or as often as ``counts`` says."""
        part = np.unique(keys, return_counts=True) if counts is None else (keys, counts)
        self._parts.append(part)
        self.size += len(part[0])
        if self.size > max(self._MERGE_FROM, 2 * len(self._parts[0][0])):
            self._parts = [self.drain()]
            self.size = len(self._parts[0][0])

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in rising order and their counts. The tally is empty afterwards."""
        keys, counts = map(np.concatenate, zip(*self._parts))
        self._reset()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = find_run_starts(keys)
        return keys[starts], np.add.reduceat(counts[order], starts)
