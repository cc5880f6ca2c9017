"""BM25 inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

Search returns every entry that meets a score threshold rather than the top k. Each entry's weights
are normalized by its self-score, so one threshold works for entries of any length. A corpus yields
billions of queries, so each WAND step is vectorized across their cursors with NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stumpline.llm.arrays import get_group_positions, find_run_starts

# Weights are fixed-point multiples of 1 / SCORE_SCALE, so bounds and scores sum without rounding.
SCORE_SCALE = 2**20

_QUERIES_PER_BATCH = 2**12


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide BM25 statistics. ``spread`` is the document frequency of each term."""

    n_entries: int
    n_occurrences: int
    spread: np.ndarray


@dataclass(frozen=True)
class Bm25Index:
    """Concatenated posting lists, with each posting encoded as ``term << entry_bits | entry``.

    Every list ends with a zero-weight sentinel for entry ``n_entries``, where exhausted cursors
    stop. ``block_ends`` holds the last posting of each block and ``block_max`` its maximum weight.
    """

    n_entries: int
    postings: np.ndarray
    weights: np.ndarray
    term_max: np.ndarray
    block_ends: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        terms: np.ndarray,
        block_size: int = 8,
        k1: float = 1.2,
        b: float = 0.75,
        whole: CollectionStats | None = None,
    ) -> "Bm25Index":
        """Build an index from the zero-based entry id and term id of each term occurrence.

        To index one shard of a larger collection, pass the collection's statistics as ``whole``.
        The weights then match those of an unsharded index.
        """
        lengths = np.bincount(entries)
        n_entries = len(lengths)
        entry_bits = len(lengths).bit_length()
        postings, term_freq = np.unique(
            terms << entry_bits | entries, return_counts=True
        )
        term, entry = np.divmod(postings, 1 << entry_bits)
        doc_freq = np.bincount(term)
        whole = whole or CollectionStats(n_entries, len(entries), doc_freq)
        idf = np.log1p((whole.n_entries - whole.spread + 0.5) / (whole.spread + 0.5))
        relative_length = lengths[entry] * whole.n_entries / max(whole.n_occurrences, 1)
        weights = (
            idf[term]
            * term_freq
            * (k1 + 1)
            / (term_freq + k1 * (1 - b + b * relative_length))
        )
        weights = np.ceil(SCORE_SCALE * weights / np.bincount(entry, weights)[entry])

        list_ends = np.cumsum(doc_freq)
        postings = np.insert(
            postings, list_ends, np.arange(len(doc_freq)) << entry_bits | n_entries
        )
        weights = np.insert(weights.astype(np.int64), list_ends, 0)
        _, positions = get_group_positions(doc_freq + 1)
        block_starts = np.flatnonzero(positions % block_size == 0)
        return cls(
            n_entries,
            postings,
            weights,
            term_max=np.maximum.reduceat(weights, np.flatnonzero(positions == 0)),
            block_ends=np.maximum.reduceat(postings, block_starts),
            block_max=np.maximum.reduceat(weights, block_starts),
        )

    def gains(self, entries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return each indexed occurrence's contribution to its entry's score.

        A term's weight is split evenly across its occurrences in the entry.
        """
        posting_idx = np.searchsorted(
            self.postings, terms << self.n_entries.bit_length() | entries
        )
        return (
            self.weights[posting_idx]
            // np.bincount(posting_idx)[posting_idx]
            / SCORE_SCALE
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, min_score: float | np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every match that scores at least ``min_score``.

        Query ``queries[i]`` contains term ``terms[i]``; duplicate terms in a query count once.
        ``min_score`` must be positive, and is either a scalar or one threshold per entry.
        """
        min_scores = np.broadcast_to(np.ceil(min_score * SCORE_SCALE), self.n_entries)
        term_bits = len(self.term_max).bit_length()
        pairs = np.sort(queries << term_bits | terms)
        pairs = pairs[find_run_starts(pairs)]
        for batch in np.split(
            pairs, find_run_starts((pairs >> term_bits) // _QUERIES_PER_BATCH)
        )[1:]:
            query_offset = int(batch[0] >> term_bits)
            hits = self._sweep(
                (batch >> term_bits) - query_offset,
                batch & (1 << term_bits) - 1,
                min_scores,
            )
            for query, entry, score in hits:
                yield query_offset + query, entry, min(score / SCORE_SCALE, 1.0)

    def _sweep(
        self, queries: np.ndarray, terms: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        threshold = int(min_scores.min())
        entry_bits = self.n_entries.bit_length()
        term_bits = len(self.term_max).bit_length()
        entry_mask = (1 << entry_bits) - 1
        term_mask = (1 << term_bits) - 1
        entries = (
            self.postings[np.searchsorted(self.postings, terms << entry_bits)]
            & entry_mask
        )
        while len(queries):
            # Sort each query's cursors by their current entry.
            cursors = np.sort((queries << entry_bits | entries) << term_bits | terms)
            terms = cursors & term_mask
            entries = cursors >> term_bits & entry_mask
            queries = cursors >> term_bits + entry_bits
            starts = find_run_starts(queries)
            sizes = np.diff(starts, append=len(queries))
            query_idx = np.repeat(np.arange(len(starts)), sizes)

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            cumulative_bounds = np.cumsum(self.term_max[terms])
            required_bounds = (
                cumulative_bounds[starts] - self.term_max[terms[starts]] + threshold
            )
            pivot_idx = np.searchsorted(cumulative_bounds, required_bounds)
            has_pivot = pivot_idx < starts + sizes
            pivot = np.where(has_pivot, entries.take(pivot_idx, mode="clip"), -1)

            # The block maxima at the pivot give a tighter upper bound.
            lagging = np.flatnonzero(entries <= pivot[query_idx])
            lagging_query_idx = query_idx[lagging]
            term_prefixes = terms[lagging] << entry_bits
            pivot_keys = term_prefixes | pivot[lagging_query_idx]
            blocks = np.searchsorted(self.block_ends, pivot_keys)
            is_candidate = (
                np.bincount(lagging_query_idx, self.block_max[blocks], len(starts))
                >= threshold
            )

            # Read postings and score the pivot only where that bound also reaches the threshold.
            should_score = is_candidate[lagging_query_idx]
            posting_idx = np.searchsorted(self.postings, pivot_keys[should_score])
            term_scores = self.weights[posting_idx] * (
                self.postings[posting_idx] == pivot_keys[should_score]
            )
            scores = np.bincount(
                lagging_query_idx[should_score], term_scores, len(starts)
            )
            hits = np.flatnonzero(scores >= min_scores.take(pivot, mode="clip"))
            yield from zip(
                queries[starts[hits]].tolist(),
                pivot[hits].tolist(),
                scores[hits].tolist(),
            )

            # Otherwise skip ahead: the bound holds until a block ends or the next cursor is reached.
            skip_limits = entries.copy()
            skip_limits[lagging] = np.minimum(
                (self.block_ends[blocks] & entry_mask) + 1, self.n_entries
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(skip_limits, starts)
            )
            next_idx = np.searchsorted(
                self.postings, term_prefixes | target[lagging_query_idx]
            )
            entries[lagging] = self.postings[next_idx] & entry_mask
            active = np.flatnonzero(has_pivot[query_idx] & (entries < self.n_entries))
            queries = queries[active]
            entries = entries[active]
            terms = terms[active]
