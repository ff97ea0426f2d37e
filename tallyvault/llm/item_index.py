"""BM25 inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

Each query keeps one cursor per term in that term's posting list. With the cursors sorted by current item, the *pivot*
is the first item at which the cumulative sum of the lists' maximum weights reaches the threshold; no earlier item can
reach it. If the sum of the block maxima at the pivot also reaches the threshold, the pivot is scored; otherwise the
cursors skip past those blocks. The search is vectorized across queries, with one array row per query.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pandas import Index

from tallyvault.llm.words import sizes_to_offsets

# Standard BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75

POSTINGS_PER_BLOCK = 16

# Weights are normalized by their item's threshold, so all items share this one. It is just below 1 to allow for
# rounding error.
_THRESHOLD_FACTOR = 1 - 1e-9

# Weights are quantized to multiples of this, so sums are exact regardless of how other items affect cursor order.
_WEIGHT_UNIT = 2.0**-40


@dataclass(frozen=True)
class BenchmarkStatistics:
    """Benchmark-wide BM25 statistics: item count, mean item length, and document frequencies of the sorted `terms`."""

    items: int
    mean_length: float
    terms: np.ndarray
    frequencies: np.ndarray

    def weights(self, term_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids of the distinct terms in an item's `term_hashes` and their BM25 weights."""
        term_ids, tf = np.unique(
            np.searchsorted(self.terms, term_hashes), return_counts=True
        )
        idf = np.log1p(
            (self.items - self.frequencies[term_ids] + 0.5)
            / (self.frequencies[term_ids] + 0.5)
        )
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * len(term_hashes) / self.mean_length
        )
        return term_ids, idf * tf * (BM25_K1 + 1) / (tf + length_norm)


class ItemIndex:
    """Inverted index over `items`, each a non-empty sequence of term hashes in text order.

    `threshold_fn` computes an item's score threshold from its index and the scores of its sliding windows of `run`
    terms. The default is the minimum window score.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        statistics: BenchmarkStatistics,
        run: int,
        threshold_fn: Callable[
            [int, np.ndarray], float
        ] = lambda _, scores: scores.min(),
    ):
        self._terms = statistics.terms
        self._end = len(items)
        self.thresholds = np.empty(len(items))
        # Every posting list ends with a zero-weight sentinel. An extra sentinel-only list handles unknown terms.
        n_lists = len(self._terms) + 1
        keys = [self._key(np.arange(n_lists), self._end)]
        weights = [np.zeros(n_lists)]
        for item, term_hashes in enumerate(items):
            term_ids, term_weights = statistics.weights(term_hashes)
            term_indices = np.searchsorted(self._terms[term_ids], term_hashes)
            scores = _sliding_window_scores(term_indices, term_weights, run)
            self.thresholds[item] = threshold_fn(item, scores)
            keys.append(self._key(term_ids, item))
            weights.append(
                np.round(term_weights / self.thresholds[item] / _WEIGHT_UNIT)
                * _WEIGHT_UNIT
            )
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._weights = np.concatenate(weights)[order]

        self._lists, self._items = np.divmod(self._keys, self._end + 1)
        self._firsts = sizes_to_offsets(np.bincount(self._lists))[:-1]
        self._list_maxima = np.maximum.reduceat(self._weights, self._firsts)[
            self._lists
        ] * (self._items < self._end)
        block_starts = np.flatnonzero(
            (np.arange(len(order)) - self._firsts[self._lists]) % POSTINGS_PER_BLOCK
            == 0
        )
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_keys = self._keys[np.append(block_starts[1:], len(order)) - 1]
        self._block_ends = self._block_keys % (self._end + 1) + 1
        # Pack the item into the high 32 bits and the posting index into the low 32 bits, so cursors sort by item.
        self._cursors = self._items << 32 | np.arange(len(order))

    @cached_property
    def _term_index(self) -> Index:
        return Index(self._terms)

    def term_numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Map each term hash to its term id (the index of its posting list), or -1 if it is unknown."""
        return self._term_index.get_indexer(term_hashes)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, item index and BM25 score of every match that reaches its item's threshold.

        Each query is a row of term ids.
        """
        term_ids = np.sort(queries, axis=1)
        term_ids[:, 1:][term_ids[:, 1:] == term_ids[:, :-1]] = -1
        cursors = self._cursors[self._firsts][term_ids]
        active = np.arange(len(term_ids))
        results = [(active[:0], active[:0], np.empty(0))]
        while len(active):
            cursors.sort(axis=1)
            cursors = cursors[
                :, : max(np.searchsorted(cursors.min(axis=0), self._end << 32), 1)
            ]
            meets_threshold = (
                np.cumsum(self._list_maxima[cursors & 0xFFFFFFFF], axis=1)
                >= _THRESHOLD_FACTOR
            )
            rows_with_pivot = np.flatnonzero(meets_threshold[:, -1])
            pivots = (
                cursors[
                    rows_with_pivot, meets_threshold[rows_with_pivot].argmax(axis=1)
                ]
                >> 32
            )
            cursors = cursors[rows_with_pivot]
            active = active[rows_with_pivot]
            scores = self._advance(cursors, pivots)
            hits = np.flatnonzero(scores >= _THRESHOLD_FACTOR)
            results.append(
                (
                    active[hits],
                    pivots[hits],
                    scores[hits] * self.thresholds[pivots[hits]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _advance(self, cursors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Advance each row's sorted cursors past its pivot. Return the pivot's score, or 0 if block maxima prune it."""
        should_advance = cursors < (pivots[:, None] + 1) << 32
        n_advancing = np.count_nonzero(should_advance, axis=1)
        rows = np.repeat(np.arange(len(pivots)), n_advancing)
        row_offsets = sizes_to_offsets(n_advancing)[:-1]
        term_ids = self._lists[cursors[should_advance] & 0xFFFFFFFF]
        blocks = np.searchsorted(self._block_keys, self._key(term_ids, pivots[rows]))
        is_candidate = (
            np.add.reduceat(self._block_maxima[blocks], row_offsets)
            >= _THRESHOLD_FACTOR
        )

        next_items = (
            np.where(should_advance, self._end << 32, cursors).min(
                axis=1, initial=self._end << 32
            )
            >> 32
        )
        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_ends[blocks], row_offsets), next_items
        )
        postings = np.searchsorted(
            self._keys,
            self._key(term_ids, np.where(is_candidate, pivots, skip_targets)[rows]),
        )
        is_on_pivot = self._items[postings] == pivots[rows]
        cursors[should_advance] = self._cursors[postings + is_on_pivot]
        return np.add.reduceat(self._weights[postings] * is_on_pivot, row_offsets)

    def _key(self, term_ids: np.ndarray, items) -> np.ndarray:
        return term_ids * (self._end + 1) + items


def _sliding_window_scores(
    term_indices: np.ndarray, weights: np.ndarray, run: int
) -> np.ndarray:
    """Sum the `weights` of the distinct terms in each sliding window of size `run`. Shorter inputs form one window."""
    windows = np.sort(
        sliding_window_view(term_indices, min(run, len(term_indices))), axis=1
    )
    return (weights[windows] * (np.diff(windows, prepend=-1) != 0)).sum(axis=1)
