"""Shingle sets, bottom-k sketches and document similarity comparison within a single task."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tallyvault.llm.words import TokenizedTexts, ngram_hashes, sizes_to_offsets


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their word shingle sets is at least `percent` / 100.

    A sketch holds the `sketch_size` smallest hashes of a set. The sketch filter's false negative rate is at most
    `miss_chance` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.least_agreement < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the sketch long enough for it"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of union sketch values that matching documents share, with probability >= 1 - `miss_chance`."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, count)
            * threshold**count
            * (1 - threshold) ** (size - count)
            for count in range(size)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order, so its sketch is a prefix of the array."""
        words = TokenizedTexts(texts)
        shingles = ngram_hashes(words.hashes, self.shingle_words).view(np.int64)
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start < self.shingle_words:
                yield ngram_hashes(words.hashes[start:end], end - start).view(np.int64)
            else:
                sorted_hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]


class ComparisonCell:
    """A bounded in-memory index of documents, grouped into known connected components.

    Indexed documents ("residents") are the build side, and streamed documents ("visitors") are the probe side. Once a
    document matches one member of a component, the rest of that component is skipped.
    """

    def __init__(
        self,
        nodes: list[int],
        shingle_sets: list[np.ndarray],
        similarity: SimilarityConfig,
        connected: bool,
    ):
        self._similarity = similarity
        self._nodes = np.array(nodes)
        self._groups = (
            np.full(len(nodes), min(nodes)) if connected else self._nodes.copy()
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._values, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._codes = np.split(codes, sizes_to_offsets(self._sizes)[1:-1])
        # Position of each value in the probe set, or -1 if absent. The last entry is a sentinel that pads short sketches.
        self._places = np.full(len(self._values) + 1, -1, np.int32)
        self._sketches = np.full(
            (len(nodes), similarity.sketch_size), len(self._values)
        )
        for sketch, doc_codes in zip(self._sketches, self._codes):
            sketch[: len(doc_codes)] = doc_codes[: len(sketch)]
        if not connected:
            for index in range(1, len(nodes)):
                self._unite([index, *self._links(shingle_sets[index], index)])

    def resident_links(self) -> list[tuple[int, int]]:
        """Return an edge from each indexed document to the smallest node in its component, excluding singletons."""
        is_linked = np.isin(self._groups, self._groups[self._groups != self._nodes])
        return list(
            zip(self._nodes[is_linked].tolist(), self._groups[is_linked].tolist())
        )

    def visitor_links(
        self, probes: Iterable[tuple[int, np.ndarray]]
    ) -> list[tuple[int, int]]:
        """Merge the components each probe matches, and return an edge from each matched probe to their smallest node."""
        matched_probes = []
        for node, shingles in probes:
            if matches := self._links(shingles, len(self._nodes)):
                self._unite(matches)
                matched_probes.append((node, matches[0]))
        return [(node, int(self._groups[index])) for node, index in matched_probes]

    def _unite(self, indices: list[int]) -> None:
        if len(indices) > 1:
            components = self._groups[indices]
            self._groups[(self._groups[:, None] == components).any(axis=1)] = (
                components.min()
            )

    def _links(self, shingles: np.ndarray, count: int) -> list[int]:
        """Return one match for `shingles` per component, searching the first `count` indexed documents."""
        percent = self._similarity.percent
        size = len(shingles)
        sizes = self._sizes[:count]
        codes = np.minimum(
            np.searchsorted(self._values, shingles), len(self._values) - 1
        )
        present = np.flatnonzero(self._values[codes] == shingles)
        self._places[codes[present]] = present
        size_candidates = np.flatnonzero(
            100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
        )
        candidates = self._by_estimate(size_candidates, size)
        matches, batch_size = {}, 4
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                batch_size * 8,
            )
            is_shared = (
                self._places[
                    np.concatenate([self._codes[index] for index in batch.tolist()])
                ]
                >= 0
            )
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            for index in batch[
                100 * overlap >= percent * (sizes[batch] + size - overlap)
            ].tolist():
                matches[self._groups[index]] = index
                candidates = candidates[self._groups[candidates] != self._groups[index]]
        self._places[codes[present]] = -1
        return list(matches.values())

    def _by_estimate(self, candidates: np.ndarray, probe_size: int) -> np.ndarray:
        """Return the candidates that share enough of the union sketch with the probe set, highest overlap first."""
        sketch_size = self._similarity.sketch_size
        positions = self._places[self._sketches[candidates]]
        in_both = (positions >= 0) & (positions < sketch_size)
        cumulative_overlap = np.cumsum(in_both, axis=1, dtype=np.int32)
        union_positions = (
            positions
            + np.arange(1, sketch_size + 1, dtype=np.int32)
            - cumulative_overlap
        )
        overlap = np.count_nonzero(in_both & (union_positions < sketch_size), axis=1)
        union_size = np.minimum(
            probe_size + self._sizes[candidates] - cumulative_overlap[:, -1],
            sketch_size,
        )
        passed = np.flatnonzero(
            overlap * sketch_size >= self._similarity.least_agreement * union_size
        )
        return candidates[passed[np.argsort(-overlap[passed])]]


def link_lanes(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Yield edges spanning the components in each `lane` of a cell. Rows must be sorted by lane, build side first."""
    rows = (
        (lane, is_probe, connected, node, np.frombuffer(shingles.as_py(), np.int64))
        for batch in batches
        for lane, is_probe, connected, node, shingles in zip(
            *[
                batch[name].to_pylist()
                for name in ("lane", "is_visitor", "connected", "node")
            ],
            batch["shingles"],
        )
    )
    edges = (
        edge
        for _, lane_rows in groupby(rows, itemgetter(0))
        for edge in _find_cell_links(lane_rows, similarity)
    )
    while edge_batch := list(islice(edges, 1 << 16)):
        yield dict(zip(("node", "other"), zip(*edge_batch)))


def _find_cell_links(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges for one lane. Only build-side shingle sets are held in memory; the probe side is streamed."""
    cell = None
    for is_probe, group_rows in groupby(rows, itemgetter(1)):
        if not is_probe:
            _, _, connected, nodes, shingle_sets = zip(*group_rows)
            cell = ComparisonCell(nodes, shingle_sets, similarity, connected[0])
        elif cell is not None:
            yield from cell.visitor_links(row[3:] for row in group_rows)
    if cell is not None:
        yield from cell.resident_links()
