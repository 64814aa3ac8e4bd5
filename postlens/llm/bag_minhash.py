"""BagMinHash signatures over the multiset of each text's word shingles (Ertl, KDD 2018).

A shingle's weight is its occurrence count, so the weight levels are 1, 2, 3, and so on. Each
(shingle, level) pair has a rate-1 Poisson process, seeded by the shingle, whose points are assigned
to random signature components. Each component keeps the earliest point among the levels within the
shingle's weight. Two texts match on a component with probability equal to their weighted Jaccard
similarity.

Levels are not processed individually. The ranges 1, 2, 3-4, 5-8, ... are each merged into a single
process with the sum of their rates, and a point's level is chosen by random bisection. A process
stops once its time exceeds every component's minimum, so a text needs about one point per distinct
shingle plus m log m points for m components, regardless of its weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from postlens.llm.arrays import (
    GOLDEN_RATIO_64,
    WordSpans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    hash_with_parent,
)

POINTS_PER_STEP = 2**16
_LABEL_MASK = np.uint64(0xFF)


@dataclass(frozen=True)
class Multisets:
    """Non-empty multisets (bags). Bag `n` starts at `offsets[n]` in `elements` and `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(
        cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int
    ) -> Multisets:
        shingles, counts = WordSpans.of(texts).shingles(shingle_size)
        keys = hash_with_parent(shingles, parent_indices(counts))
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        weights = np.zeros(len(keys), np.int64)
        weights[order[starts]] = np.diff(starts, append=len(keys))
        distinct_idx = np.flatnonzero(weights)
        offsets = np.searchsorted(distinct_idx, lengths_to_offsets(counts))
        return cls(shingles[distinct_idx], weights[distinct_idx], offsets)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        terms = mix64(self.elements ^ np.uint64(seed)) * self.weights.view(np.uint64)
        return np.add.reduceat(terms, self.offsets[:-1]).view(np.int64)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of each bag pair `left[n]`, `right[n]`."""
        pair_idx, left_keys, left_weights = self._contents(left)
        _, right_keys, right_weights = self._contents(right)
        keys = np.concatenate((left_keys, right_keys))
        order = np.argsort(keys)
        matches = np.flatnonzero(np.diff(keys[order]) == 0)
        left_idx, right_idx = np.sort([order[matches], order[matches + 1]], axis=0)
        min_weights = np.minimum(
            left_weights[left_idx], right_weights[right_idx - len(left_keys)]
        )
        intersection = np.bincount(pair_idx[left_idx], min_weights, len(left))
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)

    def signatures(self, n_components: int) -> np.ndarray:
        """Return one row of bytes per bag: the random label of each component's earliest point.

        Labels of different points collide with probability 1/256.
        """
        processes = _PoissonProcesses.of(self)
        minima = np.full((len(self.sizes), n_components), np.inf)
        while len(processes.owners):
            n_points = min(
                max(1, POINTS_PER_STEP // len(processes.owners)), n_components
            )
            components, points = processes.advance(n_points, n_components)
            flat_idx = processes.owners[:, None] * n_components + components
            np.minimum.at(minima.ravel(), flat_idx.ravel(), points.ravel())
            processes = processes.before(minima.max(axis=1))
        return (minima.view(np.uint64) & _LABEL_MASK).astype(np.uint8)

    def _contents(
        self, bag_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = self.offsets[bag_idx + 1] - self.offsets[bag_idx]
        parents = parent_indices(lengths)
        element_idx = concat_ranges(self.offsets[bag_idx], lengths)
        return (
            parents,
            hash_with_parent(self.elements[element_idx], parents),
            self.weights[element_idx],
        )


@dataclass
class _PoissonProcesses:
    """Poisson processes that each span `rates` weight levels, the lowest `reached` being active."""

    owners: np.ndarray
    states: np.ndarray
    times: np.ndarray
    rates: np.ndarray
    reached: np.ndarray

    @classmethod
    def of(cls, bags: Multisets) -> _PoissonProcesses:
        n_processes = np.frexp(bags.weights - 1)[1] + 1
        element_idx = parent_indices(n_processes)
        depth = concat_ranges(np.zeros_like(n_processes), n_processes)
        levels_below = (1 << depth) >> 1
        return cls(
            owners=parent_indices(np.diff(bags.offsets))[element_idx],
            states=mix64(hash_with_parent(bags.elements[element_idx], depth)),
            times=np.zeros(len(element_idx)),
            rates=np.maximum(levels_below, 1),
            reached=bags.weights[element_idx] - levels_below,
        )

    def advance(
        self, n_points: int, n_components: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate the next `n_points` points of each process and return their components and times.

        The lowest byte of each time holds the point's label. Points on a level above the element's
        weight get an infinite time.
        """
        increments = GOLDEN_RATIO_64 * np.arange(1, n_points + 1, dtype=np.uint64)
        bits = mix64(self.states[:, None] + increments)
        gaps = (
            -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / self.rates[:, None]
        )
        gaps[:, 0] += self.times
        times = np.cumsum(gaps, axis=1) if n_points > 1 else gaps
        self.states, self.times = self.states + increments[-1], times[:, -1]

        points = ((times.view(np.uint64) & ~_LABEL_MASK) | (bits & _LABEL_MASK)).view(
            np.float64
        )
        partial_idx = np.flatnonzero(self.reached < self.rates)
        levels = mix64(bits[partial_idx]).view(np.int64) & (
            self.rates[partial_idx, None] - 1
        )
        points[partial_idx] = np.where(
            levels < self.reached[partial_idx, None], points[partial_idx], np.inf
        )
        return (bits.view(np.int64) >> 8 & 0xFFFFFF) * n_components >> 24, points

    def before(self, stop_times: np.ndarray) -> _PoissonProcesses:
        """Return the processes that have not yet reached their bag's stop time."""
        running = np.flatnonzero(self.times < stop_times[self.owners])
        return _PoissonProcesses(*(values[running] for values in vars(self).values()))


def signature_array(signatures: np.ndarray) -> pa.Array:
    """Convert a signature matrix to an Arrow binary array."""
    n_bags, n_components = signatures.shape
    buffers = [None, pa.py_buffer(signatures)]
    return pa.Array.from_buffers(pa.binary(n_components), n_bags, buffers).cast(
        pa.binary()
    )


def lsh_band_buckets(signature: Column, n_bands: int, band_size: int) -> Column:
    """Return one LSH bucket per band. Signatures that match on a whole band share its bucket."""
    bands = (
        substring(signature, band * band_size + 1, band_size) for band in range(n_bands)
    )
    return array(
        *(xxhash64(lit(band_idx), band) for band_idx, band in enumerate(bands))
    )
