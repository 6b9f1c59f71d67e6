"""Shingle sets and their fast similarity sketches, computed within a task.

The sketch follows Dahlgaard, Knudsen and Thorup (2017). Each round hashes every shingle to a bin
and a value, and a bin keeps the minimum value from the earliest round that hit it. After as many
rounds as there are bins, each further round targets one bin, which guarantees that all are filled.
Two sketches match in a bin with probability equal to the sets' Jaccard similarity, with
concentration like that of independent hashes, but a long text is hashed only once or twice.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    is_run_start,
)
from tallyhouse.llm.words import split_words

MAX_BAND_ROWS = 16
# Maximum number of shingles per dense membership matrix when counting intersections.
MATRIX_COLUMNS = 2**13

_EMPTY_BIN = np.iinfo(np.uint64).max

Sets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` of ``rows`` bins each. Sets that match in a band are compared."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose enough bands to meet ``miss_rate``, each with about 1/3 recall at the threshold."""
        if similarity == 1:
            return cls(1, MAX_BAND_ROWS)
        rows = min(max(round(math.log(1 / 3, similarity)), 1), MAX_BAND_ROWS)
        return cls(math.ceil(math.log(miss_rate, 1 - similarity**rows)), rows)

    def buckets(self, sets: Sets) -> np.ndarray:
        """Return one 64-bit bucket key per band for each set."""
        banded = sketch(sets, self.bands * self.rows).reshape(-1, self.bands, self.rows)
        keys = mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = mix64(keys ^ banded[:, :, row])
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Sets:
    """Return each text's distinct word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    sizes = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    starts = concat_ranges(words.bounds[:-1], sizes)
    ends = np.repeat(words.bounds[1:], sizes)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        word_hashes = hashes.take(starts + i, mode="clip") * (starts + i < ends)
        shingles = mix64(shingles ^ word_hashes)

    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def sketch(sets: Sets, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` bins per set. Every bin is filled unless the set is empty."""
    shingles, offsets = sets
    set_sizes = np.diff(offsets)
    sketches = np.full((len(set_sizes), size), _EMPTY_BIN)
    unfilled = np.flatnonzero(set_sizes)
    rounds_done = 0
    # Later rounds never overwrite a value, so rounds can run in batches that double in size.
    while len(unfilled):
        rounds = np.arange(
            rounds_done, min(2 * rounds_done + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(
            shingles[concat_ranges(offsets[unfilled], set_sizes[unfilled])]
            ^ mix64(rounds)
        )
        bins = np.where(rounds < size, (hashes >> 32) * size >> 32, rounds % size).view(
            np.int64
        )
        bins += np.repeat(unfilled * size, set_sizes[unfilled])
        np.minimum.at(
            sketches.ravel(), bins.ravel(), (rounds << 32 | hashes & 0xFFFFFFFF).ravel()
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
        rounds_done += len(rounds)
    return sketches


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets, using matrix products."""
    shared_shingles = np.intersect1d(left[0], right[0])
    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    for start in range(0, len(shared_shingles), MATRIX_COLUMNS):
        columns = shared_shingles[start : start + MATRIX_COLUMNS]
        sizes += (
            _build_membership_matrix(left, columns)
            @ _build_membership_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _build_membership_matrix(sets: Sets, columns: np.ndarray) -> np.ndarray:
    shingles, offsets = sets
    in_range = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
    column_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[column_indices] == shingles[in_range]
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[
        offsets_to_parent_indices(offsets)[in_range[is_match]], column_indices[is_match]
    ] = 1
    return matrix
