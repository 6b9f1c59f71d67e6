"""Best-fit decreasing bin packing with variable bin sizes, computed from a length histogram.

Chunks of equal length are interchangeable, as are bins with equal remaining capacity, so runs of
chunks are assigned to groups of bins in bulk (as in Krell et al., 2021). Each length splits at most
two groups, so the plan's size depends on the maximum sequence length rather than the number of
chunks. The result is the same as placing the chunks one at a time.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _BinGroup(NamedTuple):
    """Identical bins with consecutive IDs. Groups sort by remaining capacity, then first ID."""

    room: int
    first: int
    count: int
    used: int


@dataclass(frozen=True)
class PackingPlan:
    """Bin assignments by chunk *rank*: a chunk's index when sorted by descending length.

    Each row of ``runs`` holds the first rank, first bin ID, chunks per bin, tokens already in each
    bin, and chunk length. Each row of ``bins`` describes a group of identical bins: the first bin
    ID, final bin size, and tokens per bin.
    """

    runs: np.ndarray
    bins: np.ndarray

    def place(self, ranks: np.ndarray) -> dict[str, np.ndarray]:
        first_rank, first_bin, per_bin, used, length = _floor_lookup(self.runs, ranks)
        bin_offset, chunk_index = np.divmod(ranks - first_rank, per_bin)
        _, size, num_tokens = _floor_lookup(self.bins, first_bin + bin_offset)
        return {
            "sequence_id": first_bin + bin_offset,
            "position": used + chunk_index * length,
            "sequence_length": size,
            "sequence_tokens": num_tokens,
        }


def plan_best_fit(
    histogram: Mapping[int, int], costs: Mapping[int, float]
) -> PackingPlan:
    """Build a packing plan from a histogram of chunk lengths and the cost of each allowed bin size.

    Chunks are assigned longest first to the tightest-fitting open bin of any size, breaking ties by
    lowest bin ID. If none fits, a new bin is opened with the size that minimizes cost per expected
    token. Finally, each bin is shrunk to the cheapest size that holds its contents.
    """
    groups: list[_BinGroup] = []
    runs, rank, next_bin_id = [], 0, 0
    # Number of unplaced tokens in excess of the open bins' remaining capacity.
    surplus = sum(length * count for length, count in histogram.items())
    min_length = min(histogram, default=0)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                bins = groups.pop(best_fit_index)
            else:
                size = _choose_bin_size(
                    costs, length, count, surplus - length * count, min_length
                )
                bins = _BinGroup(
                    size, next_bin_id, max(count // (size // length), 1), 0
                )
                next_bin_id = next_bin_id + bins.count
                surplus = surplus - size * bins.count
            per_bin = min(bins.room // length, count)
            num_bins = min(bins.count, count // per_bin)
            added_tokens = per_bin * length
            runs.append((rank, bins.first, per_bin, bins.used, length))
            insort(
                groups,
                _BinGroup(
                    bins.room - added_tokens,
                    bins.first,
                    num_bins,
                    bins.used + added_tokens,
                ),
            )
            if num_bins < bins.count:
                insort(
                    groups,
                    bins._replace(
                        first=bins.first + num_bins, count=bins.count - num_bins
                    ),
                )
            rank, count = rank + num_bins * per_bin, count - num_bins * per_bin

    def get_cheapest_size(used: int) -> int:
        return min((cost, size) for size, cost in costs.items() if size >= used)[1]

    final_bins = sorted(
        (bins.first, get_cheapest_size(bins.used), bins.used) for bins in groups
    )
    return PackingPlan(
        np.array(runs, np.int64).reshape(-1, 5),
        np.array(final_bins, np.int64).reshape(-1, 3),
    )


def _choose_bin_size(
    costs: Mapping[int, float],
    length: int,
    count: int,
    filler_tokens: int,
    min_length: int,
) -> int:
    """Choose a bin size for ``count`` chunks; ``filler_tokens`` of shorter chunks can fill gaps."""

    def cost_per_token(size: int) -> float:
        per_bin = min(size // length, count)
        gap = size - per_bin * length
        expected_fill = (
            min(gap, max(filler_tokens, 0) * per_bin / count)
            if gap >= min_length
            else 0
        )
        return costs[size] / (per_bin * length + expected_fill)

    return min((size for size in sorted(costs) if size >= length), key=cost_per_token)


def _floor_lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Find the last row whose first entry is <= each value, and return the rows transposed."""
    return table[np.searchsorted(table[:, 0], values, "right") - 1].T
