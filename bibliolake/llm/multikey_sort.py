"""Count frequent prefixes of suffixes with multikey quicksort (Bentley and Sedgewick, 1997).

A partition holds pointers to suffixes that share their first ``depth`` symbols. It is split three
ways on the next symbol: less than, equal to and greater than a pivot. The equal partition holds all
occurrences of one prefix, so its total weight is that prefix's count, and it advances to the next
depth. Partitions too small to contain a frequent prefix are pruned without being sorted.

All partitions at the same depth are split together in vectorized passes over flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from bibliolake.llm.arrays import lengths_to_offsets

_LESS, _EQUAL, _GREATER = range(3)


def find_frequent_prefixes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    min_count: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, starts, counts)`` of the frequent prefixes of each length, starting at 1.

    Suffix i is ``symbols[starts[i] : starts[i] + lengths[i]]`` and represents ``weights[i]``
    occurrences. A prefix is frequent if its count is at least ``min_count``, which must be positive.
    """
    rng = np.random.default_rng(0)
    pointers = np.arange(len(starts))
    sizes = np.array([len(starts)])
    for depth in range(lengths.max(initial=0)):
        has_next = lengths[pointers] > depth
        pointers = pointers[has_next]
        sizes = _segment_sums(has_next, sizes)
        sizes = sizes[sizes > 0]
        keys = symbols[starts[pointers] + depth]
        if not len(sizes):
            return
        equal_partitions = []
        while len(sizes):
            pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
            less, equal, greater = _partition_by_pivots(
                keys, weights[pointers], sizes, pivots, min_count
            )
            equal_partitions.append((pointers[equal[0]], equal[1]))
            indices, sizes = map(np.concatenate, zip(less, greater))
            pointers, keys = pointers[indices], keys[indices]
        pointers, sizes = map(np.concatenate, zip(*equal_partitions))
        first_pointers = pointers[lengths_to_offsets(sizes)[:-1]]
        yield depth + 1, starts[first_pointers], _segment_sums(weights[pointers], sizes)


def _partition_by_pivots(
    keys: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    pivots: np.ndarray,
    min_count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(indices, sizes)`` for the less, equal and greater partitions, in that order.

    Partitions whose total weight is below ``min_count`` are dropped.
    """
    sides = (np.sign(keys - np.repeat(pivots, sizes)) + _EQUAL).astype(np.int8)
    offsets = lengths_to_offsets(sizes)
    for side in (_LESS, _EQUAL, _GREATER):
        indices = np.flatnonzero(sides == side)
        partition_sizes = np.diff(np.searchsorted(indices, offsets))
        meets_min_count = _segment_sums(weights[indices], partition_sizes) >= min_count
        yield indices[np.repeat(meets_min_count, partition_sizes)], partition_sizes[
            meets_min_count
        ]


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``sizes``. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(sizes)])
