"""Word shingles (n-grams) as sorted integer sets, with a global ordering shared by all tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from bibliolake.llm.arrays import lengths_to_offsets
from bibliolake.llm.words import build_translation_table, hash_words, split_words

# Width of a shingle hash. The next four higher bits store the shingle's frequency tier.
HASH_BITS = 59
HASH_MASK = (1 << HASH_BITS) - 1

_LOWERCASE_TABLE = build_translation_table()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SortedSets:
    """Integer sets, each sorted in ascending order, stored as flat values plus offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> SortedSets:
        """Filter every set to the values selected by the boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return SortedSets(self.values[indices], np.searchsorted(indices, self.offsets))

    def prefixes(self, lengths: np.ndarray) -> SortedSets:
        run_lengths = np.column_stack([lengths, self.sizes - lengths]).ravel()
        mask = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        return SortedSets(self.values[mask], lengths_to_offsets(lengths))

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest of each set, for testing set equality."""
        return pa.array(
            [xxhash.xxh3_128_digest(values) for values in self.each()], pa.binary()
        )


def _sort_sets_in_place(values: np.ndarray, offsets: np.ndarray) -> SortedSets:
    sets = SortedSets(values, offsets)
    for members in sets.each():
        members.sort()
    return sets


def build_shingle_sets(texts: pa.Array, width: int) -> SortedSets:
    """Return the hashes of each text's distinct ``width``-word shingles, with A-Z lowercased.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields an empty set.
    """
    words, offsets = split_words(texts, _LOWERCASE_TABLE)
    encoded = words.dictionary_encode()
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    pad_positions = np.append(
        np.repeat(offsets[1:], padding), np.full(width - 1, offsets[-1])
    )
    word_hashes = np.insert(
        hash_words(encoded.dictionary)[np.asarray(encoded.indices)], pad_positions, 0
    )

    offsets = lengths_to_offsets(n_words + padding)
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        window_hashes ^= window_hashes >> 32
        window_hashes += word_hashes[i : i + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    windows = SortedSets((window_hashes >> 64 - HASH_BITS).view(np.int64), offsets)
    full_windows = windows.prefixes(np.maximum(windows.sizes - width + 1, 0))

    shingles = _sort_sets_in_place(full_windows.values, full_windows.offsets)
    is_first_occurrence = np.diff(shingles.values, prepend=-1) != 0
    is_first_occurrence[shingles.offsets[:-1][shingles.sizes > 0]] = True
    return shingles.where(is_first_occurrence)


class ShingleIndex:
    """A membership index over a sorted array of hashes, built for large batches of lookups."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._shift = HASH_BITS - (16 * len(hashes)).bit_length()
        self._is_occupied = np.zeros(1 << HASH_BITS - self._shift, bool)
        self._is_occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes``, and their positions in the index."""
        candidates = np.flatnonzero(self._is_occupied[hashes >> self._shift])
        index_positions = np.searchsorted(self._hashes, hashes[candidates], "right") - 1
        is_member = self._hashes[index_positions] == hashes[candidates]
        return candidates[is_member], index_positions[is_member]


@dataclass(frozen=True)
class ShingleOrder:
    """The global shingle ordering: by hash, with ``common`` shingles last, by ascending frequency.

    Any ordering yields the same matches. This one keeps boilerplate out of the prefixes used for
    candidate generation. ``leaders`` holds the smallest id seen with each common shingle.
    """

    width: int
    common: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray

    @cached_property
    def index(self) -> ShingleIndex:
        return ShingleIndex(self.common)

    def arrange(self, sets: SortedSets) -> SortedSets:
        """Convert sets of hashes to sets of *tokens*, whose numeric order is the global order."""
        positions, index_positions = self.index.find(sets.values)
        tokens = sets.values.copy()
        frequency_tier = np.minimum(
            1 + np.log2(self.counts[index_positions]).astype(np.int64) // 2, 15
        )
        tokens[positions] |= frequency_tier << HASH_BITS
        return _sort_sets_in_place(tokens, sets.offsets)
