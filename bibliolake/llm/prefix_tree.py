"""Jaccard similarity join within one tile, using a trie of sorted sets probed in batches.

Sets with a common prefix share a path, so its overlap with a probe is computed once for all of them.
A probe is pruned from a subtree once its overlap upper bound cannot meet the threshold, even against
the subtree's smallest set. The bound is the current overlap plus the smaller of the probe's
remaining token count and the subtree's longest remaining path.

Tokens that occur in only one set of the tile cannot contribute to any overlap. They count toward
set sizes but are omitted from the paths, which lets near-duplicates share most of their path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from bibliolake.llm.arrays import find_run_starts, find_runs
from bibliolake.llm.shingles import SortedSets

# Approximate limit on the total size of the bitsets in one probe batch, in 64-bit words.
_BATCH_WORDS = 1 << 21


@dataclass
class _TrieNode:
    """A trie node whose incoming edge is a sparse bitset: ``masks`` at the indices ``words``."""

    words: np.ndarray
    masks: np.ndarray
    last_token: int
    ending: Sequence[int]
    last_member: int
    smallest_size: int
    longest_remainder: int
    children: list[_TrieNode] = field(default_factory=list)


def find_similar_sets(
    sets: SortedSets,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    owned_tokens: np.ndarray,
    skipped_tokens: SortedSets,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield sets from ``indexed_ids`` with the similar sets in ``probe_ids`` that have lower IDs.

    A set's ID is its position in ``sets``. To avoid duplicates across tiles, a pair is reported only
    if its first common token, ignoring both sides' ``skipped_tokens``, is in ``owned_tokens``.
    """
    sorted_tokens = np.sort(sets.values)
    starts, counts = find_runs(sorted_tokens)
    vocabulary = sorted_tokens[starts[counts > 1]]
    if not len(vocabulary):
        return
    codes = np.searchsorted(vocabulary, sets.values, "right") - 1
    paths = (
        SortedSets(codes, sets.offsets).where(vocabulary[codes] == sets.values).each()
    )
    n_words = len(vocabulary) // 64 + 1
    owned_bits = _build_bitsets(
        [np.flatnonzero(np.isin(vocabulary, owned_tokens))], n_words
    )[:, 0]
    eligible_paths = [
        path[~np.isin(vocabulary[path], tokens)] if len(tokens) else path
        for path, tokens in zip(paths, skipped_tokens.each())
    ]
    roots = _build_trie(paths, sets.sizes, indexed_ids)
    batch_size = _BATCH_WORDS // n_words + 1
    for start in range(0, len(probe_ids), batch_size):
        batch = probe_ids[start : start + batch_size]
        bits, eligible_bits = (
            _build_bitsets([token_lists[probe_id] for probe_id in batch], n_words)
            for token_lists in (paths, eligible_paths)
        )
        for set_id, matches in _traverse_trie(
            roots, batch, bits, sets.sizes, threshold
        ):
            is_owned = _owns_first_common_token(
                eligible_paths[set_id], eligible_bits[:, matches], owned_bits
            )
            if is_owned.any():
                yield set_id, batch[matches[is_owned]]


def _owns_first_common_token(
    path: np.ndarray, probe_bits: np.ndarray, owned_bits: np.ndarray
) -> np.ndarray:
    """Return whether the tile owns the first token that each probe shares with ``path``."""
    common = probe_bits & _build_bitsets([path], len(probe_bits))
    first_word = (common != 0).argmax(axis=0)
    word = common[first_word, np.arange(len(first_word))]
    return word & -word & owned_bits[first_word] != 0


def _to_sparse_bitset(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and masks of the nonzero bitset words for ascending ``tokens``."""
    word_indices = tokens >> 6
    starts = find_run_starts(word_indices)
    bits = np.uint64(1) << (tokens & 63).astype(np.uint64)
    return word_indices[starts], np.bitwise_or.reduceat(bits, starts)


def _build_bitsets(paths: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    bits = np.zeros((n_words, len(paths)), np.uint64)
    for i, path in enumerate(paths):
        word_indices, masks = _to_sparse_bitset(path)
        bits[word_indices, i] = masks
    return bits


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, indexed_ids: np.ndarray
) -> list[_TrieNode]:
    """Build a compressed trie and return the root's children.

    Paths are sorted lexicographically, so each subtree corresponds to a contiguous range.
    """
    set_ids = [set_id for set_id in indexed_ids.tolist() if len(paths[set_id])]
    set_ids.sort(key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    lengths = [len(paths[set_id]) for set_id in set_ids]
    set_sizes = sizes[set_ids].tolist()
    lcp_lengths = [
        _common_prefix_length(paths[left], paths[right])
        for left, right in pairwise(set_ids)
    ]

    roots: list[_TrieNode] = []
    stack = [(roots, 0, len(set_ids), 0)] if set_ids else []
    while stack:
        siblings, start, end, depth = stack.pop()
        split_points = (i for i in range(start + 1, end) if lcp_lengths[i - 1] == depth)
        for low, high in pairwise([start, *split_points, end]):
            node_depth = min(lcp_lengths[low : high - 1], default=lengths[low])
            edge = paths[set_ids[low]][depth:node_depth]
            children_start = low + lengths[low:high].count(node_depth)
            node = _TrieNode(
                *_to_sparse_bitset(edge),
                last_token=int(edge[-1]),
                ending=set_ids[low:children_start],
                last_member=max(set_ids[low:high]),
                smallest_size=min(set_sizes[low:high]),
                longest_remainder=max(lengths[low:high]) - node_depth,
            )
            siblings.append(node)
            if children_start < high:
                stack.append((node.children, children_start, high, node_depth))
    return roots


def _traverse_trie(
    roots: list[_TrieNode],
    probe_ids: np.ndarray,
    bits: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie depth-first, tracking the remaining candidate probes and their overlaps.

    Yields each matched set's ID with the positions in ``probe_ids`` of similar sets with lower IDs.
    """
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator
    probe_sizes = sizes[probe_ids]
    n_bits = np.bitwise_count(bits)
    bits_after_word = n_bits.sum(axis=0, dtype=np.int32) - n_bits.cumsum(
        axis=0, dtype=np.int32
    )

    all_probes = np.arange(len(probe_ids))
    zero_overlap = np.zeros(len(probe_ids), np.int64)
    stack = [(node, all_probes, zero_overlap) for node in roots]
    while stack:
        node, active, parent_overlap = stack.pop()
        common_bits = bits[node.words[:, None], active] & node.masks[:, None]
        overlap = parent_overlap + np.bitwise_count(common_bits).sum(
            axis=0, dtype=np.int64
        )

        word, bit = divmod(node.last_token, 64)
        n_remaining = bits_after_word[word, active] + np.bitwise_count(
            bits[word, active] >> bit >> 1
        )
        max_overlap = overlap + np.minimum(n_remaining, node.longest_remainder)
        is_candidate = max_overlap * overlap_factor >= size_factor * (
            probe_sizes[active] + node.smallest_size
        )
        is_candidate &= probe_ids[active] < node.last_member

        active, overlap = active[is_candidate], overlap[is_candidate]
        if not len(active):
            continue
        for set_id in node.ending:
            is_similar = overlap * overlap_factor >= size_factor * (
                probe_sizes[active] + sizes[set_id]
            )
            matches = active[is_similar & (probe_ids[active] < set_id)]
            if len(matches):
                yield set_id, matches
        stack.extend((child, active, overlap) for child in node.children)
