"""A minimal finite-state acceptor for finding word pairs at edit distance 1.

The acceptor is composed with a single-edit transducer and with itself. It has one initial state
per set of equal-length words, and equivalent states are shared across sets. Each arc stores the
number of words its state accepts through earlier arcs, so summing these offsets along a path gives
the word's index (Lucchesi and Kowaltowski, 1993).

The transducer copies a prefix, substitutes or deletes one symbol, then copies the suffix::

    unedited --x:x--> unedited      unedited --x:y, x < y--> edited
    edited   --x:x--> edited        unedited --x:epsilon---> edited, if no x follows

Insertions and substitutions by a smaller symbol yield the same pairs reversed, so they are omitted.
Only the last symbol in a run of equal symbols is deleted. Each matching pair therefore has exactly
one accepting path.

The composition is never materialised: paths are traversed in batches from the initial states.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bibliolake.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

FINAL_STATE = 0

_LABEL_BITS = 21

# Maximum number of arcs traversed per batch, unless a single state has more.
_STEP_ARCS = 1 << 18


class Acceptor:
    """Minimal acyclic automaton over several word sets, built level by level (Revuz, 1992).

    ``symbols`` holds the concatenated non-empty words, longest first. ``is_set_start`` flags the
    first word of each set. Words within a set must be distinct, equal in length and sorted in
    ascending order.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_set_start: np.ndarray
    ):
        ends = lengths_to_offsets(lengths)[1:]
        prefix_lengths = np.where(
            is_set_start, -1, _common_prefix_lengths(symbols, lengths)
        )
        states = np.full(len(lengths), FINAL_STATE)
        self.n_states, levels = 1, []
        for height in range(1, lengths[0] + 1):
            depths = lengths[lengths >= height] - height
            words = np.flatnonzero(prefix_lengths[: len(depths)] <= depths)
            bounds = np.append(
                np.flatnonzero(prefix_lengths[words] < depths[words]), len(words)
            )
            arcs = np.column_stack([symbols[ends[words] - height], states[words]])

            # Merge trie nodes with identical labels and targets into a single state.
            signatures = to_binary_array(
                arcs.ravel(), bounds * arcs[0].nbytes
            ).dictionary_encode()
            signature_ids = np.asarray(signatures.indices)
            _, unique_nodes = np.unique(signature_ids, return_index=True)
            first_words = words[bounds[:-1]]
            fan_outs = np.diff(bounds)[unique_nodes]
            arc_indices = concat_ranges(bounds[unique_nodes], fan_outs)
            word_offsets = words[arc_indices] - np.repeat(
                first_words[unique_nodes], fan_outs
            )
            levels.append((fan_outs, *arcs[arc_indices].T, word_offsets))
            states[first_words] = self.n_states + signature_ids
            self.n_states += len(unique_nodes)

        fan_outs, self.labels, self.targets, self.skipped = map(
            np.concatenate, zip(*levels)
        )
        self.fan_outs = np.append(0, fan_outs)
        self.first_arcs = lengths_to_offsets(self.fan_outs)
        self.first_words = np.flatnonzero(is_set_start)
        self.initial_states = states[self.first_words]
        self._keys = (
            np.repeat(np.arange(self.n_states), self.fan_outs) << _LABEL_BITS
            | self.labels
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as parallel arrays of (index into ``states``, arc index)."""
        fan_outs = self.fan_outs[states]
        return np.repeat(np.arange(len(states)), fan_outs), concat_ranges(
            self.first_arcs[states], fan_outs
        )

    def arcs_labelled(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, label) pair, or -1 if there is no such arc."""
        keys = states << _LABEL_BITS | labels
        arcs = np.searchsorted(self._keys, keys)
        return np.where(self._keys.take(arcs, mode="clip") == keys, arcs, -1)


def _common_prefix_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each word's common prefix length with its predecessor, assuming equal lengths."""
    starts = lengths_to_offsets(lengths)[:-1]
    word_lengths = np.repeat(lengths, lengths)
    positions = np.arange(len(symbols))
    is_mismatch = symbols != symbols[positions - word_lengths]
    depths = positions - np.repeat(starts, lengths)
    return np.minimum.reduceat(np.where(is_mismatch, depths, word_lengths), starts)


class _CompositionPaths(NamedTuple):
    """A batch of composition paths: the current state and accumulated word index on each side."""

    upper: np.ndarray
    upper_word: np.ndarray
    lower: np.ndarray
    lower_word: np.ndarray

    def take(self, indices: np.ndarray | slice) -> _CompositionPaths:
        return _CompositionPaths(*(field[indices] for field in self))


class OneEditComposition:
    """Enumerates index pairs of words at edit distance 1, in batches of bounded size."""

    def __init__(self, acceptor: Acceptor):
        self._acceptor = acceptor

    def replacements(self, sets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word pairs within each of ``sets`` that differ by one substitution."""
        for unedited in self._copying(self._initial(sets, sets)):
            path_indices, arcs = self._acceptor.arcs_from(unedited.upper)
            n_later_arcs = (
                self._acceptor.first_arcs[unedited.upper[path_indices] + 1] - arcs - 1
            )
            for batch in _batch_paths(n_later_arcs):
                paths = unedited.take(
                    np.repeat(path_indices[batch], n_later_arcs[batch])
                )
                later_arcs = concat_ranges(arcs[batch] + 1, n_later_arcs[batch])
                edited = self._moved(
                    paths, np.repeat(arcs[batch], n_later_arcs[batch]), later_arcs
                )
                yield from self._accepted(edited)

    def deletions(
        self,
        longer_sets: np.ndarray,
        shorter_sets: np.ndarray,
        allow_end_deletion: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs where one deletion maps a word in ``longer_sets[i]`` to ``shorter_sets[i]``.

        The last symbol is only deleted if ``allow_end_deletion`` is true for the resulting word.
        """
        for unedited in self._copying(self._initial(longer_sets, shorter_sets)):
            path_indices, arcs = self._acceptor.arcs_from(unedited.upper)
            edited = self._moved(unedited.take(path_indices), arcs)
            deleted_labels = self._acceptor.labels[arcs]
            end_deletions = edited.take(
                (edited.lower == FINAL_STATE) & allow_end_deletion[edited.lower_word]
            )
            yield end_deletions.upper_word, end_deletions.lower_word
            for batch in _batch_paths(self._acceptor.fan_outs[edited.upper]):
                yield from self._accepted(
                    self._copied(edited.take(batch), deleted_labels[batch])
                )

    def _initial(
        self, upper_sets: np.ndarray, lower_sets: np.ndarray
    ) -> _CompositionPaths:
        states = self._acceptor.initial_states
        words = self._acceptor.first_words
        return _CompositionPaths(
            states[upper_sets], words[upper_sets], states[lower_sets], words[lower_sets]
        )

    def _accepted(
        self, edited: _CompositionPaths
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for paths in self._copying(edited):
            is_final = paths.upper == FINAL_STATE
            yield paths.upper_word[is_final], paths.lower_word[is_final]

    def _copying(self, start: _CompositionPaths) -> Iterator[_CompositionPaths]:
        """Yield ``start`` and all paths reached by copying symbols, depth first to bound memory."""
        stack = [start]
        while stack:
            paths = stack.pop()
            batches = list(
                map(paths.take, _batch_paths(self._acceptor.fan_outs[paths.upper]))
            )
            if batches:
                yield batches[0]
                stack += [*batches[1:], self._copied(batches[0])]

    def _copied(
        self, paths: _CompositionPaths, excluded_labels: np.ndarray | None = None
    ) -> _CompositionPaths:
        """Extend each path by every symbol both sides can read, except its excluded label."""
        path_indices, arcs = self._acceptor.arcs_from(paths.upper)
        labels = self._acceptor.labels[arcs]
        matches = self._acceptor.arcs_labelled(paths.lower[path_indices], labels)
        is_valid = (
            matches >= 0
            if excluded_labels is None
            else (matches >= 0) & (labels != excluded_labels[path_indices])
        )
        return self._moved(
            paths.take(path_indices[is_valid]), arcs[is_valid], matches[is_valid]
        )

    def _moved(
        self,
        paths: _CompositionPaths,
        upper: np.ndarray,
        lower: np.ndarray | None = None,
    ) -> _CompositionPaths:
        """Advance each path along its ``upper`` arc and, if given, its ``lower`` arc."""
        targets = self._acceptor.targets
        word_offsets = self._acceptor.skipped
        paths = paths._replace(
            upper=targets[upper], upper_word=paths.upper_word + word_offsets[upper]
        )
        if lower is None:
            return paths
        return paths._replace(
            lower=targets[lower], lower_word=paths.lower_word + word_offsets[lower]
        )


def _batch_paths(n_arcs: np.ndarray) -> list[slice]:
    """Split paths into contiguous batches of bounded total arc count, given each path's count."""
    batch_ids = lengths_to_offsets(n_arcs)[:-1] // _STEP_ARCS
    bounds = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(n_arcs)]
    return list(map(slice, bounds, bounds[1:]))
