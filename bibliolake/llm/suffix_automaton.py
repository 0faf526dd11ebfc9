"""A generalised suffix automaton that recognises every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built online in linear time (Blumer et al., 1985).

    State 0 represents the empty string. Each state represents the substrings that share the same
    end positions: the suffixes of its longest substring that are longer than the longest substring
    of its suffix link's target.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self.prefix_states: list[list[int]] = []
        for sequence in sequences:
            states = [0]
            for symbol in sequence:
                states.append(self._extend(states[-1], symbol))
            self.prefix_states.append(states)

    def __len__(self) -> int:
        return len(self._link)

    def suffixes(self, state: int) -> Iterator[tuple[int, int]]:
        """Follow suffix links from ``state``, yielding each non-root state and its max length."""
        while state > 0:
            yield state, self._longest[state]
            state = self._link[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._solid_move(last, symbol)
        new_state = self._new_state({}, 0, self._longest[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_move(last, symbol)
        return new_state

    def _solid_move(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``symbol``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        self._link[target] = clone = self._new_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self) - 1
