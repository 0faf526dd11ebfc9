"""A compact, lossless encoding of lowercased words that reduces shuffle size.

Each code ends with a terminator byte that never occurs in a word, so codes can be concatenated
without a separator. A common word is encoded as its frequency rank in one to three bytes, the last
of which is a terminator. Any other word is stored as a literal, terminated by a space.
"""

from __future__ import annotations

import string
from itertools import count, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bibliolake.llm.arrays import to_binary_array, flatten_bytes

# Uppercase letters, word and phrase delimiters, and bytes that never occur in UTF-8.
_RANK_TERMINATORS = (string.ascii_uppercase + ".,;:!?\t\n\x0b\x0c\r").encode() + bytes(
    range(0xF5, 0x100)
)
_IS_TERMINATOR = np.isin(np.arange(256), list(_RANK_TERMINATORS + b" "))


class WordCodec:
    """A dictionary codec built from ``words``, most frequent first, and their ``hashes``."""

    def __init__(self, words: pa.Array, hashes: np.ndarray):
        non_terminators = np.flatnonzero(~_IS_TERMINATOR).tolist()
        rank_codes = (
            bytes(code)
            for n in count()
            for code in product(*[non_terminators] * n, _RANK_TERMINATORS)
        )
        # The trailing sentinel matches no word, and keeps the lookup tables non-empty.
        self._words = pa.array([*words.to_pylist(), ""]).cast(pa.large_binary())
        self._ranks = pa.array(islice(rank_codes, len(self._words)), pa.large_binary())
        self._by_hash = np.argsort(hashes := np.append(hashes, np.uint64(0)))
        self._hashes = hashes[self._by_hash]
        self._by_rank = np.argsort(code_keys := _codes_to_integers(self._ranks))
        self._numbers = code_keys[self._by_rank]

    def shortened(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Encode each word. Entries are looked up by hash, then verified by comparing the words."""
        entry_indices = self._by_hash.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        space, empty = (pa.scalar(text, words.type) for text in (b" ", b""))
        literals = pc.binary_join_element_wise(words, space, empty)
        is_common = pc.equal(self._words.take(entry_indices), words)
        return pc.if_else(is_common, self._ranks.take(entry_indices), literals)

    def spelt(self, codes: pa.Array) -> pa.Array:
        """Decode each code back to its word."""
        positions = np.searchsorted(self._numbers, _codes_to_integers(codes))
        common_words = self._words.take(self._by_rank.take(positions, mode="clip"))
        is_literal = pc.ends_with(codes, " ")
        return pc.if_else(is_literal, pc.binary_slice(codes, 0, -1), common_words)


def split_word_codes(sequences: pa.Array) -> pa.Array:
    """Split sequences of concatenated codes into one flat array of codes, preserving order."""
    data, _ = flatten_bytes(sequences)
    return to_binary_array(data, np.append(0, np.flatnonzero(_IS_TERMINATOR[data]) + 1))


def _codes_to_integers(codes: pa.Array) -> np.ndarray:
    """Convert each code to an integer key that is unique among rank codes."""
    return np.array(
        [int.from_bytes(code[:4], "little") for code in codes.to_pylist()], int
    )
