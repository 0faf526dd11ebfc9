"""Vectorised word splitting, hashing and encoding for batches of text."""

from __future__ import annotations

import gc
import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bibliolake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\xc2\x9a\x80\x81"

_CACHE_SLOTS, _CACHE_BYTES = 1 << 23, 64 << 20


def build_translation_table(separators: Iterable[int] = ()) -> bytes:
    """Build a byte table for `split_words` that lowercases A-Z and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = ord(" ")
    return bytes(table)


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Apply ``table``, split on ASCII whitespace, and return the words and each text's word offset."""
    data, offsets = flatten_bytes(texts)
    normalised = to_binary_array(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    )
    tokens = pc.ascii_split_whitespace(normalised.view(pa.large_string()))
    is_word = np.asarray(pc.binary_length(tokens.values)) > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[np.asarray(tokens.offsets)],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class WordwiseEncoder:
    """Encodes texts by tokenizing each distinct word once and caching its token ids.

    Texts are split where whitespace follows non-whitespace, and where an ASCII letter is followed by
    a character in ``punctuation``. The result is exact for tokenizers whose split pattern breaks at
    those positions and never looks behind across them. The cache is cleared once it exceeds 64 MB.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        punctuation: str = string.punctuation,
    ):
        # A reused worker may still hold a previous job's encoder in a reference cycle.
        gc.collect()
        self._encode_words = encode_words
        self._is_space = _build_byte_mask(string.whitespace.encode())
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._ends_wide_space = _build_byte_mask(_UNICODE_SPACE_BYTES)
        self._may_start_word = _build_byte_mask(
            (string.whitespace + punctuation).encode()
        ).tobytes()
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._may_start_word), bool)
        )
        prev_byte, second_prev_byte = (
            data.take(candidates - lag, mode="clip") for lag in (1, 2)
        )
        after_space = (prev_byte <= ord(" ")) | (
            prev_byte >= 0x80
        ) & self._ends_wide_space[second_prev_byte]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            self._is_space[data[candidates]], ~after_space, self._is_letter[prev_byte]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, using the cache. A hash collision counts as a cache miss."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        slots = hash_words(words) % _CACHE_SLOTS
        cache_rows = self._rows[slots]
        is_miss = np.asarray(pc.not_equal(self._words.take(cache_rows), words))
        new_words = words.filter(is_miss)
        word_strings = (
            new_words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = pa.array(self._encode_words(word_strings), self._ids.type)
        cache_rows[is_miss] = len(self._words) + np.arange(len(new_words))
        self._rows[slots] = cache_rows
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_rows)

    def _forget(self) -> None:
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
