"""Divide-and-conquer byte-level BPE: encode each half of a piece, then join the tokens.

A token sequence is a valid encoding if and only if every adjacent pair is a valid encoding
(Berglund and van der Merwe, 2023). Joining two encodings therefore only requires re-encoding a
window around the boundary. The window doubles until its outermost tokens are unchanged, at which
point every adjacent pair comes from a valid encoding and no token outside it can change. Encodings
form a monoid under this join: the empty sequence is the identity, and decoding maps a join to
plain concatenation.

Tokens never span two matches of the split pattern, so matches are simply concatenated. Halves and
windows repeat far more often than whole words, so they are cached. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from bibliolake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from bibliolake.llm.columns import column, clean_text_col, with_struct_fields
from bibliolake.llm.words import WordwiseEncoder
from bibliolake.llm.workers import make_arrow_udf

# Pre-tokenization pattern. Must match the one the rank files were trained with.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 8
_REMEMBERED_WINDOWS = 1 << 17
_LONGEST_REMEMBERED = 32

Tokens = tuple[int, ...]


class BytePairCodec:
    """BPE codec defined by ``ranks``: a token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        self._ranks = dict(ranks)
        self._spellings: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token_bytes, rank in ranks.items():
            self._spellings[rank] = token_bytes

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a codec from a file with one Base64-encoded token and its rank per line."""
        pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode an array of non-null texts as lists of token ids."""
        return self._wordwise(texts)

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list to bytes, or to null if it is null or contains a null or unknown id.

        The bytes of all tokens are gathered into one contiguous buffer, so keeping only the offsets
        at list boundaries concatenates every list in a single step.
        """
        offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        token_bytes = self._spelling_array.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        data, token_offsets = flatten_bytes(token_bytes)
        unknown_positions = np.flatnonzero(np.asarray(token_bytes.is_null()))
        is_decodable = (
            np.diff(np.searchsorted(unknown_positions, offsets)) == 0
        ) & np.asarray(id_lists.is_valid())
        return pc.if_else(
            is_decodable,
            to_binary_array(data, token_offsets[offsets]).cast(pa.binary()),
            None,
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` recursively. Splitting at a power of two keeps repeated bytes aligned."""
        if len(data) <= _LEAF_BYTES:
            return self._merge_remembered(data)
        split_index = 1 << (len(data) - 1).bit_length() - 1
        return self.join(
            self.reduce(data[:split_index]), self.reduce(data[split_index:])
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Return the encoding of the concatenated bytes of ``left`` and ``right``."""
        n_left = n_right = 1
        while True:
            data = b"".join(
                [self._spellings[token] for token in left[-n_left:] + right[:n_right]]
            )
            is_cacheable = len(data) <= _LONGEST_REMEMBERED
            window = self._merge_remembered(data) if is_cacheable else self._merge(data)
            if n_left < len(left) and window[0] != left[-n_left]:
                n_left *= 2
            elif n_right < len(right) and window[-1] != right[n_right - 1]:
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, mid, end = heapq.heappop(merge_heap)
            if token_ends[start] != mid or token_ends[mid] != end:
                continue
            token_ends[start], token_ends[mid], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            next_end = token_ends[end]
            if prev_start >= 0 and (rank := get_rank(data[prev_start:end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_start, start, end))
            if (
                next_end <= size
                and (rank := get_rank(data[start:next_end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, end, next_end))
        return tuple(
            [
                get_rank(data[start:end])
                for start, end in enumerate(token_ends[:size])
                if end
            ]
        )

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Pieces in the vocabulary are used as is, even if no merge yields them."""
        ids: list[int] = []
        for piece in map(str.encode, SPLIT_PATTERN.findall(word)):
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return ids

    @cached_property
    def _merge_remembered(self) -> Callable[[bytes], Tokens]:
        return lru_cache(_REMEMBERED_WINDOWS)(self._merge)

    @cached_property
    def _wordwise(self) -> WordwiseEncoder:
        return WordwiseEncoder(lambda words: map(self._encode_word, words))

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self._spellings, pa.large_binary())

    def __reduce__(self) -> tuple:
        """Pickle only the ranks; each executor builds its own caches."""
        return type(self), (self._ranks,)


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each text, without special tokens.

    Null or empty text gives an empty array, and long texts are never truncated. Rank ties merge
    leftmost first. All rows, including duplicates, and all other columns are preserved; an existing
    ``token_ids`` column is replaced. Empty input gives an empty result.
    """
    encode_udf = make_arrow_udf(docs.sparkSession, codec.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(clean_text_col(text_col)))


def decode_ids(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the decoded bytes, which may not be valid UTF-8.

    An empty array gives empty bytes. A null array, or one with a null or unknown id, gives null.
    """
    decode_udf = make_arrow_udf(df.sparkSession, codec.decode, "binary")
    return df.withColumn("decoded", decode_udf(column(ids_col)))


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Apply the equivalent of `encode_texts` and `decode_ids` in one UDF, to verify an encoding."""
    return_type = "struct<token_ids: array<int>, decoded: binary>"
    round_trip_udf = make_arrow_udf(docs.sparkSession, codec.round_trip, return_type)
    return with_struct_fields(docs, round_trip_udf(clean_text_col(text_col)))
