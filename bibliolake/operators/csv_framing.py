"""Compute the record boundary metadata needed before a CSV file can be split into records.

A newline ends a record if an even number of quotes precede it, so parsing a chunk of bytes depends
on all earlier chunks. Each chunk is therefore summarised for both quote parities. Summaries merge
associatively, and a prefix scan picks each chunk's case from the parity of the preceding chunks.
The result does not depend on the chunk boundaries, and no record is ever buffered.

This lets separate tasks summarise the sections of one file and, after the scan, split them too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from bibliolake.runtime.task_files import register_pickle_by_value


class FileFraming(NamedTuple):
    """Whether a file's first line has an unbalanced quote, and the length of its longest record.

    If that quote is never balanced, the header is the first line only and quote counting restarts
    after it. Record length is in bytes, excluding the trailing newline. An unterminated record
    extends to the end of the file.
    """

    header_is_open: bool
    longest_record: int


class SectionContext(NamedTuple):
    """Whether a section starts inside quotes, and the numbers of the records it starts and ends in.

    Records are numbered from 1. Each starts immediately after the newline that ends the previous one.
    """

    in_quotes: bool
    first_record: int
    last_record: int


class _NewlineStats(NamedTuple):
    """Newline count, first and last offsets, and the largest gap in bytes between consecutive newlines."""

    n: int
    first: int
    last: int
    longest: int


class ChunkSummary(NamedTuple):
    """A chunk's size, quote parity, and stats for newlines after an even and an odd number of quotes."""

    size: int = 0
    parity: int = 0
    ends: tuple[_NewlineStats | None, _NewlineStats | None] = (None, None)

    @classmethod
    def from_json(cls, values: Sequence) -> ChunkSummary:
        size, parity, ends = values
        return cls(
            size, parity, tuple(stats and _NewlineStats(*stats) for stats in ends)
        )


def summary_of(chunks: Iterable[bytes]) -> ChunkSummary:
    """Summarise ``chunks`` as one contiguous byte sequence."""
    return reduce(_merge_summaries, map(_summarise_chunk, chunks), ChunkSummary())


def compute_framing(sections: Iterable[ChunkSummary]) -> FileFraming:
    """Compute a file's framing from the summaries of its ``sections``."""
    file_summary = reduce(_merge_summaries, [*sections, _summarise_chunk(b"\n")])
    even, odd = file_summary.ends
    header_is_open = bool(file_summary.parity) and (
        even is None or odd.first < even.first
    )
    ends = odd if header_is_open else even
    return FileFraming(
        header_is_open, max(ends.first, ends.longest, file_summary.size - ends.last - 2)
    )


def compute_section_contexts(
    sections: Iterable[ChunkSummary], header_is_open: bool
) -> Iterator[SectionContext]:
    """Yield the context a task needs to split each of a file's ``sections`` independently."""

    def get_record_number(prefix: ChunkSummary) -> int:
        ends = prefix.ends[header_is_open]
        return ends.n + 1 if ends else 1

    for start_prefix, end_prefix in pairwise(
        accumulate(sections, _merge_summaries, initial=ChunkSummary())
    ):
        yield SectionContext(
            start_prefix.parity != header_is_open,
            get_record_number(start_prefix),
            get_record_number(end_prefix),
        )


def find_newlines_by_quote_parity(
    chunk: bytes,
) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Return newline offsets after an even and an odd number of quotes, and the chunk's quote parity."""
    data = np.frombuffer(chunk, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    newlines = np.flatnonzero(data == ord("\n"))
    is_odd = np.searchsorted(quotes, newlines) % 2 == 1
    return (newlines[~is_odd], newlines[is_odd]), len(quotes) % 2


def _summarise_chunk(chunk: bytes) -> ChunkSummary:
    def compute_stats(offsets: np.ndarray) -> _NewlineStats:
        return _NewlineStats(
            len(offsets),
            int(offsets[0]),
            int(offsets[-1]),
            int(np.diff(offsets).max(initial=1)) - 1,
        )

    newlines, parity = find_newlines_by_quote_parity(chunk)
    return ChunkSummary(
        len(chunk),
        parity,
        tuple(compute_stats(offsets) if len(offsets) else None for offsets in newlines),
    )


def _merge_summaries(before: ChunkSummary, after: ChunkSummary) -> ChunkSummary:
    def merge_stats(
        left: _NewlineStats | None, right: _NewlineStats | None
    ) -> _NewlineStats | None:
        if right is None:
            return left
        first = before.size + right.first
        last = before.size + right.last
        if left is None:
            return _NewlineStats(right.n, first, last, right.longest)
        longest = max(left.longest, first - left.last - 1, right.longest)
        return _NewlineStats(left.n + right.n, left.first, last, longest)

    aligned_ends = after.ends[::-1] if before.parity else after.ends
    ends = tuple(map(merge_stats, before.ends, aligned_ends))
    return ChunkSummary(before.size + after.size, before.parity ^ after.parity, ends)


register_pickle_by_value(__name__)
