"""Detect license names and notices in text using a word-level suffix automaton.

Each text is streamed through the automaton to compute its matching statistics: the longest template
substring ending at each word. License names are detected directly from these. For notices, long
matches become anchors, and anchors that are close in both text and notice are chained into spans.
When similar notices match the same words, only the best match is kept.
The automaton is linear in the size of the templates and is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from bibliolake.llm.columns import clean_text_col, with_struct_fields
from bibliolake.llm.license_texts import LICENSE_NAMES, TEMPLATES
from bibliolake.llm.suffix_automaton import SuffixAutomaton
from bibliolake.llm.words import build_translation_table, split_words
from bibliolake.llm.workers import make_arrow_udf

# Treat every non-alphanumeric ASCII character as a word delimiter.
_NORMALIZATION_TABLE = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)

_MENTION_TYPE = pa.struct(
    {"name": pa.string(), "label": pa.string(), "start": pa.int64()}
)
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        **dict.fromkeys(
            ["start", "end", "notice_start", "notice_end", "n_matched"], pa.int64()
        ),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Span:
    """A text range aligned to a notice range, with ``n_matched`` matching words. End-exclusive."""

    start: int
    end: int
    notice_start: int
    notice_end: int
    n_matched: int


class LicenseScanner:
    """Scans text for license ``names`` and ``notices``, both mappings from template text to label.

    A match of at least ``min_match`` words is an anchor. Anchors at most ``max_gap`` words apart
    are chained, and a chain is reported if it covers at least ``min_coverage`` of its notice.
    """

    def __init__(
        self,
        names: Mapping[str, str] = LICENSE_NAMES,
        notices: Mapping[str, str] = TEMPLATES,
        min_match: int = 5,
        max_gap: int = 25,
        min_coverage: float = 0.6,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words, offsets = split_words(
            pa.array([*names, *notices], pa.string()), _NORMALIZATION_TABLE
        )
        lengths = np.diff(offsets)
        if not lengths.all():
            raise ValueError("every name and notice needs a word")
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        templates = [
            ids.tolist() for ids in np.split(np.asarray(encoded.indices), offsets[1:-1])
        ]
        self._automaton = SuffixAutomaton(templates)
        self._notice_words = templates[len(names) :]
        self._notices = list(zip(notices.values(), lengths[len(names) :].tolist()))

        # For each word, the minimum length of a name or anchor that could contain it.
        self._shortest_finding = np.full(len(self._vocabulary), min_match)
        state_names = defaultdict(list)
        for (name, label), symbols, states in zip(
            names.items(), templates, self._automaton.prefix_states
        ):
            state_names[states[-1]].append((name, label, len(symbols)))
            np.minimum.at(self._shortest_finding, symbols, len(symbols))
        self._names_ending = [
            [
                name
                for suffix, _ in self._automaton.suffixes(state)
                for name in state_names[suffix]
            ]
            for state in range(len(self._automaton))
        ]

        self._notice_places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for notice_id, states in enumerate(self._automaton.prefix_states[len(names) :]):
            for end, state in enumerate(states):
                for suffix, max_length in self._automaton.suffixes(state):
                    if max_length >= min_match:
                        self._notice_places[suffix].append((notice_id, end))

    @classmethod
    def with_texts_in(cls, directory: str | Path) -> LicenseScanner:
        """Create a scanner with the default notices plus each local ``directory/<label>.txt``."""
        paths = sorted(Path(directory).glob("*.txt"))
        return cls(
            notices=TEMPLATES | {path.read_text("utf-8"): path.stem for path in paths}
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return one scan result for each of ``texts``."""
        words, offsets = split_words(texts, _NORMALIZATION_TABLE)
        symbols = np.asarray(pc.index_in(words, self._vocabulary).fill_null(-1))
        passages = defaultdict(list)
        for row, start, end in self._known_passages(symbols, offsets):
            passages[row].append(
                (start - int(offsets[row]), symbols[start:end].tolist())
            )
        n_words = np.diff(offsets).tolist()
        results = [
            self._findings(n, passages.get(row, [])) for row, n in enumerate(n_words)
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _known_passages(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton, so runs can be scanned independently.
        """
        positions = np.flatnonzero(symbols >= 0)
        rows = np.searchsorted(offsets, positions, "right") - 1
        run_starts = np.flatnonzero(np.diff(positions + rows, prepend=-2) > 1)
        lengths = np.diff(run_starts, append=len(positions))
        is_long_enough = lengths >= np.minimum.reduceat(
            self._shortest_finding[symbols[positions]], run_starts
        )
        run_starts = run_starts[is_long_enough]
        lengths = lengths[is_long_enough]
        starts = positions[run_starts]
        return zip(
            rows[run_starts].tolist(), starts.tolist(), (starts + lengths).tolist()
        )

    def _findings(self, n_words: int, passages: list[tuple[int, list[int]]]) -> dict:
        mentions, anchors = [], defaultdict(list)
        for passage_start, symbols in passages:
            for i, (state, length) in enumerate(
                self._automaton.matching_statistics(symbols)
            ):
                end = passage_start + i + 1
                for name, label, size in self._names_ending[state]:
                    if size <= length:
                        mentions.append(
                            {"name": name, "label": label, "start": end - size}
                        )
                if length >= self._min_match:
                    for (notice_id, notice_end), size in self._matches(
                        state, length
                    ).items():
                        next_word = self._notice_words[notice_id][
                            notice_end : notice_end + 1
                        ]
                        if not next_word or next_word != symbols[i + 1 : i + 2]:
                            anchor = _Span(
                                end - size, end, notice_end - size, notice_end, size
                            )
                            anchors[notice_id].append(anchor)

        chains = [
            {"label": label, **asdict(span), "coverage": span.n_matched / size}
            for notice_id, notice_anchors in anchors.items()
            for label, size in [self._notices[notice_id]]
            for span in _chain_anchors(notice_anchors, self._max_gap)
        ]
        spans = _suppress_overlapping_spans(
            [span for span in chains if span["coverage"] >= self._min_coverage]
        )
        return {
            "n_words": n_words,
            "mentions": sorted(mentions, key=lambda mention: mention["start"]),
            "spans": sorted(spans, key=lambda span: span["start"]),
            "labels": sorted({match["label"] for match in mentions + spans}),
            "score": max(
                [float(bool(mentions)), *(span["coverage"] for span in chains)]
            ),
        }

    def _matches(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Map each ``(notice index, end position)`` matched at ``state`` to its match length."""
        match_lengths: dict[tuple[int, int], int] = {}
        for suffix, max_length in self._automaton.suffixes(state):
            for location in self._notice_places.get(suffix, ()):
                match_lengths.setdefault(location, min(length, max_length))
        return match_lengths


def _suppress_overlapping_spans(spans: list[dict]) -> list[dict]:
    """Drop spans more than half covered by a better one, ranked by matched words, then coverage."""
    selected: list[dict] = []
    for span in sorted(
        spans, key=lambda s: (-s["n_matched"], -s["coverage"], s["label"])
    ):
        overlaps = (
            min(span["end"], s["end"]) - max(span["start"], s["start"])
            for s in selected
        )
        if 2 * max(overlaps, default=0) <= span["end"] - span["start"]:
            selected.append(span)
    return selected


def _chain_anchors(anchors: list[_Span], max_gap: int) -> list[_Span]:
    """Return the best chain for each start position, given one notice's anchors sorted by end."""
    chains: list[_Span] = []
    for anchor in anchors:
        best = anchor
        for chain in reversed(chains):
            if anchor.start - chain.end > max_gap:
                break
            gain = min(
                anchor.n_matched,
                anchor.end - chain.end,
                anchor.notice_end - chain.notice_end,
            )
            can_extend = gain > 0 and anchor.notice_start - chain.notice_end <= max_gap
            if can_extend and (n_matched := chain.n_matched + gain) > best.n_matched:
                best = replace(
                    anchor,
                    start=chain.start,
                    notice_start=chain.notice_start,
                    n_matched=n_matched,
                )
        chains.append(best)
    chains.sort(key=lambda chain: chain.n_matched)
    return list({chain.start: chain for chain in chains}.values())


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Scan the full text of each document and add license detection columns.

    ``n_words`` is the word count, ``mentions`` lists every occurrence of a license name, including
    overlapping ones, and ``spans`` holds the best notice for each matching range. ``labels`` holds
    their sorted distinct labels. ``score`` is the highest coverage of any name or notice, so it is
    1 if there is a mention and may be positive even when there are no labels.

    Word positions are zero-based, and case folding applies only to A-Z. A null or empty text has no
    words and no matches. All rows and other columns are preserved; existing columns with the names
    above are overwritten.
    """
    scanner = scanner or LicenseScanner()
    scan_udf = make_arrow_udf(
        docs.sparkSession, scanner.scan, from_arrow_type(_SCAN_RESULT_TYPE)
    )
    return with_struct_fields(docs, scan_udf(clean_text_col(text_col)))
