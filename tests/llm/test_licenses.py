"""Tests for license scanning against a brute-force search. The modified notices are synthetic."""

import json
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.llm.corpus import read_table
from bibliolake.llm.license_texts import (
    BASE_LICENSE_NAMES,
    FULL_TEXTS,
    LICENSE_NAMES,
    NOTICES,
)
from bibliolake.llm.licenses import LicenseScanner, scan_licenses
from bibliolake.llm.queries import document_licenses
from bibliolake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

NOTICE_BY_LABEL = {label: text for text, label in NOTICES.items()}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_name_positions(text: str | None, names) -> list[tuple[int, str]]:
    words = tokenize_words(text)
    return sorted(
        (i, name)
        for name in names
        for name_words in [name.split()]
        for i, word in enumerate(words)
        if word == name_words[0] and words[i : i + len(name_words)] == name_words
    )


def scan(text: str) -> dict:
    return LicenseScanner().scan(pa.array([text])).to_pylist()[0]


@settings(max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_return_longest_match_at_each_position(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    assert [length for _, length in automaton.matching_statistics(text.encode())] == [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in ["", *sequences])
        )
        for end in range(1, len(text) + 1)
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=7).map(" ".join), min_size=1, max_size=5
    ),
    st.lists(st.text("abcx", max_size=25).map(" ".join), max_size=4),
)
def test_finds_all_occurrences_of_nested_and_overlapping_names(names, texts):
    scanner = LicenseScanner(dict.fromkeys(names, "label"), {"a b c a b c c": "notice"})
    for text, result in zip(
        texts, scanner.scan(pa.array(texts, pa.string())).to_pylist()
    ):
        positions = sorted(
            (mention["start"], mention["name"]) for mention in result["mentions"]
        )
        assert positions == find_name_positions(text, set(names))


@pytest.mark.parametrize("label", NOTICE_BY_LABEL)
def test_notice_in_code_comment_has_full_coverage(label):
    n_words = len(tokenize_words(NOTICE_BY_LABEL[label]))
    (span,) = scan(
        "two words\n# " + NOTICE_BY_LABEL[label].replace("\n", "\n#").upper()
    )["spans"]
    assert list(span.values()) == [label, 2, 2 + n_words, 0, n_words, n_words, 1.0]


def test_chains_matches_across_edits_but_not_long_gaps_or_reordering():
    words = tokenize_words(NOTICE_BY_LABEL["mit"])
    edited_words = [*words[:20], "acme", "widgets", *words[21:50], *words[54:]]
    repeated_result = scan(" ".join(edited_words * 2))
    assert repeated_result["labels"] == ["mit"] and repeated_result["mentions"] == []
    assert [
        (span["start"], span["n_matched"]) for span in repeated_result["spans"]
    ] == [
        (0, len(words) - 5),
        (len(edited_words), len(words) - 5),
    ]
    midpoint = len(words) // 2
    for split_notice in (
        [*words[:midpoint], *["filler"] * 99, *words[midpoint:]],
        words[midpoint:] + words[:midpoint],
    ):
        result = scan(" ".join(split_notice))
        assert result["labels"] == [] and result["score"] == pytest.approx(
            0.5, abs=0.02
        )


@pytest.mark.parametrize("label", ["gpl", "lgpl", "agpl"])
def test_gnu_notice_matches_only_its_own_label_across_versions(label):
    notice = NOTICE_BY_LABEL[label]
    for text in (notice, notice.replace("program", "library").replace("3", "2.1")):
        assert scan(text)["labels"] == [label]
    assert scan(f"{notice} {NOTICE_BY_LABEL['gpl']}")["labels"] == sorted(
        {label, "gpl"}
    )


def test_detects_notice_in_truncated_full_text():
    (span,) = scan(f"{NOTICE_BY_LABEL['bsd']} Neither the name of the")["spans"]
    assert (span["label"], span["coverage"]) == ("bsd", 1.0)


def test_detects_edited_full_texts_without_license_names(spark, tmp_path):
    def perturb_text(text):
        return " ".join(
            "acme" if i % 20 == 19 else w for i, w in enumerate(tokenize_words(text))
        )

    texts = [f"some words before {perturb_text(text)} and after" for text in FULL_TEXTS]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_rows(
        document_licenses(spark, str(tmp_path)), "doc_id", "n_base", "labels", "spans"
    )
    for (text, label), (_, n_base, labels, spans) in zip(
        FULL_TEXTS.items(), rows, strict=True
    ):
        (span,) = json.loads(spans)
        assert (n_base, labels, span["start"]) == (0, label, 3)
        assert span["n_matched"] > 0.9 * len(tokenize_words(text))


def test_loads_additional_licenses_from_directory(tmp_path):
    (tmp_path / "house.txt").write_text(
        "You may read this on weekdays, but never aloud."
    )
    texts = pa.array(["you may read this on weekdays but never"])
    assert LicenseScanner.with_texts_in(tmp_path).scan(texts).to_pylist()[0][
        "labels"
    ] == ["house"]


def test_handles_edge_case_duplicate_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "cc", "by", "CC-BY cc_by", "mit licenseé"]
    texts.append("the " * 300_000 + "MIT License")
    docs = add_conflicting_columns(make_documents_df(spark, texts * 2)).selectExpr(
        "*", "0 AS labels"
    )
    scanned_df = scan_licenses(docs)
    assert scanned_df.columns == [
        *docs.columns,
        "n_words",
        "mentions",
        "spans",
        "score",
    ]
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "n_words", "mentions.start", "score"),
        [
            (
                doc_id,
                len(tokenize_words(text)),
                [start for start, _ in positions],
                float(bool(positions)),
            )
            for doc_id, text in enumerate(texts * 2)
            for positions in [find_name_positions(text, LICENSE_NAMES)]
        ],
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_document_licenses_match_brute_force(spark, tiny_archive):
    def format_labels(text, label_by_name):
        return ",".join(
            sorted(
                {
                    label_by_name[name]
                    for _, name in find_name_positions(text, label_by_name)
                }
            )
        )

    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, tiny_archive, "documents"), "doc_id", "text"
    ):
        starts = [start for start, _ in find_name_positions(text, BASE_LICENSE_NAMES)]
        start_bounds = min(starts, default=None), max(starts, default=None)
        label_strings = format_labels(text, BASE_LICENSE_NAMES), format_labels(
            text, LICENSE_NAMES
        )
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(starts),
                *start_bounds,
                *label_strings,
            )
        )
    assert any(row[2] for row in expected)
    assert_rows_equal(
        document_licenses(spark, tiny_archive).drop("score", "spans"), expected
    )
