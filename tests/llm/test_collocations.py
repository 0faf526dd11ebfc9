"""Test collocation mining against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.definitions import load_definition
from bibliolake.llm import collocations, phrase_counts
from bibliolake.llm.collocations import mine_collocations, get_top_collocations
from bibliolake.llm.multikey_sort import find_frequent_prefixes
from bibliolake.llm.phrase_counts import PhraseCounts
from bibliolake.llm.queries import language_collocations
from bibliolake.llm.shorthand import WordCodec, split_word_codes
from bibliolake.runtime.frames import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, random_words, add_conflicting_columns
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)


def texts(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string").repartition(3)


def brute_force_collocations(rows, min_count, max_words=5, percent=100):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), a in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * a >= percent * counts[lang, words[start:end]]
    }
    for lang, words in set(candidates) - subsumed:
        a, n = counts[lang, words], totals[lang]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * a * n // (pair[0] * pair[1])
        )
        yield lang, " ".join(words), a, left, right, n, 1000 * a * n // (left * right)


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.text("abcd", max_size=5), st.integers(1, 3))),
    st.integers(1, 6),
)
def test_multikey_sort_counts_each_frequent_prefix_once(suffixes, min_count):
    text = "".join(suffix for suffix, _ in suffixes)
    lengths = np.array([len(suffix) for suffix, _ in suffixes], int)
    weights = np.array([weight for _, weight in suffixes], int)
    symbols = np.array(list(text.encode()), int)
    starts = np.cumsum(lengths) - lengths
    actual = [
        (text[start : start + size], count)
        for size, *level in find_frequent_prefixes(
            symbols, starts, lengths, weights, min_count
        )
        for start, count in zip(*level)
    ]
    expected = Counter(
        s[: n + 1] for s, weight in suffixes for n in [*range(len(s))] * weight
    )
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("max_words", "percent"), [(5, 100), (3, 40)])
def test_nested_phrases_in_multiple_languages(spark, monkeypatch, max_words, percent):
    monkeypatch.setattr(phrase_counts, "_SHORTENED_WORDS", 30)
    rng = random.Random(max_words)
    parts = [
        "a ",
        "A ",
        "b\t",
        "é ",
        "É  ",
        "c",
        ". ",
        ",",
        "\r\n",
        "x y z ",
        "p q r s t u ",
    ]
    rows = [
        (
            rng.choice(["en", "de", None, "und", ""]),
            "".join(rng.choices(parts, k=n * 9)),
        )
        for n in range(200)
    ]
    actual_df = mine_collocations(texts(spark, rows), 6, max_words, percent)
    assert_rows_equal(actual_df, brute_force_collocations(rows, 6, max_words, percent))


def test_word_codec_is_lossless_with_hash_collisions():
    words = pa.array([f"é{n}" for n in range(12_000)] + [chr(0), "x" * 99]).cast(
        pa.large_binary()
    )
    hashes = np.arange(len(words), dtype=np.uint64) % 11_000 + 1
    codec = WordCodec(words[:11_000].cast(pa.string()), hashes[:11_000])
    codes = codec.shortened(words, hashes).to_pylist()
    assert [len(codes[i]) for i in (0, 100, 10_999, 11_000)] == [1, 2, 3, 8]
    assert codec.spelt(split_word_codes(pa.array([b"".join(codes)]))) == words


def test_handles_edge_case_long_and_duplicate_texts(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [
        ("en", "so " * 900_000 + "it ends")
    ] * 2
    actual_df = mine_collocations(
        add_conflicting_columns(texts(spark, rows)), min_count=2
    )
    assert_rows_equal(actual_df, brute_force_collocations(rows, 2))


@pytest.mark.parametrize(
    "rows", [[], [("en", None), ("en", "...")], [("en", "too rare")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        get_top_collocations(mine_collocations(texts(spark, rows)), 5).collect() == []
    )


def test_hot_bigram_does_not_skew_buckets(spark, monkeypatch):
    rows = [("en", " of the ".join(random_words(n, 400, 300))) for n in range(150)]
    partitioners = []
    original_init = phrase_counts.SuffixPartitioner.__init__

    def spy_init(partitioner, *args):
        original_init(partitioner, *args)
        partitioners.append(partitioner)

    monkeypatch.setattr(phrase_counts.SuffixPartitioner, "__init__", spy_init)
    assert_rows_equal(
        mine_collocations(texts(spark, rows), 3), brute_force_collocations(rows, 3)
    )
    blocks_df = texts(spark, rows).mapInArrow(
        partitioners[0].route, phrase_counts._BLOCK_SCHEMA
    )
    sizes_df = (
        blocks_df.selectExpr("bucket", "length(lengths) AS size")
        .groupBy("bucket")
        .sum("size")
    )
    assert sizes_df.selectExpr("max(`sum(size)`) / avg(`sum(size)`)").first()[0] < 1.5


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 7 * 10**13 + 9
    n = 9 * 10**14 + 11
    schema = "lang string, phrase string, count bigint"
    counts = PhraseCounts(
        create_literal_df(spark, [("en", "x", left), ("en", "y", right)], schema),
        create_literal_df(spark, [("en", "x y", a)], schema),
        create_literal_df(spark, [("en", n)], "lang string, n bigint"),
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert mine_collocations(texts(spark, [])).first().score == 1000 * a * n // (
        left * right
    )


def test_breaks_ties_by_count_then_byte_order(spark):
    rows = [
        ("en", "𝛼 a", 5, 9),
        ("en", "Ａ a", 5, 9),
        ("en", "z z", 6, 9),
        ("en", "a a", 7, 8),
    ]
    schema = "lang string, phrase string, a bigint, score bigint"
    ranked_df = get_top_collocations(
        create_literal_df(spark, [*rows, ("de", "a a", 1, 1)], schema), 3
    )
    expected = [("de", 1, "a a"), ("en", 1, "z z"), ("en", 2, "Ａ a"), ("en", 3, "𝛼 a")]
    assert collect_sorted_rows(ranked_df, "lang", "rank", "phrase") == expected


def test_corpus_collocations_match_reference_sql(spark, small_archive):
    actual_df = language_collocations(spark, small_archive)
    assert not actual_df.isEmpty()
    assert_matches_sql(
        actual_df, small_archive, load_definition("language_collocations")
    )
