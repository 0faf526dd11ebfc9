"""Tests for spelling variants against brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.llm import acceptor, spelling
from bibliolake.llm.acceptor import Acceptor, OneEditComposition
from bibliolake.llm.spelling import (
    WORD_PATTERN,
    group_spelling_variants,
    assign_partitions,
)
from bibliolake.runtime.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_corrections(texts, min_length=5, min_count=3, pattern=WORD_PATTERN):
    tokens = (token for text in texts for token in re.findall(pattern, text or ""))
    raw_counts = Counter(
        token.encode().lower().decode() for token in tokens if len(token) >= min_length
    )
    counts = {word: n for word, n in raw_counts.items() if n >= min_count}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    corrections = {
        word: form
        for word, form in best_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def build_acceptor(*word_sets):
    words = [word for word_set in word_sets for word in sorted(word_set)]
    is_set_start = [i == 0 for word_set in word_sets for i in range(len(word_set))]
    symbols = np.array(list("".join(words).encode()))
    return words, Acceptor(
        symbols, np.array(list(map(len, words))), np.array(is_set_start)
    )


def word_set_strategy(length):
    return st.sets(
        st.text("abc", min_size=length, max_size=length), min_size=1, max_size=40
    )


@settings(max_examples=150)
@given(word_set_strategy(4), word_set_strategy(3))
def test_acceptor_has_one_state_per_distinct_suffix_set(longer_words, shorter_words):
    suffix_sets = {
        frozenset(other[i:] for other in word_set if other[:i] == word[:i])
        for word_set in (longer_words, shorter_words)
        for word in word_set
        for i in range(len(word) + 1)
    }
    assert build_acceptor(longer_words, shorter_words)[1].n_states == len(suffix_sets)


@settings(max_examples=150)
@given(word_set_strategy(4), word_set_strategy(3), st.sampled_from([2, 1000]))
def test_composition_yields_each_one_edit_pair_once(
    longer_words, shorter_words, step_arcs
):
    words, automaton = build_acceptor(longer_words, shorter_words)
    composition = OneEditComposition(automaton)
    set_ids = np.arange(2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(acceptor, "_STEP_ARCS", step_arcs)
        deletions = composition.deletions(
            set_ids[:1], set_ids[1:], np.ones(len(words), bool)
        )
        batches = [*composition.replacements(set_ids), *deletions]
    actual_pairs = [
        (words[left], words[right]) for batch in batches for left, right in zip(*batch)
    ]
    assert sorted(actual_pairs) == sorted(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


@pytest.mark.parametrize(("max_words", "min_length"), [(50_000, 5), (6, 1)])
def test_dense_vocabulary_matches_brute_force_regardless_of_partition_size(
    spark, monkeypatch, max_words, min_length
):
    monkeypatch.setattr(spelling, "MAX_PARTITION_WORDS", max_words)
    rng = random.Random(max_words)
    words = ("".join(rng.choices("aaAbé𝛼", k=rng.randint(1, 8))) for _ in range(1500))
    texts = [f"{word} " * rng.choice([1, 3, 3, 6, 12, 50]) for word in words]
    variants_df = group_spelling_variants(
        make_documents_df(spark, texts), min_length, word_pattern="[^ ]+"
    )
    assert_rows_equal(
        variants_df, brute_force_corrections(texts, min_length, pattern="[^ ]+")
    )


def test_breaks_ties_lexicographically_and_resolves_chains_to_root(spark):
    chain_texts = [("chain" + "s" * n + " ") * (3 << n) for n in range(7)]
    variants_df = group_spelling_variants(
        make_documents_df(spark, [*chain_texts, "tiedx " * 3, "tiedÉ TIEDZ " * 6])
    )
    rows_by_word = {row[0]: row[1:] for row in collect_sorted_rows(variants_df)}
    assert rows_by_word["chain"] == ("chains", "chainssssss", 3, 1, 6)
    assert rows_by_word["tiedx"] == ("tiedz", "tiedz", 3, 2, 6)
    assert rows_by_word["tiedÉ"] == (None, "tiedÉ", 6, 2, None)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_duplicates_and_very_long_words(spark):
    long_word = "ab" * 2000
    texts = [
        *EDGE_CASE_TEXTS,
        long_word[1:],
        long_word + "c",
        long_word[:777] + "x" + long_word[778:],
        "a" * 5001,
        long_word,
    ] * 3
    variants_df = group_spelling_variants(
        add_conflicting_columns(make_documents_df(spark, texts))
    )
    assert_rows_equal(variants_df, brute_force_corrections(texts))


def test_empty_input_produces_no_words(spark):
    variants_df = group_spelling_variants(make_documents_df(spark, []))
    assert (
        variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants_df.isEmpty()
    )


def test_common_prefix_does_not_create_oversized_partitions(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_PARTITION_WORDS", 100)
    words = [
        ("samebeginning" + "".join(suffix), 3)
        for suffix in product("abcdefgh", repeat=4)
    ]
    assigned_df = assign_partitions(
        create_literal_df(spark, words, "word string, n bigint")
    )
    partition_sizes_df = assigned_df.groupBy("head", "tail", "span").count()
    assert partition_sizes_df.selectExpr("max(count)").first()[0] <= 100
