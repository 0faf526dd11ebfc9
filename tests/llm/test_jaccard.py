"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.llm import jaccard, prefix_tree
from bibliolake.llm.arrays import lengths_to_offsets
from bibliolake.llm.corpus import read_table
from bibliolake.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from bibliolake.llm.prefix_tree import find_similar_sets
from bibliolake.llm.queries import near_duplicate_groups
from bibliolake.llm.shingles import SortedSets, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return {tuple(words[i : i + width]) for i in starts}


def brute_force_clusters(
    texts: dict[int, str | None], percent: int = 80, width: int = 5
) -> list[tuple]:
    sets = {
        doc_id: set(map(hash, get_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    component, degree = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(sets, 0)
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if 100 * min(len(set_a), len(set_b)) < percent * max(len(set_a), len(set_b), 1):
            continue
        overlap = len(set_a & set_b)
        if 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            degree[a], degree[b] = degree[a] + 1, degree[b] + 1
            if (old := max(component[a], component[b])) != (
                new := min(component[a], component[b])
            ):
                component = {
                    key: new if root == old else root for key, root in component.items()
                }
    return [
        (doc_id, len(sets[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in sets
    ]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingles_preserve_set_sizes_and_overlaps(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        "a  B\n",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "",
    ]
    hashed = [
        set(members)
        for members in build_shingle_sets(pa.array(["", *texts])[1:], width).each()
    ]
    unhashed = [get_shingles(text, width) for text in texts]
    overlaps = [
        [len(set_a & set_b) for set_a in sets for set_b in sets]
        for sets in (hashed, unhashed)
    ]
    assert overlaps[0] == overlaps[1]


@settings(max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=14),
    st.sets(st.integers(0, 8)),
    st.sampled_from([Fraction(1, 4), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
    st.sampled_from([1, 23]),
)
def test_trie_finds_similar_pairs_whose_first_shared_token_it_owns(
    base_sets, base_owned, threshold, scale
):
    def expand_tokens(members):
        return [
            scale * member + offset
            for member in sorted(members)
            for offset in range(scale)
        ]

    def to_sorted_sets(sets):
        values = np.array(
            [token for members in sets for token in expand_tokens(members)], int
        )
        return SortedSets(
            values, lengths_to_offsets([scale * len(members) for members in sets])
        )

    skipped = [members & {i % 5} for i, members in enumerate(base_sets)]
    indices = np.arange(len(base_sets))
    owned_tokens = to_sorted_sets([base_owned]).values
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "_BATCH_WORDS", 8)
        matches = list(
            find_similar_sets(
                to_sorted_sets(base_sets),
                indices,
                indices,
                owned_tokens,
                to_sorted_sets(skipped),
                threshold,
            )
        )
    assert sorted(
        (probe, member) for member, probes in matches for probe in probes
    ) == [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(base_sets), 2)
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
        and min((set_a & set_b) - skipped[a] - skipped[b], default=None) in base_owned
    ]


def test_clusters_edge_cases_threshold_ties_chains_and_long_texts(spark):
    words = [f"u{n}" for n in range(400)]
    long_doc_words = random_words(1, 60_000)
    boundary_texts = [" ".join(words[:n]) for n in (12, 14, 7)]
    chain = [" ".join(words[start : start + 100]) for start in range(100, 300, 10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        *boundary_texts,
        *reversed(chain),
    ]
    texts += [apply_random_edits(long_doc_words, 300, seed) for seed in range(2)]
    clusters_df = cluster_by_jaccard(
        add_conflicting_columns(make_documents_df(spark, texts))
    )
    assert_rows_equal(clusters_df, brute_force_clusters(dict(enumerate(texts))))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("percent", "width", "evidence", "n_common"),
    [(80, 5, 1 / 16, 1000), (55, 2, 1, 40)],
)
def test_tiling_large_cluster_counts_each_edge_once(
    spark, monkeypatch, percent, width, evidence, n_common
):
    monkeypatch.setattr(jaccard, "CHUNK_SETS", 40)
    monkeypatch.setattr(jaccard, "MAX_COMMON_SHINGLES", n_common)
    base_words = random_words(0, 90)
    boilerplate = " ".join(random_words(1, 50))
    texts = [apply_random_edits(base_words, seed % 4, seed) for seed in range(200)]
    texts += [
        f"{boilerplate} {' '.join(random_words(seed, seed % 25))}"
        for seed in range(2, 80)
    ]
    texts += [
        apply_random_edits(random_words(seed // 3, 80, 4), seed % 3, seed)
        for seed in range(120)
    ]
    random.Random(0).shuffle(texts)
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts), percent / 100, width, evidence
    )
    assert_rows_equal(
        clusters_df, brute_force_clusters(dict(enumerate(texts)), percent, width)
    )


@pytest.fixture
def n_placed(monkeypatch) -> list[int]:
    """Record the number of set-to-tile assignments in each tiling pass."""
    original_tiles, counts = jaccard._tiles, []

    def spy_tiles(*args):
        assignments_df = original_tiles(*args)
        counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    return counts


@pytest.mark.usefixtures("as_if_large")
def test_clustering_without_edge_counts_connects_distant_chunks(
    spark, monkeypatch, n_placed
):
    monkeypatch.setattr(jaccard, "CHUNK_SETS", 8)
    base_words = random_words(0, 70)
    boilerplate = " ".join(random_words(1, 50))
    texts = [apply_random_edits(base_words, 1 + seed % 3, seed) for seed in range(150)]
    texts += [
        f"{boilerplate} {' '.join(random_words(n, 7 + n % 6))}" for n in range(2, 90)
    ]
    texts += [boilerplate, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    clusters_df = cluster_by_jaccard(make_documents_df(spark, texts), count_links=False)
    assert_rows_equal(
        clusters_df, [row[:3] for row in brute_force_clusters(dict(enumerate(texts)))]
    )
    assert len(n_placed) == 2


def test_deduplicates_large_cluster_with_bounded_tiles_per_document(
    spark, monkeypatch, n_placed
):
    monkeypatch.setattr(jaccard, "CHUNK_SETS", 20)
    text = " ".join(random_words(0, 100))
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [f"{text} copy{n}" for n in range(2000)])
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,)]
    assert sum(n_placed) <= 3 * 2000


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(0, 100))
    rows = [
        (-4, text),
        (-4, text),
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = add_conflicting_columns(make_documents_with_ids(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df, [row for row in docs.collect() if row.doc_id != 7])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(cluster_by_jaccard(make_documents_df(spark, []))) == []
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_corpus_clusters_match_brute_force(spark, small_archive):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, small_archive, "documents"), "doc_id", "text"
        )
    )
    assert_rows_equal(
        near_duplicate_groups(spark, small_archive),
        [row[:3] for row in brute_force_clusters(texts)],
    )


def test_tile_assignments_scale_linearly_with_cluster_size(
    spark, tmp_path, monkeypatch, n_placed
):
    monkeypatch.setattr(jaccard, "CHUNK_SETS", 20)
    text, totals = " ".join(random_words(0, 100)), []
    for size in (500, 1000):
        docs = make_documents_df(spark, [f"{text} copy{n}" for n in range(size)])
        docs.write.parquet(f"{tmp_path}/{size}/documents.parquet")
        clusters_df = near_duplicate_groups(spark, f"{tmp_path}/{size}")
        assert clusters_df.where("component_id = 0").count() == size
        totals.append(sum(n_placed) - sum(totals))
    assert totals[1] <= 2.3 * totals[0]
