"""Tests for top-k search against a brute-force reference implementation."""

import math
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from bibliolake.definitions import load_definition
from bibliolake.llm import top_k
from bibliolake.llm.queries import nearest_embeddings
from bibliolake.llm.top_k import quantise_vector, top_k_inner_products
from bibliolake.runtime.frames import create_literal_df
from tests.llm.support import add_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.scale import count_jobs


def make_vectors_df(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).repartition(2)


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]

    def score(left, right):
        return min(max(sum(x * y for x, y in zip(left, right)), -(2**63)), 2**63 - 1)

    candidates = filter_valid(candidates)
    for query_id, query in filter_valid(queries):
        scored = sorted(
            (-score(query, vector), n) for n, vector in candidates if n != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("n_slices", [2, 3, 9])
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, n_slices):
    rng = random.Random(n_slices)
    rows = [
        (n, rng.choices(range(-4, 5), k=7) if n % 3 else [3] * 7) for n in range(5000)
    ]
    queries = rows[::200]
    result_df = top_k_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 6, n_slices
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 6))


def test_second_phase_prunes_most_products_on_clustered_vectors(spark, monkeypatch):
    rng = random.Random(0)
    second_phase_spy = Mock(wraps=top_k._ask_again)
    centroids = [[1000 * (axis == n) for axis in range(10)] for n in range(10)]
    rows = [
        (n, [x + rng.randint(-60, 60) for x in centroids[n // 2048]])
        for n in range(20_480)
    ]
    queries = [*rows[::1000], (-1, [0] * 10)]
    ordered_df = create_literal_df(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).coalesce(1)
    monkeypatch.setattr(top_k, "_ask_again", second_phase_spy)
    result_df = top_k_inner_products(make_vectors_df(spark, queries), ordered_df)
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 10))
    n_products = second_phase_spy.call_args.args[0].count() * top_k._TILE_CANDIDATES
    assert 0 < n_products <= len(queries) * len(rows) / 10


def test_job_count_is_independent_of_query_count(spark):
    vectors_df = make_vectors_df(spark, [(n, [n % 17, n % 29]) for n in range(3000)])

    def count_search_jobs(n_queries):
        queries_df = vectors_df.where(f"vec_id < {n_queries}")
        return count_jobs(
            spark, lambda: top_k_inner_products(queries_df, vectors_df, 2)
        )

    assert count_search_jobs(3000) == count_search_jobs(100)


def test_prunes_duplicate_vectors_that_cannot_reach_top_k():
    ids = [*range(900, 0, -1), 1, 999]
    table = pa.table(
        {"row": range(902), "vec_id": ids, "vector": [[3, 3]] * 901 + [[3, 4]]}
    )
    assert sorted(top_k._VectorBlock.of(table).without_beaten_copies(2).ids) == [
        1,
        1,
        2,
        3,
        999,
    ]


def test_query_with_lowest_id_among_duplicates_returns_k_neighbours(spark):
    rows = [(0, [3, 3])] * 9 + [(n, [3, 3]) for n in range(1, 40)]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows[8:11]), make_vectors_df(spark, rows).coalesce(1), 3
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[8:11], rows, 3))


def test_handles_multiple_query_tiles_with_all_negative_scores(spark):
    queries = [(1000 + n, [-1 - n % 13, -1 - n % 7]) for n in range(600)]
    rows = [(n, [1 + n % 9, 1 + n % 11]) for n in range(60)]
    result_df = top_k_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 3
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 3))


@pytest.mark.parametrize("k", [2, 50])
def test_handles_nulls_ragged_vectors_overflow_and_duplicates(spark, k):
    rows = [
        (0, None),
        (1, [1, None]),
        (None, [5, 5]),
        (2, []),
        (3, [2]),
        (3, [2]),
        (4, [1, -1, 7]),
    ]
    rows += [
        (5, [2**53, 1]),
        (6, [2**53, 2]),
        (7, [1, 1]),
        (8, [2**62, 2**62]),
        (9, [-(2**62)]),
    ]
    vectors_df = add_conflicting_columns(make_vectors_df(spark, rows))
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df, k),
        brute_force_top_k(rows, rows, k),
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        result_df = top_k_inner_products(queries_df, candidates_df)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_only_finite_vectors_are_quantised(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_literal_df(spark, zip(embeddings), "embedding array<float>")
    actual = [row[0] for row in df.select(quantise_vector(col("embedding"))).collect()]
    assert actual == [[512, -1], [], None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark, small_archive):
    result_df = nearest_embeddings(spark, small_archive)
    assert_matches_sql(result_df, small_archive, load_definition("nearest_embeddings"))
