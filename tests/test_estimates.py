"""Tests approximate aggregations and samples against exact results."""

import math
import random
from collections import Counter

import pytest

from bibliolake.analytics import estimates
from bibliolake.definitions import load_definition, inline_dependencies
from bibliolake.model.entities import WORKS
from bibliolake.plans.sampling import sample_works_by_year
from bibliolake.runtime.frames import create_literal_df
from tests.support.compare import collect_sorted_rows, run_duckdb_sql


@pytest.fixture(params=["small_archive", "odd_archive"])
def archive_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, n_keys: int = 2) -> dict:
    rows_by_key = {tuple(row[:n_keys]): tuple(row[n_keys:]) for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def run_exact_query(archive_dir: str, query: str) -> list[tuple]:
    return run_duckdb_sql(archive_dir, inline_dependencies(query))[1]


def test_approx_distinct_authors_per_concept_is_within_tolerance(spark, archive_dir):
    query = """-- uses: work_tags, work_authors, current_works
        SELECT concept_id, publication_year, count(DISTINCT author_id)
        FROM work_tags NATURAL JOIN work_authors NATURAL JOIN current_works
        WHERE publication_year IS NOT NULL GROUP BY concept_id, ROLLUP (publication_year)"""
    exact = index_by_key(run_exact_query(archive_dir, query))
    estimated = index_by_key(
        estimates.approx_concept_authors(spark, archive_dir).collect()
    )
    assert estimated == {
        key: pytest.approx(n, rel=0.05, abs=2) for key, n in exact.items()
    }


def test_citation_quantiles_are_within_rank_error_bound(spark, archive_dir):
    query = """-- uses: current_works
        SELECT publication_year, as_text(doc->>'type'), list_sort(list(cited_by_count))
        FROM current_works WHERE cited_by_count IS NOT NULL GROUP BY ALL"""
    groups = index_by_key(run_exact_query(archive_dir, query))
    estimated = index_by_key(
        estimates.approx_citation_quantiles(spark, archive_dir).collect()
    )
    assert set(estimated) == set(groups)
    for key, (n_works, *quantiles) in estimated.items():
        (counts,) = groups[key]
        assert n_works == len(counts)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, count in enumerate(counts, 1) if count == quantile]
            assert (
                min(abs(rank - probability * n_works) for rank in ranks)
                <= 0.001 * n_works + 1
            )


def assert_frequent_items(estimated, counts: Counter, min_share: float) -> None:
    min_count = min_share * counts.total()
    assert {value for value, count in counts.items() if count >= min_count} <= set(
        dict(estimated)
    )
    assert all(
        0.75 * min_count <= n <= counts[value] <= n + min_count / 4
        for value, n in estimated
    )


def test_approx_most_cited_finds_frequent_ids(spark, archive_dir):
    links = run_duckdb_sql(archive_dir, load_definition("works_link_rows"))[1]
    counts = Counter(
        target for table, _, target in links if table == "works_referenced_works"
    )
    assert_frequent_items(
        estimates.approx_most_cited(spark, archive_dir).collect(), counts, 0.001
    )


def test_finds_heavy_hitters_across_many_batches_of_rare_values(spark):
    rng = random.Random(5)
    values = [str(int(rng.paretovariate(0.2))) for _ in range(120_000)] + [
        "late"
    ] * 1300
    df = create_literal_df(spark, zip([*values, None]), "value string").coalesce(2)
    assert_frequent_items(
        estimates.find_heavy_hitters(df, 0.01).collect(), Counter(values), 0.01
    )
    assert estimates.find_heavy_hitters(df.limit(0), 0.01).isEmpty()


def test_approx_column_profile_is_within_tolerance(spark, archive_dir):
    query = """-- uses: flattened_cells
        SELECT table_name, column_name, count(*), count(*) - count(typed), count(DISTINCT typed)
        FROM flattened_cells WHERE table_name LIKE 'works%' GROUP BY ALL"""
    profile = index_by_key(
        estimates.approx_column_profile(spark, archive_dir).collect()
    )
    assert profile == {
        key: (n_rows, n_nulls, pytest.approx(n_distinct, rel=0.06))
        for key, (n_rows, n_nulls, n_distinct) in index_by_key(
            run_exact_query(archive_dir, query)
        ).items()
    }


def test_stratified_sample_has_ten_percent_per_year_with_child_rows(
    spark, archive_dir, tmp_path
):
    query = """-- uses: current_works, refresh_works_upsert
        SELECT work_id, publication_year, count(*) OVER (PARTITION BY publication_year),
               n_authorships, n_references
        FROM current_works JOIN refresh_works_upsert USING (work_id)"""
    works = run_exact_query(archive_dir, query)
    sampled = collect_sorted_rows(
        sample_works_by_year(spark, archive_dir, output_dir=str(tmp_path))
    )
    assert set(sampled) <= set(works)
    assert Counter(row[1] for row in set(sampled)) == {
        w[1]: math.ceil(w[2] / 10) for w in works
    }
    for layout in WORKS.layouts:
        stored_df = spark.read.parquet(str(tmp_path / layout.name))
        assert {row[0] for row in stored_df.collect()} <= {row[0] for row in sampled}
