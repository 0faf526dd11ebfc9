"""Test the general-purpose operators against brute-force implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from bibliolake.operators import similarity
from bibliolake.operators.pairs import generate_all_pairs, find_frequent_pairs
from bibliolake.operators.periods import build_validity_periods
from bibliolake.operators.ranking import (
    stratified_sample,
    top_n_by_count,
    top_n_per_group,
)
from bibliolake.operators.similarity import find_similar_sets
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import create_literal_df
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.scale import largest_task_share

GROUPS_SCHEMA = "group_id int, items array<int>"


def random_groups(
    n_groups: int, n_items: int, max_size: int
) -> list[tuple[int, list[int]]]:
    rng = random.Random(n_groups)
    return [
        (n, rng.sample(range(n_items), rng.randint(0, max_size)))
        for n in range(n_groups)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ["hot"] * 30 + [None] * 30 + ["hot but unknown"] * 30 + ["rare", "unknown"]
    df = create_literal_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), ("rare", 3)], "key string, value int"
    )
    assert_rows_equal(
        lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.usefixtures("as_if_large", "shuffled_joins")
@pytest.mark.parametrize("payload", ["id", "'the same in all copies'"])
def test_skewed_join_key_is_distributed_across_tasks(spark, payload):
    df = spark.range(0, 9000, 1, 32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", payload
    )
    joined_df = lookup(df, spark.range(-1, 9000).toDF("key"), "key")
    rows_per_task = Counter(
        row[-1] for row in joined_df.select("*", spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 9000
    assert max(rows_per_task.values()) < 2500


def test_tiles_cover_every_pair_once(spark):
    groups = random_groups(12, 30, 14)
    expected = [
        (n, *pair) for n, items in groups for pair in combinations(sorted(items), 2)
    ]
    assert_rows_equal(
        generate_all_pairs(create_literal_df(spark, groups, GROUPS_SCHEMA), tile=4),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_frequent_pairs_include_all_their_groups(spark, min_shared):
    groups = random_groups(25, 30, 12)
    all_pairs = [
        (n, *pair) for n, items in groups for pair in combinations(sorted(items), 2)
    ]
    counts = Counter(row[1:] for row in all_pairs)
    pairs_df = find_frequent_pairs(
        create_literal_df(spark, groups, GROUPS_SCHEMA), min_shared, tile=4
    )
    actual = collect_sorted_rows(pairs_df, "group_id", "item_a", "item_b")
    assert len(set(actual)) == len(actual)
    assert (
        {row for row in all_pairs if counts[row[1:]] >= min_shared}
        <= set(actual)
        <= set(all_pairs)
    )


def test_frequent_pairs_prune_infrequent_items_in_large_group(spark):
    groups_df = create_literal_df(
        spark, [(0, list(range(50_000))), (1, [7, 8])], GROUPS_SCHEMA
    )
    actual = collect_sorted_rows(
        find_frequent_pairs(groups_df, 2), "group_id", "item_a", "item_b"
    )
    assert actual == [(0, 7, 8), (1, 7, 8)]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(5, 0.5), (1, 0.7), (2, 1 / 3), (1, 1.0)]
)
def test_similar_sets_match_brute_force(spark, monkeypatch, min_shared, min_jaccard):
    monkeypatch.setattr(similarity, "_BLOCK", 2)
    sets = [(n, [*items, 100 + n][: n % 13]) for n, items in random_groups(120, 14, 12)]
    sets += [(200 + n, random.Random(n).sample(range(7), 7)) for n in range(7)]
    expected = [
        (id_a, id_b, n_shared, jaccard)
        for (id_a, items_a), (id_b, items_b) in combinations(sets, 2)
        if (n_shared := len(set(items_a) & set(items_b))) >= min_shared
        and (jaccard := n_shared / len({*items_a, *items_b})) >= min_jaccard
    ]
    df = create_literal_df(spark, sets, "id int, items array<int>")
    assert_rows_equal(find_similar_sets(df, min_shared, min_jaccard), expected)


@pytest.mark.usefixtures("shuffled_joins")
def test_prefix_join_on_hot_item_is_tiled_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_BLOCK", 40)
    prefixes_df = spark.range(400).selectExpr(
        "id AS set_key", "5 AS n_items", "'hot' AS item", "5 AS n_from_here"
    )
    candidates_df = similarity._join_on_prefixes(prefixes_df, 1, Fraction(1, 2))
    assert (
        candidates_df.count() == 400 * 399 // 2
        and largest_task_share(candidates_df) < 0.25
    )


def test_top_n_by_count_supports_large_limits(spark):
    rows = [(n % 2, n, n % 17 * (n % 5)) for n in range(3000)]
    ranked = [
        sorted(rows[key::2], key=lambda row: (-row[2], row[1])) for key in range(2)
    ]
    expected = [
        (*row, rank) for group in ranked for rank, row in enumerate(group[:1300], 1)
    ]
    df = create_literal_df(spark, rows, "key int, id int, count bigint")
    assert_rows_equal(top_n_by_count(df, "key", "id", 1300), expected)


@pytest.mark.usefixtures("shuffled_joins")
def test_top_n_by_count_distributes_large_group_across_tasks(spark):
    df = spark.range(30_000).selectExpr("0 AS key", "id", "id DIV 10 AS count")
    assert largest_task_share(top_n_by_count(df, "key", "id", 1500)) < 0.25


def test_validity_periods_are_merged_across_hours_and_split_within_them(spark):
    rng = random.Random(3)
    observations, expected = [], []
    for key in range(40):
        minutes = sorted(rng.sample(range(60 * 6), rng.randint(1, 40)))
        timestamps = [
            datetime(2023, 1, 1, 21) + timedelta(minutes=minute) for minute in minutes
        ]
        key_rows = [
            (key, ts, rng.choice(["a", "a", "a", "b", None])) for ts in timestamps
        ]
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end, run[0][2], len(run)) for run, end in zip(runs, ends)
        ]
        observations += key_rows
    df = create_literal_df(
        spark, observations, "key int, seen timestamp_ntz, value string"
    )
    assert_rows_equal(build_validity_periods(df, "key", "seen", "value"), expected)


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    sizes = {None: 31, 2019: 1, 2020: 10, 2021: 11, 2022: 20_000}
    years = [year for year, size in sizes.items() for _ in range(size)]
    population_df = create_literal_df(spark, enumerate(years), "id int, year int")

    def collect_sample(df, seed):
        return collect_sorted_rows(stratified_sample(df, "id", "year", 10, seed))

    sample = collect_sample(population_df, 1)
    counts_by_year = Counter((years[key], size) for key, size in sample)
    assert counts_by_year == {
        (year, size): math.ceil(size / 10) for year, size in sizes.items()
    }
    assert sum(key < len(years) / 2 for key, _ in sample) == pytest.approx(
        1000, abs=100
    )
    assert (
        collect_sample(population_df.repartition(3), 1)
        == sample
        != collect_sample(population_df, 2)
    )


def test_top_n_per_group_limits_rows_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS odd", "id"), ["odd"], "id DESC", 2
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
