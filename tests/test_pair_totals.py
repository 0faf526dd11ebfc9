"""Test pair aggregation on recurring and very large groups against brute-force enumeration."""

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import Mock

import pytest

from bibliolake.learning import identities
from bibliolake.operators import pair_totals as folding
from bibliolake.operators.pair_totals import aggregate_pair_totals
from bibliolake.operators.pairs import generate_member_pairs
from bibliolake.runtime.frames import create_literal_df
from tests.support.compare import assert_rows_equal
from tests.support.scale import largest_task_share, count_node_output_rows

GROUPS_SCHEMA = "group_id int, items array<int>, n bigint, year int"
MEASURES = {"n": "sum", "year": "min"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("least", [1, 3])
def test_pair_totals_match_brute_force_for_mixed_group_sizes(spark, least):
    rng = random.Random(least)
    measures_by_pair = defaultdict(list)
    item_lists = [rng.sample(range(60), rng.choice([2, 3, 4, 4, 9])) for _ in range(90)]
    item_lists += [[*range(55, 70), n] for n in range(3)] + [
        [*range(80, 90)],
        [80, 81],
        [81, 80, 3],
    ]
    groups = [
        (n, items, 1 + n % 7 // 6, rng.randrange(50))
        for n, items in enumerate(item_lists)
    ]
    for _, items, *measures in groups:
        for pair in combinations(sorted(items), 2):
            measures_by_pair[pair].append(measures)
    totals = [
        (*key, sum(n for n, _ in values), min(y for _, y in values))
        for key, values in measures_by_pair.items()
    ]
    result_df = aggregate_pair_totals(
        create_literal_df(spark, groups, GROUPS_SCHEMA),
        MEASURES,
        f"n >= {least}",
        tile=4,
    )
    assert_rows_equal(result_df, [row for row in totals if row[2] >= least])


def test_near_duplicate_teams_are_expanded_once_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        folding, "_expanded", expand_spy := Mock(wraps=folding._expanded)
    )
    teams_df = create_literal_df(
        spark, [(n, [*range(999), 1000 + n], 1, n) for n in range(100)], GROUPS_SCHEMA
    )
    summary_df = (
        aggregate_pair_totals(teams_df, MEASURES, "n >= 2").groupBy("n", "year").count()
    )
    assert_rows_equal(summary_df, [(100, 0, 999 * 998 // 2)])
    assert count_node_output_rows(summary_df, "Generate") < 1.1 * 999**2
    assert largest_task_share(expand_spy(*expand_spy.call_args.args)) < 0.25


def test_pair_generation_for_large_group_is_distributed_across_tasks(spark):
    members_df = spark.range(400).selectExpr(
        "struct(nullif(id DIV 396, 0)) AS group", "id AS item"
    )
    pairs_df = generate_member_pairs(members_df, tile=16)
    expected = [*combinations(range(396), 2), *combinations(range(396, 400), 2)]
    assert_rows_equal(pairs_df.drop("group"), expected)
    assert largest_task_share(pairs_df) < 0.25


def test_explode_coauthors_distributes_large_team_across_tasks(spark, monkeypatch):
    teams_df = spark.range(1).selectExpr(
        "id AS team_id", "sequence(0L, 1999L) AS author_ids"
    )
    monkeypatch.setattr(type(teams_df), "distinct", lambda df: df)
    coauthors_df = identities._explode_coauthors(
        teams_df, spark.range(100).toDF("author_id")
    )
    assert coauthors_df.count() == 100 * 1999 and largest_task_share(coauthors_df) < 0.3
