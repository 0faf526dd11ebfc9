"""Aggregate measures over the groups two items share, optimized for near-duplicate large groups.

A consortium publishes many works with nearly the same thousand authors. Items that belong to
exactly the same large groups form an equivalence *class*, and those groups contribute the same
totals to every item pair from two given classes. Large groups are therefore paired at the class
level and expanded to item pairs only once, at the end. Small groups are paired directly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.operators.pairs import (
    TILE_SIZE,
    generate_all_pairs,
    split_into_tiles_sql,
    generate_small_group_pairs,
)
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import get_target_parallelism, union_all
from bibliolake.runtime.scratch import stage


def aggregate_pair_totals(
    groups: DataFrame,
    measures: Mapping[str, str],
    predicate: str,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with their shared-group totals, filtered by ``predicate``.

    ``groups`` is a materialized table with a unique ``group_id``, distinct ``items`` and the
    columns that ``measures`` maps to ``sum``, ``min`` or ``max``. The SQL ``predicate`` must be
    monotonic: once true, it stays true as more groups are added to a total.
    """

    def aggregate_measures(*pair_dfs: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}") for name, agg_func in measures.items()
        )
        all_pairs = union_all(
            df.select("item_a", "item_b", *measures) for df in pair_dfs
        )
        return all_pairs.groupBy("item_a", "item_b").agg(*agg_exprs)

    large_groups = groups.where(f"size(items) > {tile}")
    memberships = large_groups.selectExpr(
        "group_id", *measures, "explode(items) AS item"
    )
    # Identify each class by a 128-bit digest of its group ids, to avoid collecting them in a list.
    digest_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, group_id)) AS half_{seed}" for seed in (0, 1)
    )
    classes = stage(
        memberships.groupBy("item").agg(expr(f"struct({digest_sql}) AS class"))
    )
    class_groups = stage(
        lookup(memberships, classes, "item")
        .groupBy("group_id", *measures)
        .agg(expr("collect_set(class) AS items"))
    )
    self_pairs = class_groups.selectExpr("*", "explode(items) AS item_a").selectExpr(
        "*", "item_a AS item_b"
    )
    class_totals = aggregate_measures(
        generate_all_pairs(class_groups, tile), self_pairs
    )
    class_totals = stage(class_totals.toDF("class_a", "class_b", *measures))

    # Class totals that fail the predicate on their own matter only to pairs sharing a small group.
    below_threshold = class_totals.where(f"NOT ({predicate})")
    candidate_pairs = _get_pairs_with_classes(
        groups.where(f"size(items) <= {tile}"), classes, tile
    )
    return aggregate_measures(
        generate_small_group_pairs(groups, tile),
        _expanded(class_totals.where(predicate), classes, tile),
        lookup(candidate_pairs, below_threshold, ["class_a", "class_b"]),
    ).where(predicate)


def _get_pairs_with_classes(
    small_groups: DataFrame, classes: DataFrame, tile: int
) -> DataFrame:
    """Return the distinct small-group pairs whose items both have a class, with those classes."""
    memberships = lookup(
        small_groups.selectExpr("group_id", "explode(items) AS item"), classes, "item"
    )
    members = memberships.groupBy("group_id").agg(
        expr("collect_list(struct(item, class)) AS items")
    )
    pairs = generate_small_group_pairs(members, tile).selectExpr(
        "item_a.item AS item_a",
        "item_b.item AS item_b",
        "least(item_a.class, item_b.class) AS class_a",
        "greatest(item_a.class, item_b.class) AS class_b",
    )
    return pairs.distinct()


def _expanded(of_classes: DataFrame, classes: DataFrame, tile: int) -> DataFrame:
    """Expand each class pair into its item pairs, using tiles to spread the work across tasks."""
    members = classes.groupBy("class").agg(
        expr("sort_array(collect_list(item)) AS items")
    )
    tiles = of_classes
    for side in "ab":
        chunks = members.selectExpr(
            f"class AS class_{side}",
            f"explode({split_into_tiles_sql('items', tile)}) AS items_{side}",
        )
        tiles = lookup(tiles, chunks, f"class_{side}", keys_like=of_classes)
    return (
        tiles.repartition(
            get_target_parallelism(classes.sparkSession), "items_a", "items_b"
        )
        .selectExpr("* EXCEPT (items_a)", "explode(items_a) AS one")
        .selectExpr("* EXCEPT (items_b)", "explode(items_b) AS other")
        .where("class_a != class_b OR one < other")
        .selectExpr(
            "*", "least(one, other) AS item_a", "greatest(one, other) AS item_b"
        )
    )
