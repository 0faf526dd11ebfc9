"""Generate pairs of co-occurring items while avoiding quadratic blowup in large groups.

A group is one row's list of items, such as the authors of a work. Most are small, but a team of
five thousand has twelve million pairs, nearly all of which occur nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

from bibliolake.operators.ranking import top_n_per_group
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import get_target_parallelism
from bibliolake.runtime.scratch import stage

# Maximum number of items on each side of the cross product a task computes for one input row.
TILE_SIZE = 64


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair ``lefts`` with ``rights``, or with each other when ``rights`` is null."""
    return tiles.selectExpr("*", "posexplode(lefts) AS (place, item_a)").selectExpr(
        "* EXCEPT (lefts, rights, place)",
        "explode(coalesce(rights, slice(lefts, place + 2, size(lefts)))) AS item_b",
    )


def split_into_tiles_sql(array_sql: str, tile: int = TILE_SIZE) -> str:
    """Return SQL that splits an array into chunks of at most ``tile`` items."""
    starts_sql = f"sequence(1, greatest(size({array_sql}), 1), {tile})"
    return f"transform({starts_sql}, at -> slice({array_sql}, at, {tile}))"


def generate_small_group_pairs(groups: DataFrame, tile: int) -> DataFrame:
    """Like `generate_all_pairs`, but only for groups that fit in one tile. Needs no shuffle."""
    small_groups = groups.where(f"size(items) BETWEEN 2 AND {tile}")
    return _explode_tile_pairs(
        small_groups.selectExpr(
            "* EXCEPT (items)", "sort_array(items) AS lefts", "NULL AS rights"
        )
    )


def _generate_tiled_pairs(groups: DataFrame, tile: int) -> DataFrame:
    """Generate pairs by tiling each group's triangular pair matrix and repartitioning the tiles."""
    last_tile_sql = f"int((size(items) - 1) DIV {tile})"
    tiles = (
        groups.where("size(items) > 1")
        .withColumn("items", sort_array("items"))
        .selectExpr("*", f"explode(sequence(0, {last_tile_sql})) AS tile_row")
        .selectExpr("*", f"explode(sequence(tile_row, {last_tile_sql})) AS tile_column")
        .selectExpr(
            "* EXCEPT (items, tile_row, tile_column)",
            f"slice(items, tile_row * {tile} + 1, {tile}) AS lefts",
            f"if(tile_column = tile_row, NULL, slice(items, tile_column * {tile} + 1, {tile}))"
            " AS rights",
        )
    )
    return _explode_tile_pairs(
        tiles.repartition(get_target_parallelism(groups.sparkSession), *tiles.columns)
    )


def generate_all_pairs(groups: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return one row per pair of a group's ``items``, with ``item_a`` sorted before ``item_b``.

    Use only when the pairs are known to be few or a measure needs all of them. Aggregate the
    result immediately so that raw pairs are never shuffled. Large groups are split across tasks.
    Other columns are passed through.
    """
    large_groups = groups.where(f"size(items) > {tile}")
    return generate_small_group_pairs(groups, tile).unionByName(
        _generate_tiled_pairs(large_groups, tile)
    )


def generate_member_pairs(members: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Like `generate_all_pairs`, for a materialized table of distinct ``group``, ``item`` rows.

    A group's items are hashed into chunks of about one tile, so no row holds a whole large group.
    """
    group_sizes = members.groupBy("group").count().where("count > 1")
    chunks = stage(
        lookup(
            members,
            group_sizes.selectExpr("group", f"int(ceil(count / {tile})) AS n"),
            "group",
        )
        .groupBy("group", "n", expr("pmod(hash(item), n) AS piece"))
        .agg(expr("collect_list(item) AS items"))
    )
    left_chunks = chunks.selectExpr(
        "group",
        "items AS lefts",
        "piece AS low",
        "explode(sequence(piece, n - 1)) AS high",
    )
    right_chunks = chunks.where("piece > 0").selectExpr(
        "group",
        "items AS rights",
        "piece AS high",
        "explode(sequence(0, piece - 1)) AS low",
    )
    join_keys = ["group", "low", "high"]
    n_partitions = get_target_parallelism(members.sparkSession)
    tiles = left_chunks.repartition(n_partitions, *join_keys).join(
        right_chunks, join_keys, "left"
    )
    return _explode_tile_pairs(tiles).selectExpr(
        "group", "least(item_a, item_b) AS item_a", "greatest(item_a, item_b) AS item_b"
    )


def find_frequent_pairs(
    groups: DataFrame, min_shared: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return one row per pair and shared group, complete for pairs sharing ``min_shared`` or more.

    ``groups`` has a unique ``group_id``, distinct ``items`` and any passthrough columns, and is
    read several times. Less frequent pairs may also appear, so count the rows per pair and filter.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item is pruned from its
    ``min_shared - 1`` largest groups among those exceeding one tile. A qualifying pair must still
    co-occur in a group that neither item was pruned from, and only those candidate pairs are
    looked up in the pruned groups.
    """
    is_large = f"size(items) > {tile}"
    large_groups = groups.where(is_large)
    members = large_groups.selectExpr(
        "* EXCEPT (items)", "size(items) AS n_items", "explode(items) AS item"
    )
    pruned_by_item = stage(
        top_n_per_group(members, ["item"], "n_items DESC, group_id", min_shared)
        .groupBy("item")
        .agg(
            expr(
                f"collect_list(group_id) FILTER (WHERE place < {min_shared}) AS aside"
            ),
            expr(f"count(*) = {min_shared} AS has_more"),
        )
    )
    remaining = stage(
        lookup(members, pruned_by_item, "item")
        .where("NOT array_contains(aside, group_id)")
        .groupBy(*large_groups.drop("items").columns)
        .agg(expr("collect_list(item) AS items"))
    )
    prefix_groups = groups.where(f"NOT ({is_large})").unionByName(remaining)
    return generate_all_pairs(prefix_groups, tile).unionByName(
        _recover_pruned_pairs(prefix_groups, members, pruned_by_item, tile)
    )


def _recover_pruned_pairs(
    prefix_groups: DataFrame, members: DataFrame, pruned_by_item: DataFrame, tile: int
) -> DataFrame:
    """For each candidate pair, return the shared groups that either item was pruned from."""
    annotated_groups = stage(
        lookup(
            prefix_groups.selectExpr("group_id", "explode(items) AS item"),
            pruned_by_item,
            "item",
        )
        .groupBy("group_id")
        .agg(expr("collect_list(struct(item, aside, has_more)) AS items"))
        .where("size(items) > 1")
    )

    def may_be_member_sql(side: str) -> str:
        return f"(item_{side}.has_more OR array_contains(item_{side}.aside, group_id))"

    candidates = (
        generate_all_pairs(annotated_groups.select("items"), tile)
        .selectExpr("*", "explode(concat(item_a.aside, item_b.aside)) AS group_id")
        .where(f"{may_be_member_sql('a')} AND {may_be_member_sql('b')}")
        .selectExpr("group_id", "item_a.item AS item_a", "item_b.item AS item_b")
        .distinct()
    )
    members_a = members.selectExpr("group_id", "item AS item_a")
    members_b = members.drop("n_items").withColumnRenamed("item", "item_b")
    return candidates.join(members_a, members_a.columns, "left_semi").join(
        members_b, ["group_id", "item_b"]
    )


def with_item_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``total_a`` and ``total_b`` to aggregated pairs, from a table of items and totals."""
    staged = pairs = stage(pairs)
    for side in "ab":
        side_totals = totals.toDF(f"item_{side}", f"total_{side}")
        pairs = lookup(pairs, side_totals, f"item_{side}", keys_like=staged)
    return pairs
