"""Exact set-similarity self-join using Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage

# Approximate block size when pairing rows with the same set, or sets with the same item.
_BLOCK = 256


def find_similar_sets(
    sets: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return all row pairs whose ``items`` meet both the overlap and the Jaccard threshold.

    ``sets`` has a unique ``id`` and a list of distinct ``items``. The result has ``id_a < id_b``,
    ``n_shared`` and ``jaccard``. Identical sets are deduplicated before they are compared.
    """
    if min_shared < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "min_shared must be at least 1, and min_jaccard above 0 and at most 1"
        )
    keyed = stage(
        sets.where(f"size(items) >= {min_shared}").selectExpr(
            "id", "items", "unhex(sha2(to_json(sort_array(items)), 224)) AS set_key"
        )
    )
    distinct_sets = stage(
        keyed.groupBy("set_key").agg(
            expr("any_value(items) AS items"),
            expr(f"int(ceil(count(*) / {_BLOCK})) AS n_blocks"),
        )
    )
    threshold = Fraction(min_jaccard).limit_denominator(1_000_000)
    pairs = _generate_candidate_pairs(distinct_sets, min_shared, threshold).unionByName(
        distinct_sets.selectExpr("set_key AS set_a", "set_key AS set_b")
    )
    for side in "ab":
        side_sets = distinct_sets.toDF(
            f"set_{side}", f"items_{side}", f"n_blocks_{side}"
        )
        pairs = pairs.join(side_sets, f"set_{side}")
    matches = (
        pairs.selectExpr(
            "* EXCEPT (items_a, items_b)",
            "size(items_a) + size(items_b) AS n_listed",
            "explode(array(bigint(size(array_intersect(items_a, items_b))))) AS n_shared",
        )
        .where(f"n_shared >= {_min_overlap_sql('n_listed', min_shared, threshold)}")
        .selectExpr(
            "* EXCEPT (n_listed)", "n_shared / (n_listed - n_shared) AS jaccard"
        )
    )
    return _expand_to_row_pairs(matches, keyed, distinct_sets)


def _ceil_fraction_sql(size: str, ratio: Fraction) -> str:
    """Return SQL for ``ceil(size * ratio)`` in exact integer arithmetic."""
    return f"((({size}) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _min_overlap_sql(total_size: str, min_shared: int, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap required of two sets, given the sum of their sizes."""
    return f"greatest({min_shared}, {_ceil_fraction_sql(total_size, threshold / (1 + threshold))})"


def _generate_candidate_pairs(
    sets: DataFrame, min_shared: int, threshold: Fraction
) -> DataFrame:
    """Return pairs of distinct sets that pass the prefix and position filters (Xiao et al., 2008).

    With items sorted by ascending frequency, similar sets must share an item in their prefixes.
    Items that occur in nearly every set therefore generate no candidates.
    """
    items = sets.selectExpr(
        "set_key", "size(items) AS n_items", "explode(items) AS item"
    )
    prefixes = stage(
        lookup(items, items.groupBy("item").count().where("count > 1"), "item")
        .selectExpr(
            "set_key",
            "n_items",
            "item",
            "row_number() OVER (PARTITION BY set_key ORDER BY count DESC, item) AS n_from_here",
        )
        .where(
            f"n_from_here >= greatest({min_shared}, {_ceil_fraction_sql('n_items', threshold)})"
        )
    )
    return _join_on_prefixes(prefixes, min_shared, threshold).distinct()


def _join_on_prefixes(
    prefixes: DataFrame, min_shared: int, threshold: Fraction
) -> DataFrame:
    """Self-join sets on prefix items with the position filter. Frequent items are joined in tiles."""
    block_counts = prefixes.groupBy("item").agg(
        expr(f"int(ceil(count(*) / {_BLOCK})) AS n_blocks")
    )
    block_sql = "pmod(hash(set_key), n_blocks)"
    all_blocks_sql = "explode(sequence(0, n_blocks - 1))"
    blocked = lookup(prefixes, block_counts, "item")
    smaller_side = blocked.where(
        f"n_from_here >= {_min_overlap_sql('2 * n_items', min_shared, threshold)}"
    )
    left = smaller_side.selectExpr(
        "*", f"{block_sql} AS tile_row", f"{all_blocks_sql} AS tile_column"
    )
    right = blocked.selectExpr(
        "*", f"{all_blocks_sql} AS tile_row", f"{block_sql} AS tile_column"
    )
    min_overlap = _min_overlap_sql("a.n_items + b.n_items", min_shared, threshold)
    return (
        left.alias("a")
        .join(right.alias("b"), ["item", "tile_row", "tile_column"])
        .where("(a.n_items, a.set_key) < (b.n_items, b.set_key)")
        .where(f"least(a.n_from_here, b.n_from_here) >= {min_overlap}")
        .selectExpr("a.set_key AS set_a", "b.set_key AS set_b")
    )


def _expand_to_row_pairs(
    matches: DataFrame, keyed: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Expand matching set pairs into pairs of input rows, joining block by block."""
    rows = lookup(
        keyed.drop("items"), distinct_sets.drop("items"), "set_key"
    ).selectExpr("set_key", "pmod(hash(id), n_blocks) AS block", "id")
    for side in "ab":
        blocks = matches.selectExpr(
            "*", f"explode(sequence(0, n_blocks_{side} - 1)) AS block_{side}"
        )
        side_rows = rows.toDF(f"set_{side}", f"block_{side}", f"id_{side}")
        matches = blocks.join(side_rows, [f"set_{side}", f"block_{side}"])
    return matches.where("set_a != set_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "n_shared",
        "jaccard",
    )
