"""Rank rows within groups that may be far too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.operators.skew import lookup

# Each stratum is split into 2 ** _HASH_RANGE_BITS ranges of the hash used to order it.
_HASH_RANGE_BITS = 12


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL ``order_by``, ranked in ``place``.

    Spark applies a limit of up to 1000 in every task before the shuffle, so huge groups are cheap.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_sql).where(f"place <= {limit}")


def top_n_by_count(
    df: DataFrame, key_col: str, tie_break: str, limit: int
) -> DataFrame:
    """Return the ``limit`` rows per group with the highest ``count``, ranked in ``place``.

    Scales to any limit. A histogram gives the number of rows above each count, so only rows that
    can rank within the limit are sorted, and only among their ties. ``df`` is read twice.
    """
    running_total_sql = f"sum(n_rows) OVER (PARTITION BY {key_col} ORDER BY count DESC)"
    rank_offsets = (
        df.groupBy(key_col, "count")
        .agg(expr("count(*) AS n_rows"))
        .selectExpr(key_col, "count", f"{running_total_sql} - n_rows AS n_above")
        .where(f"n_above < {limit}")
    )
    ranked_ties = top_n_per_group(
        lookup(df, rank_offsets, [key_col, "count"]),
        [key_col, "count"],
        tie_break,
        limit,
    )
    ranked = ranked_ties.selectExpr(*df.columns, "int(n_above + place) AS place")
    return ranked.where(f"place <= {limit}")


def with_group_rank_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_size``, ``group_mean`` and ``n_below``, the group's rows with a lower value.

    The window runs over a histogram of the integer column ``value_col``, not over the input rows.
    Keys and values must not be null, and ``df`` is read twice.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    rank_stats = (
        df.groupBy(*keys, value_col)
        .count()
        .selectExpr(
            *keys,
            value_col,
            f"sum(count) OVER ({partition_by}) AS group_size",
            f"sum(count * double({value_col})) OVER ({partition_by}) / sum(count) OVER ({partition_by})"
            " AS group_mean",
            f"sum(count) OVER ({partition_by} ORDER BY {value_col}) - count AS n_below",
        )
    )
    return lookup(df, rank_stats, [*keys, value_col])


def stratified_sample(
    df: DataFrame, key_col: str, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` rows from each stratum.

    Returns ``key_col`` and ``stratum_size`` for the rows with the smallest seeded hash of their
    unique key. Row counts per hash range determine which ranges to sample from, so no stratum is
    sorted in full. Null is treated as its own stratum.
    """
    hashed = df.selectExpr(
        key_col,
        f"struct({stratum}) AS stratum",
        f"xxhash64({seed}L, {key_col}) AS lot",
        f"shiftright(xxhash64({seed}L, {key_col}), {64 - _HASH_RANGE_BITS}) AS lot_range",
    )
    quotas = (
        hashed.groupBy("stratum", "lot_range")
        .count()
        .selectExpr(
            "stratum",
            "lot_range",
            "sum(count) OVER (PARTITION BY stratum) AS stratum_size",
            "sum(count) OVER (PARTITION BY stratum ORDER BY lot_range) - count AS n_before",
        )
        .selectExpr(
            "*", f"(stratum_size + {one_in - 1}) DIV {one_in} - n_before AS quota"
        )
        .where("quota > 0")
    )
    rank_sql = f"row_number() OVER (PARTITION BY stratum, lot_range ORDER BY lot, {key_col}) AS place"
    ranked = hashed.join(quotas, ["stratum", "lot_range"]).selectExpr("*", rank_sql)
    return ranked.where("place <= quota").selectExpr(key_col, "stratum_size")
