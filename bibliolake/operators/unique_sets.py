"""Find all minimal unique column combinations (candidate keys) with a level-wise search.

Column sets are tried in order of size, and only if all their subsets are non-unique. A set is
non-unique when two rows match on it. Those rows usually match on other columns too, and every
subset of this *agree set* is also non-unique (Papenbrock and Naumann, 2017). Known agree sets prune
most candidates without a scan. The remaining candidates of a level are tested together on all rows.

A test shuffles one hash per row and set. A set with no duplicate hashes is guaranteed unique.
Otherwise, the rows for a few of the duplicate hashes are compared, so the result is always exact.

Column sets are represented as bitmasks.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, expr, lit, pmod

# The search space and the agree sets collected to the driver are exponential in the column count.
MAX_COLUMNS = 20

# Limit on the duplicate hashes a test broadcasts to fetch their rows; each set gets at least one.
_SUSPECTS_PER_TEST = 1 << 14


def find_minimal_unique_sets(rows: DataFrame) -> list[list[str]]:
    """Return every minimal non-empty set of columns that uniquely identifies the distinct rows.

    Comparisons are null-safe. ``rows`` is read twice for each level that has a set to test, so it
    should be materialized. Duplicate rows count once, but can force a test to shuffle full rows.
    """
    if len(rows.columns) > MAX_COLUMNS:
        raise ValueError(f"select at most {MAX_COLUMNS} columns to search for keys")
    bits = [1 << i for i in range(len(rows.columns))]

    # Start with the first column, the parent id: rows with the same parent are most likely to match.
    agree_sets = agreements(rows, bits[:1])
    tested = {bits[0], sum(bits)}
    candidates, keys = set(bits), []
    while candidates:
        if untested := _prune_non_unique_sets(candidates, agree_sets) - tested:
            agree_sets |= agreements(rows, untested)
        unique = _prune_non_unique_sets(candidates, agree_sets)
        keys += sorted(unique)
        non_unique = candidates - unique
        supersets = {
            mask | bit for mask in non_unique for bit in bits if not mask & bit
        }
        candidates = {
            mask
            for mask in supersets
            if all(mask ^ bit in non_unique for bit in bits if mask & bit)
        }
    return [
        [name for name, bit in zip(rows.columns, bits) if key & bit] for key in keys
    ]


def agreements(rows: DataFrame, sets: Collection[int]) -> set[int]:
    """Return agree sets for enough pairs of distinct rows to rule out all non-unique ``sets``."""
    rows = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    hashed = _hash_column_sets(rows, sets)
    duplicate_hashes = (
        hashed.groupBy("mask", "hash")
        .count()
        .where("count > 1")
        .groupBy("mask", pmod("hash", lit(max(_SUSPECTS_PER_TEST // len(sets), 1))))
        .agg(F.min("hash").alias("hash"))
    )
    suspect_sets, agree_sets = _compared(
        hashed.join(broadcast(duplicate_hashes), ["mask", "hash"], "semi")
    )
    # Hash collisions and duplicate rows also repeat a hash, so recheck unresolved sets on all rows.
    if unresolved := _prune_non_unique_sets(suspect_sets, agree_sets):
        agree_sets |= _compared(_hash_column_sets(rows, unresolved))[1]
    return agree_sets


def _prune_non_unique_sets(
    sets: Collection[int], agree_sets: Collection[int]
) -> set[int]:
    return {
        mask
        for mask in sets
        if not any(mask & agree_set == mask for agree_set in agree_sets)
    }


def _cell_hash(name: str) -> str:
    return f"xxhash64({name})"


def _hash_column_sets(rows: DataFrame, sets: Collection[int]) -> DataFrame:
    """Return each ``row`` once per set ``mask``, with a ``hash`` of its values in those columns."""
    cell_hashes = (f"{_cell_hash(name)} AS {name}" for name in rows.columns)
    masked_hashes = (
        f"if(bit_get(mask, {i}) = 1, {name}, 0)" for i, name in enumerate(rows.columns)
    )
    return (
        rows.selectExpr("struct(*) AS row", *cell_hashes)
        .withColumn("mask", explode(lit(list(sets))))
        .selectExpr("row", "mask", f"xxhash64({', '.join(masked_hashes)}) AS hash")
    )


def _compared(hashed: DataFrame) -> tuple[set[int], set[int]]:
    """Return the masks in ``hashed``, and an agree set for each group of rows matching on a mask.

    Only a group's minimum and maximum rows are compared, so even a huge group is reduced before
    the shuffle.
    """
    columns = hashed.schema["row"].dataType.names
    masked_cols = (
        expr(f"if(bit_get(mask, {i}) = 1, row.{c}, NULL)")
        for i, c in enumerate(columns)
    )
    agree_set_sql = " + ".join(
        f"if(low.{c} <=> high.{c}, {1 << i}, 0)" for i, c in enumerate(columns)
    )
    summary = (
        hashed.groupBy("mask", *masked_cols)
        .agg(F.min("row").alias("low"), F.max("row").alias("high"))
        .selectExpr("mask", f"{agree_set_sql} AS agreed")
        .agg(collect_set("mask"), collect_set("agreed"))
    )
    sets, agree_sets = map(set, summary.first())
    return sets, agree_sets - {(1 << len(columns)) - 1}
