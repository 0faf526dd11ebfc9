"""A salted join that spreads the rows of hot keys across tasks.

Citations, authorships and locations are heavily skewed: one work, institution or source can account
for a large share of the rows. Adaptive query execution splits skewed partitions only in some plans,
and not when the other side is the result of an aggregation, as it usually is here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from bibliolake.runtime.frames import (
    broadcast_limit,
    estimate_input_bytes,
    shuffle_partitions,
)

# Target size, in input bytes, and minimum fraction of the sample used to count keys.
_SAMPLED_BYTES = 1 << 20
_LEAST_SAMPLED_SHARE = 0.0001

# A key is hot if it alone would fill this fraction of an average shuffle partition, and has
# enough sampled rows to rule out sampling noise.
HOT_SHARE_OF_PARTITION = 0.5
LEAST_SAMPLED_ROWS = 50

# Only the most frequent keys are salted; any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Salts are hash-partitioned, so with only a few of them, half can collide in one partition.
_MIN_SALTS = 32


class KeySalter:
    """Detect the hot keys of a DataFrame and add a salt column that splits them in a join.

    Hot keys are detected by sampling, which costs one scan of the key columns. The sample does not
    affect the result: joining `spread` rows with a `copied` table on `join_keys` is equivalent to
    the unsalted join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        n_partitions = shuffle_partitions(rows.sparkSession)
        self._n_salts = max(n_partitions, _MIN_SALTS)
        key_hash_sql = (
            f"xxhash64({', '.join(f'CAST({key} AS STRING)' for key in keys)})"
        )
        hot_hashes = ", ".join(
            f"{value}L"
            for value in _find_hot_key_hashes(rows, key_hash_sql, n_partitions)
        )
        self._is_hot = f"{key_hash_sql} IN ({hot_hashes})" if hot_hashes else None
        self.join_keys = [*keys, "salt"] if hot_hashes else list(keys)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key, which may be null, across all salt values."""
        if not self._is_hot:
            return rows
        # The partition id separates exact duplicates and, unlike rand(), is stable across retries.
        salt_sql = f"pmod(hash(hash(*), spark_partition_id()), {self._n_salts})"
        return rows.selectExpr("*", f"if({self._is_hot}, {salt_sql}, 0) AS salt")

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self._is_hot:
            return table
        salts_sql = f"sequence(0, if({self._is_hot}, {self._n_salts - 1}, 0))"
        return table.selectExpr("*", f"explode({salts_sql}) AS salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``rows.join(table, on, how)`` for skewed ``rows``.

    ``table`` should have few rows per key, and ``how`` is inner, left, left_semi or left_anti. If
    ``rows`` is too expensive to recompute for sampling, pass a cheaper DataFrame with the same hot
    keys as ``keys_like``.
    """
    salter = KeySalter(
        rows if keys_like is None else keys_like, [on] if isinstance(on, str) else on
    )
    return (
        salter.spread(rows)
        .join(salter.copied(table), salter.join_keys, how)
        .drop("salt")
    )


def _find_hot_key_hashes(
    rows: DataFrame, key_hash_sql: str, n_partitions: int
) -> list[int]:
    """Return the hashes of the hot keys in a sample of ``rows``.

    Inputs small enough to broadcast are skipped, since they cannot overload a task.
    """
    n_bytes = estimate_input_bytes(rows)
    if n_bytes <= max(broadcast_limit(rows.sparkSession), 0):
        return []
    top_keys = (
        rows.sample(
            min(max(_SAMPLED_BYTES / n_bytes, _LEAST_SAMPLED_SHARE), 1.0), seed=0
        )
        .selectExpr(f"{key_hash_sql} AS key_hash")
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys.collect())
    n_sampled = counts.pop(None, 0)
    min_count = max(
        HOT_SHARE_OF_PARTITION * n_sampled / n_partitions, LEAST_SAMPLED_ROWS
    )
    return [value for value, count in counts.items() if count >= min_count]
