"""Parquet tables optimized for point lookups by key without a full scan.

The layout serves as a database index. Rows are hash-partitioned by key into bucket directories,
sorted by key within each, and written in small row groups with a Bloom filter on the key.

A scan checks every pushed-down key against every row group it opens. The requested buckets are
therefore split across several scans, each filtering only on the keys of its own buckets. A bucket
with many requested keys gets one scan per key range, which skips the rows of other ranges. When
the requested keys hit nearly every row group, nothing can be skipped; such buckets are read in a
single scan, and their keys are not collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, xxhash64
from pyspark.sql.types import StructType

from bibliolake.functions.text import quoted_list
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import estimate_input_bytes, union_all
from bibliolake.runtime.scratch import read_parquet
from bibliolake.runtime.storage import Storage

# Maximum number of keys pushed down per scan, and across all scans. Above the total, the buckets
# with the most requested keys are scanned in full instead, which gives the same results.
MAX_PUSHED_KEYS, MAX_KEYS_IN_PLAN = 1000, 100_000

# Even with MAX_PUSHED_KEYS keys in a scan, only 1% of row groups are read due to false positives.
_FALSE_POSITIVE_RATE = 1e-5

ROWS_PER_GROUP = 5000

# At this average number of matching keys per row group, only 5% of row groups can be skipped.
_DENSE_KEYS_PER_ROW_GROUP = 3

_NUM_SAMPLE_KEYS = 200


def _bucket(key: str, n_buckets: int) -> str:
    return f"pmod(hash({key}), {n_buckets}) AS bucket"


def write_lookup_table(
    df: DataFrame,
    key: str,
    folder: str,
    n_buckets: int,
    partition_by: Sequence[str] = (),
    rows_per_group: int = ROWS_PER_GROUP,
) -> None:
    """Overwrite ``folder`` with ``df``, bucketed and sorted by the string column ``key``.

    Each ``partition_by`` value gets its own table under the directory. A bucket with a hot key is
    written by several tasks. Looking up one key reads about ``rows_per_group`` rows.
    """
    bucketed_df = df.selectExpr("*", _bucket(key, n_buckets))
    write_buckets(bucketed_df, key, folder, partition_by, rows_per_group)
    layout = {
        "key": key,
        "n_buckets": n_buckets,
        "rows_per_group": rows_per_group,
        "schema": bucketed_df.schema.jsonValue(),
    }
    Storage(df.sparkSession, folder).write_text(
        f"{folder}/_layout.json", json.dumps(layout)
    )


def write_buckets(
    bucketed_df: DataFrame,
    key: str,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_group: int = ROWS_PER_GROUP,
) -> None:
    """Write the data files of `write_lookup_table` for rows that already have a ``bucket``."""
    partition_cols = [*partition_by, "bucket"]
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": rows_per_group,
        f"parquet.bloom.filter.fpp#{key}": _FALSE_POSITIVE_RATE,
    }
    (
        bucketed_df.hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, key)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", **options)
        .partitionBy(*partition_cols)
        .parquet(folder)
    )


def lookup_by_key(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Join ``requests`` to the lookup table in ``folder`` on the table's key column.

    Hot keys in ``requests`` are spread across several tasks to handle skew.
    """
    layout = json.loads(Storage(spark, folder).read_text(f"{folder}/_layout.json"))
    key = layout["key"]
    table_df = read_parquet(spark, StructType.fromJson(layout["schema"]), folder)
    requested_df = requests.selectExpr(key, _bucket(key, layout["n_buckets"]))
    rows_per_group = layout.get("rows_per_group", ROWS_PER_GROUP)
    pruned_df = prune_by_keys(
        table_df, requested_df, key, rows_per_group=rows_per_group
    )
    return lookup(requests, pruned_df.drop("bucket"), key)


def prune_by_keys(
    table_df: DataFrame,
    requested_df: DataFrame,
    key: str,
    key_bytes: int = 0,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Prune ``table_df`` to a superset of the rows with a requested ``key`` and ``bucket``.

    Key pushdown is skipped if its cost, at ``key_bytes`` per key, exceeds the table size.
    """
    keys = requested_df.selectExpr(f"{key} AS key", "bucket").dropna().distinct()
    key_counts = dict(keys.groupBy("bucket").count().collect())
    if key_bytes * sum(key_counts.values()) > estimate_input_bytes(table_df):
        return table_df.where(_bucket_predicate(key_counts))
    sparse_buckets = sorted(
        _find_sparse_buckets(table_df, key, keys, key_counts, rows_per_group),
        key=key_counts.get,
    )
    running_totals = accumulate(map(key_counts.get, sparse_buckets))
    pushdown_buckets = [
        bucket
        for bucket, total in zip(sparse_buckets, running_totals)
        if total <= MAX_KEYS_IN_PLAN
    ]
    scans = [table_df.where(_bucket_predicate(key_counts.keys() - pushdown_buckets))]
    for buckets, batch_keys in _batch_keys_for_pushdown(
        keys.where(_bucket_predicate(pushdown_buckets))
    ):
        scans.append(
            table_df.where(
                f"{_bucket_predicate(buckets)} AND {key} IN ({quoted_list(batch_keys)})"
            )
        )
    return union_all(scans)


def _find_sparse_buckets(
    table_df: DataFrame,
    key: str,
    keys: DataFrame,
    key_counts: Mapping[int, int],
    rows_per_group: int,
) -> list[int]:
    """Return the buckets where ``keys`` allow row group skipping, or all if they fit in one scan.

    The most requested bucket is sampled to estimate the bucket size and the key hit rate. The
    estimate only affects how a bucket is read, not the results.
    """
    if sum(key_counts.values()) <= MAX_PUSHED_KEYS:
        return list(key_counts)
    top_bucket_filter = _bucket_predicate([max(key_counts, key=key_counts.get)])
    sample_keys = [
        row.key
        for row in keys.where(top_bucket_filter)
        .orderBy(xxhash64("key"))
        .take(_NUM_SAMPLE_KEYS)
    ]
    stored_keys_df = table_df.where(top_bucket_filter).select(key)
    hit_rate = stored_keys_df.where(
        f"{key} IN ({quoted_list(sample_keys)})"
    ).distinct().count() / len(sample_keys)
    dense_threshold = _DENSE_KEYS_PER_ROW_GROUP * (
        stored_keys_df.count() // rows_per_group + 1
    )
    return [
        bucket
        for bucket, n_requested in key_counts.items()
        if hit_rate * n_requested < dense_threshold
    ]


def _bucket_predicate(buckets: Iterable[int]) -> str:
    in_list = ", ".join(map(str, buckets))
    return f"bucket IN ({in_list})" if in_list else "false"


def _batch_keys_for_pushdown(keys: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Yield ``(buckets, keys)`` batches of at most `MAX_PUSHED_KEYS` keys.

    A bucket is split across batches only if it exceeds that limit.
    """
    bucket_keys_df = keys.groupBy("bucket").agg(sort_array(collect_list("key")))
    key_ranges = (
        (bucket, bucket_keys[start : start + MAX_PUSHED_KEYS])
        for bucket, bucket_keys in sorted(bucket_keys_df.collect())
        for start in range(0, len(bucket_keys), MAX_PUSHED_KEYS)
    )
    buckets, batch_keys = [], []
    for bucket, range_keys in key_ranges:
        if len(batch_keys) + len(range_keys) > MAX_PUSHED_KEYS:
            yield buckets, batch_keys
            buckets, batch_keys = [], []
        buckets.append(bucket)
        batch_keys.extend(range_keys)
    if buckets:
        yield buckets, batch_keys
