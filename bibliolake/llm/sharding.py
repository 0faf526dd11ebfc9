"""Shards of bounded size by extendible hashing (Fagin et al., 1979). Built-ins only.

A bucket holds the documents whose hash begins with the bucket's bits. Starting from a single
bucket, each one that exceeds the byte limit is split on one more bit, and no other is. A shard is
named by its bits, such as ``b0110``, and when the corpus grows a document stays in its shard unless
that very shard must split.

The first bits of the hash come from a document's key and the last from its text. The rows of a key
therefore stay together while they fit, and a key with very many rows is split like any bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    expr,
    get,
    lit,
    octet_length,
    rpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from bibliolake.llm.columns import column, unique_column_name
from bibliolake.runtime.scratch import (
    StagedIterations,
    read_parquet,
    stage_with_count,
    stage_measured,
)

_KEY_BITS, _TEXT_BITS = 36, 26
_HASH_BITS = _KEY_BITS + _TEXT_BITS

# One pass over the keys settles at most this many levels of splits.
MAX_BITS_PER_PASS = 16

# The most shards whose directory, about 100 bytes for each, is broadcast rather than shuffled.
BROADCAST_SHARDS = 1 << 19


@dataclass(frozen=True)
class ShardDirectory:
    """``shards`` has a row for each bucket that is not empty.

    Its columns are ``shard``, the ``depth`` and ``prefix`` of its bits, ``n_docs``, ``n_bytes``,
    and ``oversized``, which is true only where one document and its repeats exceed the limit.
    """

    shards: DataFrame
    n_shards: int
    key_col: str
    text_col: str

    @property
    def global_depth(self) -> int:
        """The directory is indexed by just enough bits to have a slot for every shard."""
        return max(self.n_shards - 1, 0).bit_length()

    def assign(self, docs: DataFrame, shard_col: str = "shard") -> DataFrame:
        """Add or replace ``shard_col``. It is null for a new key that falls in an empty bucket.

        A bucket shallower than the directory fills several slots, and deeper ones share a slot.
        """
        bits = self.global_depth
        slot = unique_column_name(docs, f"{shard_col}_slot")
        buckets = unique_column_name(docs, f"{shard_col}_list")
        first = expr(f"shiftleft(prefix, {_HASH_BITS} - depth)")
        last = expr(f"shiftleft(prefix + 1, {_HASH_BITS} - depth) - 1")
        hashed = _shard_hash(self.key_col, self.text_col)
        slots = (
            self.shards.select("shard", first.alias("first"), last.alias("last"))
            .withColumn(
                "slot",
                explode(
                    sequence(_hash_prefix("first", bits), _hash_prefix("last", bits))
                ),
            )
            .groupBy("slot")
            .agg(collect_list(struct("shard", "first", "last")))
            .toDF(slot, buckets)
        )
        if self.n_shards <= BROADCAST_SHARDS:
            slots = broadcast(slots)
        own = F.filter(
            column(buckets), lambda it: hashed.between(it["first"], it["last"])
        )
        return (
            docs.join(slots, _hash_prefix(hashed, bits) == column(slot), "left")
            .withColumn(shard_col, get(own, 0)["shard"])
            .drop(slot, buckets)
        )


def build_directory(
    docs: DataFrame, max_bytes: int, key_col: str = "doc_id", text_col: str = "text"
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text; an exact fit stays whole.

    A null text has no bytes, and null is a key like any other. Rows with the same key and
    text stay together; if they, or one long text, exceed the limit, they get an ``oversized`` shard
    to themselves. Other columns are ignored, and an empty table has no shards. The texts are read
    once, and only sizes are shuffled.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = coalesce(octet_length(column(text_col)), lit(0)).cast("long")
    keys, measured = stage_measured(
        docs.select(_shard_hash(key_col, text_col).alias("hash"), size.alias("size")),
        total="sum(size)",
    )
    passes = StagedIterations(docs.sparkSession)
    unsettled = keys
    largest = measured["total"] or 0
    depth = -1
    while largest is not None:
        # What is left after the first pass is little, but may need many more bits.
        n_levels = (largest // max_bytes).bit_length() + 4 if depth < 0 else _HASH_BITS
        shallowest = depth + 1
        depth = min(depth + min(n_levels, MAX_BITS_PER_PASS), _HASH_BITS)
        buckets, largest = passes.add(
            _compute_buckets(unsettled, shallowest, depth, max_bytes),
            "max(if(splits, n_bytes, NULL))",
        )
        is_inside = _hash_prefix("hash", depth) == col("prefix")
        unsettled = keys.join(
            buckets.where("splits").select("prefix"), is_inside, "left_semi"
        )
    shards, n_shards = stage_with_count(
        passes.all_steps()
        .where("NOT splits")
        .selectExpr(
            "concat('b', lpad(bin(prefix), depth, '0')) AS shard",
            *("depth", "prefix", "n_docs", "n_bytes"),
            f"n_bytes > {max_bytes} AS oversized",
        )
    )
    return ShardDirectory(shards, n_shards, key_col, text_col)


def write_shards(
    docs: DataFrame, directory: ShardDirectory, folder: str, shard_col: str = "shard"
) -> DataFrame:
    """Write ``documents/<shard_col>=<name>/``, one Parquet file each, and then ``directory``.

    Every row is written with all its columns, after one shuffle that gives each slot of the
    directory a task. Neither table may exist yet. Returns the documents as written.
    """
    assigned = directory.assign(docs, shard_col)
    first_slot = rpad(substr(column(shard_col), lit(2)), directory.global_depth, "0")
    (
        assigned.repartitionById(
            1 << directory.global_depth, conv(first_slot, 2, 10).cast("int")
        )
        .write.partitionBy(shard_col)
        .parquet(f"{folder}/documents")
    )
    directory.shards.write.parquet(f"{folder}/directory")
    return read_parquet(docs.sparkSession, assigned.schema, f"{folder}/documents")


def _shard_hash(key_col: str, text_col: str) -> Column:
    of_key = shiftrightunsigned(
        xxhash64(column(key_col).cast("string")), 64 - _KEY_BITS
    )
    of_text = shiftrightunsigned(xxhash64(column(text_col)), 64 - _TEXT_BITS)
    return shiftleft(of_key, _TEXT_BITS).bitwiseOR(of_text)


def _hash_prefix(hashed: Column | str, n_bits: int) -> Column:
    return shiftright(hashed, _HASH_BITS - n_bits)


def _compute_buckets(
    keys: DataFrame, shallowest: int, deepest: int, max_bytes: int
) -> DataFrame:
    """The final buckets within these depths, and those at the deepest that still ``splits``.

    The keys are summed once, at the deepest level, and those sums are rolled up to the others.
    """
    sums = {"n_docs": F.sum, "n_bytes": F.sum, "lowest": F.min, "highest": F.max}
    totals = [total(name).alias(name) for name, total in sums.items()]
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent = {name: total(name).over(siblings) for name, total in sums.items()}

    def splits(bucket: dict[str, Column] | DataFrame) -> Column:
        return (bucket["n_bytes"] > max_bytes) & (bucket["lowest"] < bucket["highest"])

    buckets = (
        keys.selectExpr(
            "1L AS n_docs", "size AS n_bytes", "hash AS lowest", "hash AS highest"
        )
        .groupBy(_hash_prefix("lowest", deepest).alias("cell"))
        .agg(*totals)
        .withColumn("depth", expr(f"explode(sequence({shallowest}, {deepest}))"))
        .groupBy("depth", expr(f"shiftright(cell, {deepest} - depth) AS prefix"))
        .agg(*totals)
    )
    return (
        buckets.withColumns({"splits": splits(buckets), "exists": splits(parent)})
        .where(f"(depth = 0 OR `exists`) AND (depth = {deepest} OR NOT splits)")
        .select("depth", "prefix", "n_docs", "n_bytes", "splits")
    )
