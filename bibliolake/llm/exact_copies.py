"""Skew-tolerant exact deduplication, using only Spark built-ins.

Scales even when a single text makes up a third of the corpus. Duplicates are aggregated in three
stages, each grouping by the full text as well as its digest so that a hash collision can never
merge different texts:

1. within each input partition, by Spark's partial aggregation before the shuffle;
2. within each salt of a digest;
3. across the per-salt results.

A digest with n duplicates gets about sqrt(n) salts, which balances the last two stages. Rare
digests are not salted and are fully resolved in stage 2, so the corpus is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from bibliolake.llm.columns import column
from bibliolake.runtime.scratch import stage, stage_measured

# Digests with under 1 / MAX_SALTED_DIGESTS of the rows are not salted, which bounds the broadcast.
MAX_SALTED_DIGESTS = 20_000

_SALTED_GROUP_KEYS = ["digest", "salt", "text"]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def group_exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salt_from: int = 32,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Assign each row of ``docs`` to its group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every input row.
    Texts are compared byte for byte at any length, with null treated as empty. Each group keeps the
    row with the largest id, with null ids ranked lowest. Identical rows count as duplicates, and
    exactly one row per group is ``kept``. Other columns are ignored, and empty input gives an empty
    result. Digests with fewer than ``salt_from`` rows are not salted; this never changes the result.
    """
    partial_groups = stage(
        _add_salt(docs, id_col, text_col, salt_from, digest)
        .groupBy(*_SALTED_GROUP_KEYS)
        .agg(
            expr("sort_array(collect_list(doc_id), false) AS ids"),
            expr("count(*) AS n_rows"),
        )
        .withColumns(
            {"text": expr("nvl2(salt, text, NULL)"), "winner": expr("get(ids, 0)")}
        )
    )
    unsalted = partial_groups.where("salt IS NULL").selectExpr(
        "*", "winner AS keep_id", "n_rows AS group_size", "true AS wins"
    )
    salted = partial_groups.where("salt IS NOT NULL")
    text_window = Window.partitionBy("digest", "text")
    group_stats = salted.select(
        *_SALTED_GROUP_KEYS,
        F.max("winner").over(text_window).alias("keep_id"),
        F.sum("n_rows").over(text_window).alias("group_size"),
        (row_number().over(text_window.orderBy(desc("winner"), "salt")) == 1).alias(
            "wins"
        ),
    )
    # collect_list drops null ids, so append them back at the end of the array.
    member_ids_sql = (
        "concat(ids, array_repeat(get(ids, size(ids)), int(n_rows - size(ids))))"
    )
    return (
        unsalted.unionByName(salted.join(group_stats, _SALTED_GROUP_KEYS))
        .selectExpr("*", f"posexplode({member_ids_sql}) AS (place, doc_id)")
        .selectExpr(
            "doc_id", "keep_id", "group_size", "wins AND place = 0 AS kept", "digest"
        )
    )


def drop_exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salt_from: int = 32,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows `group_exact_copies` keeps with all columns intact.

    The full row is carried through the aggregations to avoid joining back to the texts. Ties
    between rows with the same id and text are broken arbitrarily.
    """
    aliases = [f"cell_{i}" for i in range(len(docs.columns))]
    lowercase_names = [name.lower() for name in docs.columns]
    id_alias, text_alias = (
        aliases[lowercase_names.index(name.lower())] for name in (id_col, text_col)
    )
    # The text is already a grouping key, so the struct only stores whether it was null.
    row = struct(
        *(
            isnull(alias).alias(alias) if alias == text_alias else alias
            for alias in aliases
        )
    )
    agg_exprs = [
        expr("max_by(row, struct(doc_id)) AS row"),
        expr("max(doc_id) AS doc_id"),
    ]
    partial_groups = (
        _add_salt(
            docs.toDF(*aliases),
            id_alias,
            text_alias,
            salt_from,
            digest,
            row.alias("row"),
        )
        .groupBy(*_SALTED_GROUP_KEYS)
        .agg(*agg_exprs)
    )
    merged_groups = (
        partial_groups.where("salt IS NOT NULL")
        .groupBy("digest", "text")
        .agg(*agg_exprs)
    )
    deduplicated = (
        partial_groups.where("salt IS NULL").drop("salt").unionByName(merged_groups)
    )
    output_exprs = (
        f"if(row.{alias}, NULL, text)" if alias == text_alias else f"row.{alias}"
        for alias in aliases
    )
    return deduplicated.selectExpr(*output_exprs).toDF(*docs.columns)


def _add_salt(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    salt_from: int,
    digest: Callable[[Column], Column],
    *extra_cols: Column,
) -> DataFrame:
    """Salt hot digests by input partition, so each partition's duplicates combine into one row."""
    hashed_docs = docs.select(
        column(id_col).alias("doc_id"),
        coalesce(column(text_col), lit("")).alias("text"),
        *extra_cols,
    ).withColumn("digest", digest(col("text")))
    duplicate_counts, metrics = stage_measured(
        hashed_docs.groupBy("digest").count().where(col("count") >= salt_from),
        n_rows="coalesce(sum(count), 0)",
    )
    hot_digests = duplicate_counts.where(
        col("count") * MAX_SALTED_DIGESTS >= metrics["n_rows"]
    ).selectExpr("digest", "ceil(sqrt(count)) AS n_salts")
    return (
        hashed_docs.withColumn("origin", spark_partition_id())
        .join(broadcast(hot_digests), "digest", "left")
        .withColumn("salt", expr("pmod(hash(origin), n_salts)"))
    )
