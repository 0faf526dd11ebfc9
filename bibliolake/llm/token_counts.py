"""Cached token counting, so that each distinct text is encoded only once per tokenizer.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by the digest of
the tokenizer version. Only digests are joined against it. Cache misses are deduplicated and
encoded, and their counts are appended. Concurrent runs may append a digest twice, which is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, unhex, xxhash64

from bibliolake.llm.columns import column, prefilter_by_keys, clean_text_col
from bibliolake.llm.vocabularies import FileTokenizer
from bibliolake.llm.workers import make_arrow_udf
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import read_parquet, stage, stage_with_count
from bibliolake.runtime.storage import Storage


def read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer: FileTokenizer
) -> DataFrame:
    """Read the ``content_digest`` and ``n_tokens`` rows currently cached for this tokenizer."""
    partition_dir = _folder(cache_dir, tokenizer)
    Storage(spark, partition_dir).make_folder(partition_dir)
    return read_parquet(spark, "content_digest binary, n_tokens bigint", partition_dir)


def count_tokens(
    docs: DataFrame,
    tokenizer: FileTokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Null text is treated as an empty string, which has no tokens. ``normalise`` is applied next, and
    both counts and the cache key are computed from its result. Null and duplicate ids are passed
    through, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    content = clean_text_col(text_col)
    if normalise:
        content = coalesce(normalise(content), lit(""))
    texts = docs.select(column(id_col).alias("doc_id"), content.alias("text"))
    digest = unhex(sha2("text", 256)).alias("content_digest")
    doc_digests = stage(
        texts.select("doc_id", digest, expr("bigint(octet_length(text)) AS n_bytes"))
    )

    # Pick one representative row per digest, so heavily duplicated text does not create a hot key.
    cache_misses, n_misses = stage_with_count(
        doc_digests.groupBy("content_digest")
        .agg(F.min(xxhash64("doc_id")).alias("speaker"))
        .join(
            read_cached_counts(spark, cache_dir, tokenizer),
            "content_digest",
            "left_anti",
        )
    )
    if n_misses:
        count_udf = make_arrow_udf(spark, tokenizer.count, "int")
        (
            prefilter_by_keys(
                texts.withColumn("speaker", xxhash64("doc_id")), cache_misses, "speaker"
            )
            .select(digest, "speaker", "text")
            .join(
                cache_misses.hint("shuffle_hash"),
                ["content_digest", "speaker"],
                "left_semi",
            )
            .dropDuplicates(["content_digest", "speaker"])
            .select(
                "content_digest", count_udf(col("text")).cast("long").alias("n_tokens")
            )
            .write.mode("append")
            .parquet(_folder(cache_dir, tokenizer))
        )

    counts = (
        read_cached_counts(spark, cache_dir, tokenizer)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup(doc_digests, counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _folder(cache_dir: str, tokenizer: FileTokenizer) -> str:
    return f"{cache_dir}/tokenizer={tokenizer.version}"
