"""Approximate aggregations using mergeable sketches, where exact ones would shuffle too much."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.conversion import convert
from bibliolake.model.entities import WORKS
from bibliolake.model.layouts import TableLayout
from bibliolake.operators.unnest import record_rows_sql
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.scratch import create_scratch_dir, stage_measured, store

# HyperLogLog sketches of 2 ** 12 registers have a standard error of about 1.6%.
_HLL_LG_CONFIG_K = 12

_QUANTILE_ACCURACY = 10_000


def approx_concept_authors(
    spark: SparkSession, archive_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct authors per concept and year; a null year marks the all-years total.

    Writes one sketch per concept and year and merges them to get the totals. The stored sketches
    can also be merged over any other range of years or set of concepts.
    """
    works = Corpus(spark, archive_dir).works(
        "publication_year", "concept_ids", "author_ids"
    )
    sketches = store(
        works.where("publication_year IS NOT NULL")
        .selectExpr(
            "explode(concept_ids) AS concept_id", "publication_year", "author_ids"
        )
        .selectExpr(
            "concept_id", "publication_year", "explode(author_ids) AS author_id"
        )
        .groupBy("concept_id", "publication_year")
        .agg(
            expr(f"hll_sketch_agg(xxhash64(author_id), {_HLL_LG_CONFIG_K}) AS authors")
        ),
        f"{output_dir or create_scratch_dir(spark, 'sketches')}/concept_author_sketches",
    )
    all_years = sketches.groupBy("concept_id").agg(
        expr("hll_union_agg(authors) AS authors")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).selectExpr(
        "concept_id",
        "publication_year",
        "hll_sketch_estimate(authors) AS approx_authors",
    )


def approx_citation_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile citation counts per year and work type."""
    works = Corpus(spark, archive_dir).works(
        "publication_year", "type", "cited_by_count"
    )
    quantiles_sql = f"percentile_approx(cited_by_count, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        works.where("cited_by_count IS NOT NULL")
        .groupBy("publication_year", "type")
        .agg(expr("count(*) AS n_works"), expr(f"{quantiles_sql} AS marks"))
        .selectExpr(
            "* EXCEPT (marks)", "marks[0] AS p50", "marks[1] AS p90", "marks[2] AS p99"
        )
    )


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return every ``value`` in at least ``min_share`` of the rows, with its ``approx_count``.

    Each task builds a bounded-size Misra-Gries summary, and the summaries are merged (Agarwal et
    al., 2012). Counts are never overestimated, and are underestimated by at most ``min_share / 4``
    of the rows, so no value with a share below three quarters of ``min_share`` is returned.
    """
    n_counters = math.ceil(4 / min_share)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, n_rows = None, 0
        for batch in batches:
            n_rows += len(batch)
            batch_counts = pa.table(
                pc.value_counts(batch["value"]).flatten(), ["value", "count"]
            )
            combined = (
                pa.concat_tables([summary, batch_counts]) if summary else batch_counts
            )
            summary = combined.group_by("value", use_threads=False).aggregate(
                [("count", "sum")]
            )
            summary = summary.rename_columns({"count_sum": "count"}).select(
                ["value", "count"]
            )
            if len(summary) > n_counters:
                decrement = summary["count"].sort("descending")[n_counters]
                summary = summary.set_column(
                    1, "count", pc.subtract(summary["count"], decrement)
                )
                summary = summary.filter(pc.greater(summary["count"], 0))
        if n_rows:
            total_row = pa.table(
                {"value": [None], "count": [n_rows]}, schema=summary.schema
            )
            yield from pa.concat_tables([summary, total_row]).to_batches()

    summaries = (
        df.select("value")
        .dropna()
        .mapInArrow(summarise_partition, "value string, count bigint")
    )
    counts, metrics = stage_measured(
        summaries.groupBy("value").agg(expr("sum(count) AS approx_count")),
        n_rows="max(if(value IS NULL, approx_count, 0))",
    )
    min_count = (metrics["n_rows"] or 0) * (min_share - 1 / n_counters)
    return counts.where(f"value IS NOT NULL AND approx_count >= {min_count!r}D")


def approx_most_cited(
    spark: SparkSession, archive_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the work ids that make up at least ``min_share`` of all references, in one scan."""
    references = Corpus(spark, archive_dir).table("works_referenced_works")
    heavy_hitters = find_heavy_hitters(
        references.selectExpr("referenced_work_id AS value"), min_share
    )
    return heavy_hitters.withColumnRenamed("value", "referenced_work_id")


def _hashed_rows_sql(table_no: int, layout: TableLayout) -> str:
    values = [convert(f"cells.{field.name}", field.kind) for field in layout.fields]
    hashes = [f"if({value} IS NULL, NULL, xxhash64({value}))" for value in values]
    hashes += ["NULL"] * len(layout.unfilled)
    row_sql = f"struct({table_no} AS table_no, array({', '.join(hashes)}) AS hashes)"
    return f"transform({record_rows_sql(layout)}, cells -> {row_sql})"


def approx_column_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts per works table column, in one scan."""
    rows_sql = ", ".join(
        _hashed_rows_sql(table_no, layout)
        for table_no, layout in enumerate(WORKS.layouts)
    )
    profile = (
        Corpus(spark, archive_dir)
        .records(WORKS)
        .selectExpr(f"inline(concat({rows_sql}))")
        .selectExpr("table_no", "posexplode(hashes) AS (column_no, hash)")
        .groupBy("table_no", "column_no")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(hash IS NULL) AS n_nulls"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(hash, {_HLL_LG_CONFIG_K})) AS approx_distinct"
            ),
        )
    )
    column_metadata = create_literal_df(
        spark,
        [
            (table_no, column_no, layout.name, field.name)
            for table_no, layout in enumerate(WORKS.layouts)
            for column_no, field in enumerate(layout.columns)
        ],
        "table_no int, column_no int, table_name string, column_name string",
    )
    join_keys = ["table_no", "column_no"]
    return column_metadata.join(profile, join_keys, "left").drop(*join_keys).fillna(0)
