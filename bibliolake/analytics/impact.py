"""Citation metrics for works, authors and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import (
    Corpus,
    with_citation_counts,
    get_citation_edges,
    explode_references,
)
from bibliolake.operators.ranking import with_group_rank_stats
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage

# Author lists up to this size are copied onto each exploded reference row and shuffled with it.
MAX_SMALL_TEAM_SIZE = 32


def reconcile_citation_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each work's reported citation count with the count derived from reference lists."""
    works = stage(Corpus(spark, archive_dir).works("cited_by_count", "reference_ids"))
    reference_counts = (
        get_citation_edges(works).groupBy(expr("citing_id AS work_id")).count()
    )
    return (
        with_citation_counts(works)
        .join(reference_counts, "work_id", "left")
        .selectExpr(
            "work_id",
            "cited_by_count AS stated_count",
            "n_citations",
            "coalesce(count, 0) AS n_references",
            "cited_by_count - n_citations AS difference",
        )
    )


def author_citation_metrics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each author's work, citation and self-citation counts, h-index and i10-index.

    The h-index is derived from a histogram of citation counts to avoid sorting each author's works.
    """
    works = stage(Corpus(spark, archive_dir).works("author_ids", "reference_ids"))
    cumulative_works_sql = (
        "sum(count) OVER (PARTITION BY author_id ORDER BY n_citations DESC)"
    )
    metrics = (
        with_citation_counts(works)
        .selectExpr("explode(author_ids) AS author_id", "n_citations")
        .groupBy("author_id", "n_citations")
        .count()
        .selectExpr("*", f"least(n_citations, {cumulative_works_sql}) AS h")
        .groupBy("author_id")
        .agg(
            expr("sum(count) AS n_works"),
            expr("sum(count * n_citations) AS n_citations"),
            expr("max(h) AS h_index"),
            expr("sum(if(n_citations >= 10, count, 0)) AS i10_index"),
        )
    )
    return metrics.join(_count_self_citations(works), "author_id", "left").selectExpr(
        "author_id",
        "n_works",
        "n_citations",
        "coalesce(count, 0) AS n_self_citations",
        "h_index",
        "i10_index",
    )


def _count_self_citations(works: DataFrame) -> DataFrame:
    """Return the ``count`` of citations per author where they wrote both the citing and cited work.

    A large author list is shuffled once rather than once per reference, by joining it to the
    distinct author lists of the works it cites.
    """
    cited = works.selectExpr("work_id AS cited_id", "author_ids AS cited_author_ids")
    is_small_team = f"size(author_ids) <= {MAX_SMALL_TEAM_SIZE}"
    large_team_works = works.where(f"NOT {is_small_team}")
    small_team_citations = lookup(
        explode_references(works.where(is_small_team), "author_ids"), cited, "cited_id"
    )
    large_team_citations = (
        lookup(explode_references(large_team_works), cited, "cited_id")
        .groupBy("citing_id", "cited_author_ids")
        .count()
        .join(
            large_team_works.selectExpr("work_id AS citing_id", "author_ids"),
            "citing_id",
        )
    )
    shared_authors_sql = (
        "explode(array_intersect(author_ids, cited_author_ids)) AS author_id"
    )
    return (
        large_team_citations.selectExpr(shared_authors_sql, "count")
        .union(small_team_citations.selectExpr(shared_authors_sql, "1L"))
        .groupBy("author_id")
        .agg(expr("sum(count) AS count"))
    )


def source_two_year_citedness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the mean citations in each year to a source's works from the previous two years."""
    works = Corpus(spark, archive_dir).works(
        "source_id", "publication_year", "reference_ids"
    )
    works_with_year = stage(works.where("publication_year IS NOT NULL"))
    yearly_citations = (
        explode_references(works_with_year, "publication_year")
        .groupBy(expr("cited_id AS work_id"), expr("publication_year AS year"))
        .count()
    )
    next_years_sql = "array(try_add(publication_year, 1), try_add(publication_year, 2))"
    return (
        works_with_year.selectExpr(
            "work_id", "source_id", f"explode({next_years_sql}) AS year"
        )
        .where("source_id IS NOT NULL AND year IS NOT NULL")
        .join(yearly_citations, ["work_id", "year"], "left")
        .groupBy("source_id", "year")
        .agg(
            expr("count(*) AS n_works"), expr("coalesce(sum(count), 0) AS n_citations")
        )
        .selectExpr("*", "n_citations / n_works AS citedness")
    )


def source_citation_flows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count citations per source pair, with their mean age and share of the citing total."""
    works = Corpus(spark, archive_dir).works(
        "source_id", "publication_year", "reference_ids"
    )
    works_with_source = stage(works.where("source_id IS NOT NULL"))
    citing = explode_references(
        works_with_source, "source_id AS citing_source_id", "publication_year"
    )
    cited = works_with_source.selectExpr(
        "work_id AS cited_id",
        "source_id AS cited_source_id",
        "publication_year AS cited_year",
    )
    flows = stage(
        lookup(citing, cited, "cited_id")
        .groupBy("citing_source_id", "cited_source_id")
        .agg(
            expr("count(*) AS n_citations"),
            expr("avg(bigint(publication_year) - cited_year) AS mean_age"),
        )
    )
    totals = flows.groupBy("citing_source_id").agg(expr("sum(n_citations) AS n_made"))
    return lookup(flows, totals, "citing_source_id").selectExpr(
        "citing_source_id",
        "cited_source_id",
        "n_citations",
        "n_citations / n_made AS share",
        "mean_age",
    )


def normalized_citation_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Normalise and rank each work's reported citation count within its field and year cohort."""
    works = Corpus(spark, archive_dir).works_with_field(
        "publication_year", "cited_by_count"
    )
    cohort_keys = ["field_id", "publication_year"]
    return with_group_rank_stats(
        stage(works.dropna()), cohort_keys, "cited_by_count"
    ).selectExpr(
        "work_id",
        *cohort_keys,
        "cited_by_count",
        "group_size AS cohort_size",
        "try_divide(cited_by_count, group_mean) AS relative_citations",
        "n_below / group_size AS share_below",
    )


def citation_disruption(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the disruption index: 1 if a work is cited without its references, -1 if with them.

    For each citation, the reference lists of the citing and cited works are compared. Only the
    shorter list is shuffled per citation, so a long list is not copied once for each of its
    entries. Lists hold numeric surrogate keys, and a hash join attaches the longer list so that
    the copies of the shorter one are never sorted.
    """
    surrogate_key_sql = "monotonically_increasing_id() AS number"
    works = stage(
        Corpus(spark, archive_dir)
        .works("reference_ids")
        .selectExpr("*", surrogate_key_sql)
    )
    id_mapping = works.select("work_id", "number").hint("shuffle_hash")
    reference_lists = stage(
        lookup(
            explode_references(works, "number"),
            id_mapping.toDF("cited_id", "cited"),
            "cited_id",
        )
        .repartition("number")
        .groupBy(expr("number AS work_id"))
        .agg(expr("collect_list(cited) AS reference_ids"), expr("count(*) AS n_made"))
    )
    list_sizes = reference_lists.selectExpr(
        "work_id AS cited_id", "n_made AS n_made_by_cited"
    )
    edges = lookup(
        explode_references(reference_lists, "n_made"),
        list_sizes.hint("shuffle_hash"),
        "cited_id",
    ).selectExpr(
        "n_made < n_made_by_cited AS cites_longer",
        "if(n_made < n_made_by_cited, citing_id, cited_id) AS shorter_id",
        "if(n_made < n_made_by_cited, cited_id, citing_id) AS longer_id",
    )
    for side in ("shorter", "longer"):
        side_lists = (
            reference_lists.drop("n_made").toDF(f"{side}_id", side).hint("shuffle_hash")
        )
        cited_ids = explode_references(reference_lists).selectExpr(
            f"cited_id AS {side}_id"
        )
        edges = lookup(edges, side_lists, f"{side}_id", "left", keys_like=cited_ids)
    return (
        edges.selectExpr(
            "if(cites_longer, longer_id, shorter_id) AS number",
            "arrays_overlap(shorter, longer) AS together",
        )
        .groupBy("number")
        .agg(
            expr("count_if(together) AS n_with"),
            expr("count_if(NOT together) AS n_without"),
        )
        .join(id_mapping, "number")
        .select("work_id", "n_with", "n_without")
        .selectExpr("*", "(n_without - n_with) / (n_without + n_with) AS disruption")
    )
