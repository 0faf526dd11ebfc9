"""Closures and rollups of the concept, publisher and institution hierarchies (possibly cyclic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.conversion import to_int
from bibliolake.functions.text import distinct_ids
from bibliolake.graph.paths import transitive_closure
from bibliolake.model.entities import INSTITUTIONS, PUBLISHERS
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage


def _build_ancestor_closure(units: DataFrame) -> DataFrame:
    """Pair each ``unit`` with every known ancestor (``head``) and with itself at 0 hops."""
    edges = units.selectExpr("unit AS source", "explode(parents) AS target")
    valid_edges = lookup(
        edges, units.selectExpr("unit AS target"), "target", "left_semi"
    )
    ancestors = transitive_closure(valid_edges).selectExpr(
        "source AS unit", "target AS head", "hops"
    )
    return ancestors.unionByName(units.selectExpr("unit", "unit AS head", "0 AS hops"))


def concept_ancestor_closure(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all ancestors of each concept, including those missing from its own ancestor list."""
    edges = (
        Corpus(spark, archive_dir).table("concepts_ancestors").toDF("source", "target")
    )
    return transitive_closure(edges).toDF("concept_id", "ancestor_id", "hops")


def publisher_group_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each publisher's root and depth, and the size and work count of its subtree.

    The root is null for a publisher whose parent chain leads into a cycle.
    """
    parent_id_sql = (
        "if(json_object_keys(parent_publisher) IS NULL, parent_publisher,"
        " get_json_object(parent_publisher, '$.id'))"
    )
    publishers = stage(
        Corpus(spark, archive_dir)
        .entities(
            PUBLISHERS,
            ["parent_publisher", "works_count"],
            parents=f"array({parent_id_sql})",
            works_count=to_int("works_count"),
        )
        .withColumnRenamed("publisher_id", "unit")
    )
    closure = _build_ancestor_closure(publishers)
    roots = publishers.selectExpr("unit AS head", "parents[0] AS parent").join(
        publishers.selectExpr("unit AS parent"), "parent", "left_anti"
    )
    group_totals = (
        closure.join(publishers, "unit")
        .groupBy(expr("head AS unit"))
        .agg(
            expr("count(*) AS group_size"),
            expr("coalesce(sum(works_count), 0) AS group_works"),
        )
    )
    return group_totals.join(
        lookup(closure, roots, "head", "left_semi"), "unit", "left"
    ).selectExpr(
        "unit AS publisher_id",
        "head AS root_id",
        "hops AS depth",
        "group_size",
        "group_works",
    )


def institution_lineage_output(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count each institution's own works and the distinct works across it and its descendants."""
    corpus = Corpus(spark, archive_dir)
    parent_links_sql = (
        "filter(associated_institutions, link -> link.relationship = 'parent')"
    )
    institutions = corpus.entities(
        INSTITUTIONS,
        ["associated_institutions"],
        parents=distinct_ids(f"{parent_links_sql}.id"),
    )
    closure = _build_ancestor_closure(
        stage(institutions.withColumnRenamed("institution_id", "unit"))
    )
    works = stage(corpus.works("institution_ids"))
    work_counts = (
        lookup(
            works.selectExpr("work_id", "explode(institution_ids) AS unit"),
            closure,
            "unit",
        )
        .groupBy("head")
        .agg(
            expr("count_if(hops = 0) AS n_own_works"),
            expr("count(DISTINCT work_id) AS n_lineage_works"),
        )
    )
    return (
        closure.groupBy("head")
        .agg(expr("count(*) AS n_units"))
        .join(work_counts, "head", "left")
        .fillna(0)
        .withColumnRenamed("head", "institution_id")
    )
