"""Internal consistency checks for a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.conversion import to_int
from bibliolake.functions.text import struct_of
from bibliolake.model.entities import (
    AUTHORS,
    CONCEPTS,
    ENTITIES,
    INSTITUTIONS,
    MIXED,
    SOURCES,
)
from bibliolake.operators.records import parse_records
from bibliolake.operators.skew import lookup
from bibliolake.operators.versions import drop_blank_ids
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.scratch import stage

# Per entity, the SQL for the array of ids that a work counts towards.
_CREDITED_IDS_SQL = {
    AUTHORS: "author_ids",
    INSTITUTIONS: "institution_ids",
    CONCEPTS: "concept_ids",
    SOURCES: "array_compact(array(source_id))",
}

_INVERSE_RELATIONSHIP_SQL = (
    "map('parent', 'child', 'child', 'parent', 'related', 'related')"
)


def reconcile_works_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare the stated and actual works counts of each author, institution, concept and source.

    Flattening copies stated counts without validating them. ``n_works`` counts the current works
    that reference the entity, and ``difference`` is the stated count minus ``n_works``.
    """
    corpus = Corpus(spark, archive_dir)
    id_structs = (
        struct_of({"entity": f"'{e.name}'", "ids": ids})
        for e, ids in _CREDITED_IDS_SQL.items()
    )
    actual_counts = (
        corpus.works("author_ids", "institution_ids", "concept_ids", "source_id")
        .selectExpr(f"inline(array({', '.join(id_structs)}))")
        .selectExpr("entity", "explode(ids) AS entity_id")
        .groupBy("entity", "entity_id")
        .count()
    )
    stated_counts = union_all(
        corpus.entities(
            entity, ["works_count"], stated_count=to_int("works_count")
        ).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.singular}_id AS entity_id",
            "stated_count",
        )
        for entity in _CREDITED_IDS_SQL
    )
    return (
        stated_counts.join(actual_counts, ["entity", "entity_id"], "left")
        .selectExpr(*stated_counts.columns, "coalesce(count, 0) AS n_works")
        .selectExpr("*", "stated_count - n_works AS difference")
    )


def audit_id_variants(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find ids that differ only in case or padding, which deduplication and joins do not match.

    Returns one row per variant, with its record count and the number of variants that share its
    normalized ``plain_id``.
    """
    lines = Corpus(spark, archive_dir).mixed_lines(ENTITIES.values())
    variants = stage(
        drop_blank_ids(parse_records(lines, MIXED))
        .groupBy("entity", expr("lower(trim(id)) AS plain_id"), expr("id AS entity_id"))
        .agg(expr("count(*) AS n_records"))
    )
    join_keys = ["entity", "plain_id"]
    variant_counts = variants.groupBy(*join_keys).agg(expr("count(*) AS n_spellings"))
    return lookup(variants, variant_counts.where("n_spellings > 1"), join_keys)


def audit_one_way_links(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find links between known institutions that have no reciprocal link.

    A parent should list its child, a child its parent, and related institutions each other.
    """
    institutions = stage(
        Corpus(spark, archive_dir).entities(
            INSTITUTIONS, ["associated_institutions"], links="associated_institutions"
        )
    )
    links = (
        institutions.selectExpr("institution_id", "inline(array_distinct(links))")
        .withColumnRenamed("id", "associated_institution_id")
        .selectExpr(
            "*", f"{_INVERSE_RELATIONSHIP_SQL}[relationship] AS missing_relationship"
        )
        .where("missing_relationship IS NOT NULL")
    )
    known_ids = institutions.selectExpr("institution_id AS associated_institution_id")
    reverse_links = links.selectExpr(
        "associated_institution_id AS institution_id",
        "institution_id AS associated_institution_id",
        "relationship AS missing_relationship",
    )
    resolved_links = lookup(links, known_ids, "associated_institution_id", "left_semi")
    return resolved_links.join(
        reverse_links, reverse_links.columns, "left_anti"
    ).select(*links.columns)
