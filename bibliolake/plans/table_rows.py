"""Expose the 31 tables as lazy DataFrames over an archive, for use without a warehouse.

Works keep every record, authors keep every record with an id, and the other entities are
deduplicated to the first record per id. Blank values and values that fail type conversion become
null. Tables with similar schemas are unioned and distinguished by ``table_name``; use
`Archive.table` to read a single table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bibliolake.functions.conversion import convert
from bibliolake.functions.text import quoted, struct_of
from bibliolake.model.entities import ENTITIES, OTHER_ENTITIES, record_keys
from bibliolake.model.layouts import LAYOUTS, TableLayout
from bibliolake.operators.unnest import record_rows_sql
from bibliolake.runtime.frames import union_all
from bibliolake.sources.archive import Archive


def _union_entity_tables(
    archive: Archive, tables: Sequence[str], *leading_aliases: str
) -> DataFrame:
    """Union one entity's tables in one scan, renaming their first columns to ``leading_aliases``."""
    layouts = [LAYOUTS[name] for name in tables]

    def get_fields_by_name(layout: TableLayout):
        return dict(
            zip(
                [*leading_aliases, *layout.header[len(leading_aliases) :]],
                layout.fields,
            )
        )

    column_types = {
        name: f.kind
        for layout in layouts
        for name, f in get_fields_by_name(layout).items()
    }

    def labelled_rows_sql(layout: TableLayout) -> str:
        column_exprs = {
            "table_name": quoted(layout.name),
            **dict.fromkeys(column_types, "CAST(NULL AS STRING)"),
        }
        column_exprs |= {
            name: f"cells.{field.name}"
            for name, field in get_fields_by_name(layout).items()
        }
        return (
            f"transform({record_rows_sql(layout)}, cells -> {struct_of(column_exprs)})"
        )

    records_df = archive.kept_records(ENTITIES[layouts[0].entity], record_keys(layouts))
    exploded_df = records_df.selectExpr(
        f"inline(concat({', '.join(map(labelled_rows_sql, layouts))}))"
    )
    cast_exprs = [
        f"{convert(name, kind)} AS {name}" for name, kind in column_types.items()
    ]
    return exploded_df.selectExpr("table_name", *cast_exprs)


def _union_across_entities(archive: Archive, suffix: str) -> DataFrame:
    return union_all(
        _union_entity_tables(archive, [f"{entity.name}_{suffix}"], "entity_id")
        for entity in OTHER_ENTITIES
    )


def works_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per works record, including duplicates and records without an id."""
    return Archive(spark, archive_dir).table("works")


def works_location_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each work's primary, listed and best open access locations that have a source."""
    tables = ["works_primary_locations", "works_locations", "works_best_oa_locations"]
    return _union_entity_tables(Archive(spark, archive_dir), tables)


def works_authorship_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per work, author and institution (null if the author has none)."""
    return Archive(spark, archive_dir).table("works_authorships")


def works_biblio_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the volume, issue and pages of each work, as strings."""
    return Archive(spark, archive_dir).table("works_biblio")


def works_concept_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the concept tags of each work with their scores."""
    return Archive(spark, archive_dir).table("works_concepts")


def works_id_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the external identifiers of each work, without normalization."""
    return Archive(spark, archive_dir).table("works_ids")


def works_mesh_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the Medical Subject Headings (MeSH) of each work."""
    return Archive(spark, archive_dir).table("works_mesh")


def works_open_access_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the open access status of each work, including closed works."""
    return Archive(spark, archive_dir).table("works_open_access")


def works_link_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return links from works to their referenced and related works, as listed in the records."""
    tables = ["works_referenced_works", "works_related_works"]
    return _union_entity_tables(
        Archive(spark, archive_dir), tables, "work_id", "target_id"
    )


def author_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per author record with an id, keeping all versions of each author."""
    return Archive(spark, archive_dir).table("authors")


def concept_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per concept."""
    return Archive(spark, archive_dir).table("concepts")


def concept_link_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return links from concepts to their ancestors and, with a score, to related concepts."""
    tables = ["concepts_ancestors", "concepts_related_concepts"]
    return _union_entity_tables(
        Archive(spark, archive_dir), tables, "concept_id", "target_id"
    )


def institution_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per institution."""
    return Archive(spark, archive_dir).table("institutions")


def institution_geo_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the location and coordinates of each institution."""
    return Archive(spark, archive_dir).table("institutions_geo")


def institution_association_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return links between institutions, read from the correct key or its legacy misspelling."""
    return Archive(spark, archive_dir).table("institutions_associated_institutions")


def publisher_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per publisher, with an object-valued parent serialized as compact JSON."""
    return Archive(spark, archive_dir).table("publishers")


def source_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per journal, repository or other source."""
    return Archive(spark, archive_dir).table("sources")


def entity_id_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the external identifiers of all entities except works, with missing columns as null."""
    identifiers_df = _union_across_entities(Archive(spark, archive_dir), "ids")
    return identifiers_df.selectExpr("* EXCEPT (mag)", "mag")


def entity_yearly_count_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the yearly counts reported in the snapshot for all entities except works."""
    return _union_across_entities(Archive(spark, archive_dir), "counts_by_year")
