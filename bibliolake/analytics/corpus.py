"""Deduplicated, typed view of an archive, shared by reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.functions.conversion import to_bigint, to_boolean, to_double, to_int
from bibliolake.functions.text import (
    distinct_ids,
    non_blank,
    coalesce_empty_array,
    struct_of,
)
from bibliolake.model.entities import AUTHORS, CONCEPTS, WORKS, Entity
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.skew import lookup
from bibliolake.operators.unnest import record_rows_sql
from bibliolake.operators.versions import (
    REVISION,
    get_latest_records,
    get_first_records,
    max_row_per_key,
    drop_blank_ids,
)
from bibliolake.runtime.scratch import stage
from bibliolake.sources.archive import Archive

_AFFILIATIONS_SQL = record_rows_sql(
    LAYOUTS["works_authorships"], ["author_id", "institution_id"]
)
_MAJOR_MESH_SQL = f"filter(mesh, heading -> {to_boolean('heading.is_major_topic')})"
_RANKED_TAG_SQL = struct_of({"rank": f"-{to_double('tag.score')}", "id": "tag.id"})

# Maps each work field to its top-level source key and the SQL expression that derives it.
WORK_FIELDS = {
    "title": ("title", non_blank("title")),
    "type": ("type", non_blank("type")),
    "doi": ("doi", non_blank("doi")),
    "mag": ("ids", to_bigint("ids.mag")),
    "pmid": ("ids", non_blank("ids.pmid")),
    "publication_year": ("publication_year", to_int("publication_year")),
    "cited_by_count": ("cited_by_count", to_int("cited_by_count")),
    "is_retracted": ("is_retracted", to_boolean("is_retracted")),
    "source_id": ("primary_location", non_blank("primary_location.source.id")),
    "is_oa": ("open_access", to_boolean("open_access.is_oa")),
    "oa_status": ("open_access", non_blank("open_access.oa_status")),
    "authorships": ("authorships", coalesce_empty_array("authorships")),
    "author_ids": ("authorships", distinct_ids("authorships.author.id")),
    "affiliations": ("authorships", f"array_distinct({_AFFILIATIONS_SQL})"),
    "institution_ids": (
        "authorships",
        distinct_ids(f"{_AFFILIATIONS_SQL}.institution_id"),
    ),
    "concept_ids": ("concepts", distinct_ids("concepts.id")),
    "ranked_concepts": (
        "concepts",
        f"filter(transform(concepts, tag -> {_RANKED_TAG_SQL}), tag -> tag.rank IS NOT NULL)",
    ),
    "headings": ("mesh", distinct_ids("mesh.descriptor_ui")),
    "major_headings": ("mesh", distinct_ids(f"{_MAJOR_MESH_SQL}.descriptor_ui")),
    "reference_ids": (
        "referenced_works",
        f"array_remove({distinct_ids('referenced_works')}, id)",
    ),
    "n_listed_references": (
        "referenced_works",
        f"size({coalesce_empty_array('referenced_works')})",
    ),
}


def get_required_work_keys(fields: Sequence[str]) -> list[str]:
    """Return the top-level keys that `work_versions` needs to derive ``fields``."""
    return ["updated_date", *(WORK_FIELDS[field][0] for field in fields)]


def work_versions(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``work_id``, ``revision`` and the given `WORK_FIELDS` from each record with an id."""
    columns = (f"{WORK_FIELDS[field][1]} AS {field}" for field in fields)
    return drop_blank_ids(records).selectExpr(
        "id AS work_id", f"{REVISION} AS revision", *columns
    )


class Corpus(Archive):
    """An archive deduplicated by id. Only the requested keys are parsed and shuffled."""

    def work_versions(self, *fields: str) -> DataFrame:
        return work_versions(
            self.records(WORKS, get_required_work_keys(fields)), fields
        )

    def works(self, *fields: str) -> DataFrame:
        """Return ``work_id`` and the given `WORK_FIELDS` from each work's latest record."""
        latest = max_row_per_key(self.work_versions(*fields), ["work_id"], "revision")
        return latest.drop("revision")

    def entities(
        self, entity: Entity, keys: Sequence[str], **columns: str
    ) -> DataFrame:
        """Return each id (e.g. ``source_id``) with SQL ``columns`` over the top-level ``keys``."""
        column_exprs = [f"{sql} AS {name}" for name, sql in columns.items()]
        if entity is AUTHORS:
            deduplicated = get_latest_records(
                self.records(entity, [*keys, "updated_date"]), *column_exprs
            )
        else:
            records = self.records(entity, keys)
            deduplicated = get_first_records(
                records.selectExpr("id", "file_path", "line_no", *column_exprs)
            )
        return deduplicated.selectExpr(f"id AS {entity.singular}_id", *columns)

    def texts(self, entity: Entity, **keys: str) -> DataFrame:
        """Return each id with the text of the top-level keys, passed as ``alias=key``."""
        columns = {name: non_blank(key) for name, key in keys.items()}
        return self.entities(entity, list(keys.values()), **columns)

    def works_with_field(self, *fields: str) -> DataFrame:
        """Return `works` plus ``field_id``, the highest-scoring top-level concept or null."""
        works = stage(self.works(*fields, "ranked_concepts"))
        concept_levels = self.entities(CONCEPTS, ["level"], level=to_int("level"))
        top_level_concepts = concept_levels.where("level = 0").selectExpr(
            "concept_id AS id"
        )
        work_concepts = works.selectExpr("work_id", "inline(ranked_concepts)")
        primary_concepts = (
            lookup(work_concepts, top_level_concepts, "id", "left_semi")
            .groupBy("work_id")
            .agg(expr("min(struct(rank, id)).id AS field_id"))
        )
        return works.drop("ranked_concepts").join(primary_concepts, "work_id", "left")


def explode_references(works: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``reference_ids`` into ``citing_id``, ``cited_id`` rows, keeping unresolved ids."""
    return works.selectExpr(
        "work_id AS citing_id", *extra_columns, "explode(reference_ids) AS cited_id"
    )


def get_citation_edges(works: DataFrame) -> DataFrame:
    """Return the references whose cited work is in ``works``. Scans ``works`` twice."""
    known_ids = works.selectExpr("work_id AS cited_id")
    return lookup(explode_references(works), known_ids, "cited_id", "left_semi")


def with_citation_counts(works: DataFrame) -> DataFrame:
    """Add ``n_citations``, aggregating before the join to avoid skew from highly cited works."""
    citation_counts = (
        explode_references(works).groupBy(expr("cited_id AS work_id")).count()
    )
    joined = works.join(citation_counts, "work_id", "left")
    return joined.selectExpr(*works.columns, "coalesce(count, 0) AS n_citations")
