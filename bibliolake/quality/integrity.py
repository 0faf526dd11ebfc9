"""Audits of primary key and foreign key constraints, which are not enforced on load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.functions.conversion import to_int
from bibliolake.functions.text import quoted, struct_of
from bibliolake.model.entities import ENTITIES, Entity, record_keys
from bibliolake.model.layouts import LAYOUTS, TableLayout
from bibliolake.operators.unnest import record_rows_sql
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.sources.archive import Archive

# Each entry is (table, foreign key column, referenced entity).
FOREIGN_KEY_CHECKS = (
    ("works_referenced_works", "referenced_work_id", "works"),
    ("works_related_works", "related_work_id", "works"),
    ("works_authorships", "author_id", "authors"),
    ("works_authorships", "institution_id", "institutions"),
    ("authors", "last_known_institution", "institutions"),
    (
        "institutions_associated_institutions",
        "associated_institution_id",
        "institutions",
    ),
    ("works_concepts", "concept_id", "concepts"),
    ("concepts_ancestors", "ancestor_id", "concepts"),
    ("works_locations", "source_id", "sources"),
)


def _record_keys_sql(layout: TableLayout) -> str:
    has_year = "year" in layout.key
    year_sql = to_int("cells.year") if has_year else "CAST(NULL AS INT)"
    key_struct = struct_of({"table_name": quoted(layout.name), "year": year_sql})
    keys_sql = (
        f"transform({record_rows_sql(layout, layout.key)}, cells -> {key_struct})"
    )
    return (
        f"filter({keys_sql}, found -> found.year IS NOT NULL)" if has_year else keys_sql
    )


def audit_repeated_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find duplicate key values that would violate the sixteen primary keys if enforced."""
    archive = Archive(spark, archive_dir)

    def extract_keys(entity: Entity) -> DataFrame:
        keyed_layouts = [layout for layout in entity.layouts if layout.key]
        records = archive.kept_records(
            entity, [t.source for t in keyed_layouts if t.source]
        )
        keys_sql = f"concat({', '.join(map(_record_keys_sql, keyed_layouts))})"
        return records.where("id != ''").selectExpr(
            "id AS entity_id", f"inline({keys_sql})"
        )

    return (
        union_all(
            extract_keys(entity)
            for entity in ENTITIES.values()
            if entity.layouts[0].key
        )
        .groupBy("table_name", "entity_id", "year")
        .agg(expr("count(*) AS n_rows"))
        .where("n_rows > 1")
    )


def _extract_id_references(archive: Archive, entity: Entity) -> DataFrame:
    """Return the ids that an entity's records reference, plus their own with a null ``link_no``."""

    def reference_sql(target: str, target_id: str, link_no: object) -> str:
        return struct_of(
            {"target": quoted(target), "id": target_id, "link_no": f"int({link_no})"}
        )

    foreign_keys = [
        (link_no, LAYOUTS[table], column, target)
        for link_no, (table, column, target) in enumerate(FOREIGN_KEY_CHECKS)
        if LAYOUTS[table].entity == entity.name
    ]
    array_exprs = [f"array({reference_sql(entity.name, 'id', 'NULL')})"] + [
        f"transform({record_rows_sql(layout, [column])},"
        f" cells -> {reference_sql(target, f'cells.{column}', link_no)})"
        for link_no, layout, column, target in foreign_keys
    ]
    records = archive.kept_records(
        entity, record_keys(layout for _, layout, _, _ in foreign_keys)
    )
    return records.selectExpr(f"inline(concat({', '.join(array_exprs)}))").where(
        "id != ''"
    )


def audit_dangling_references(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the references, dangling references and distinct missing ids per foreign key column.

    A single aggregation by id over references and records replaces nine joins, so each entity is
    read once and references to a hot key are partially aggregated before the shuffle.
    """
    archive = Archive(spark, archive_dir)
    target_entities = dict.fromkeys(target for _, _, target in FOREIGN_KEY_CHECKS)
    counts_sql = ", ".join(
        f"count_if(link_no = {link_no})" for link_no in range(len(FOREIGN_KEY_CHECKS))
    )
    totals = (
        union_all(
            _extract_id_references(archive, ENTITIES[name]) for name in target_entities
        )
        .groupBy("target", "id")
        .agg(
            expr("every(link_no IS NOT NULL) AS is_missing"),
            expr(f"array({counts_sql}) AS uses"),
        )
        .selectExpr("is_missing", "posexplode(uses) AS (link_no, n_uses)")
        .groupBy("link_no")
        .agg(
            expr("sum(n_uses) AS n_links"),
            expr("sum(if(is_missing, n_uses, 0)) AS n_dangling"),
            expr("count_if(is_missing AND n_uses > 0) AS n_missing_ids"),
        )
    )
    foreign_keys_df = create_literal_df(
        spark,
        [
            (link_no, table, column)
            for link_no, (table, column, _) in enumerate(FOREIGN_KEY_CHECKS)
        ],
        "link_no int, table_name string, column_name string",
    )
    return foreign_keys_df.join(totals, "link_no", "left").fillna(0).drop("link_no")
