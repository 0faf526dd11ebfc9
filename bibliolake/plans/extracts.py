"""Per-country table extracts, containing each country's works and the entities they reference.

A work belongs to the countries of the institutions in its authorships. Each table is written once,
partitioned as ``<table>/extract=<country code>/``, so each extract can be read or shared on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bibliolake.model.entities import (
    AUTHORS,
    CONCEPTS,
    INSTITUTIONS,
    SOURCES,
    WORKS,
    Entity,
)
from bibliolake.model.layouts import LAYOUTS, FOREIGN_KEYS, TableLayout
from bibliolake.operators.skew import KeySalter, lookup
from bibliolake.quality.inventory import part_inventory
from bibliolake.runtime.frames import estimate_input_bytes, union_all
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import read_parquet, stage
from bibliolake.runtime.storage import Storage
from bibliolake.sinks.warehouse import Warehouse

EXTRACTED_ENTITIES = (WORKS, AUTHORS, INSTITUTIONS, SOURCES, CONCEPTS)

_EXTRACT_LAYOUTS = [
    layout for entity in EXTRACTED_ENTITIES for layout in entity.layouts
]

# Small enough for a task to sort in memory, even after rows are replicated for a few countries.
_STORED_BYTES_PER_TASK = 8 << 20


def write_country_extracts(
    spark: SparkSession, namespace: str, output_dir: str
) -> None:
    """Overwrite the extracts in ``output_dir`` using the namespace's current tables.

    An extract contains all rows of its works, and all rows of the authors, institutions, sources
    and concepts they reference, including those from other countries. Duplicate rows are preserved,
    and references are not followed transitively. A large country's rows are written by many tasks.
    Each row is shuffled once, to join it to its countries, and is exploded per country only in the
    task that writes it.
    """
    warehouse = Warehouse(spark, namespace)
    storage = Storage(spark, warehouse.location)
    institutions = warehouse.table("institutions").selectExpr(
        "id AS institution_id", "country_code"
    )
    affiliations = (
        warehouse.table("works_authorships")
        .select("work_id", "institution_id")
        .dropna()
    )
    work_countries = stage(
        lookup(
            affiliations,
            institutions.where("country_code != ''").distinct(),
            "institution_id",
        )
        .groupBy("work_id")
        .agg(expr("collect_set(country_code) AS extracts"))
    )

    def get_entity_countries(entity: Entity) -> DataFrame:
        if entity is WORKS:
            return work_countries
        referenced_ids = union_all(
            warehouse.table(layout.name).selectExpr("work_id", f"{column} AS id")
            for layout in WORKS.layouts
            for column, target in FOREIGN_KEYS.get(layout.name, {}).items()
            if target == entity.name
        )
        return stage(
            lookup(referenced_ids.dropna(), work_countries, "work_id")
            .selectExpr("id", "explode(extracts) AS extract")
            .groupBy("id")
            .agg(expr("collect_set(extract) AS extracts"))
        )

    country_dfs = map_concurrently(spark, get_entity_countries, EXTRACTED_ENTITIES)
    countries_by_entity = {
        entity.name: df for entity, df in zip(EXTRACTED_ENTITIES, country_dfs)
    }

    def write_table(layout: TableLayout) -> None:
        df = warehouse.table(layout.name)
        parent_column = layout.parent_column
        countries = countries_by_entity[layout.entity].toDF(parent_column, "extracts")
        n_bytes = storage.size(
            f"{warehouse.location}/{layout.name}"
        ) + estimate_input_bytes(countries)
        salter = KeySalter(df, [parent_column])
        n_partitions = n_bytes // _STORED_BYTES_PER_TASK + 1
        join_keys = salter.join_keys
        (
            salter.spread(df)
            .repartition(n_partitions, *join_keys)
            .join(
                salter.copied(countries)
                .repartition(n_partitions, *join_keys)
                .hint("merge"),
                join_keys,
            )
            .selectExpr(
                *(field.name for field in layout.columns),
                "explode(extracts) AS extract",
            )
            .write.mode("overwrite")
            .options(partitionOverwriteMode="static", compression="zstd")
            .parquet(f"{output_dir}/{layout.name}", partitionBy="extract")
        )

    map_concurrently(spark, write_table, _EXTRACT_LAYOUTS)


def read_extract(
    spark: SparkSession, output_dir: str, country_code: str, table: str
) -> DataFrame:
    """Read one table of a country's extract. Partition pruning skips other countries' files."""
    df = _read_all_extracts(spark, output_dir, LAYOUTS[table])
    return df.where(col("extract") == country_code).drop("extract")


def extract_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count rows, parent ids and text characters per country and table, including empty tables."""
    dfs = map_concurrently(
        spark,
        lambda layout: _read_all_extracts(spark, output_dir, layout),
        _EXTRACT_LAYOUTS,
    )
    tables = {layout.name: df for layout, df in zip(_EXTRACT_LAYOUTS, dfs)}
    countries = tables["works_authorships"].select("extract").distinct()
    return part_inventory(tables, countries).selectExpr(
        "extract AS country_code", "table_name", "n_rows", "n_parents", "text_chars"
    )


def _read_all_extracts(
    spark: SparkSession, output_dir: str, layout: TableLayout
) -> DataFrame:
    return read_parquet(
        spark, f"{layout.schema}, extract string", f"{output_dir}/{layout.name}"
    )
