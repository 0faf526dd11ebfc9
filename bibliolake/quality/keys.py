"""Candidate key discovery for tables without a declared primary key."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from bibliolake.model.entities import ENTITIES, Entity, record_keys
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.unique_sets import find_minimal_unique_sets
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import stage, stage_measured
from bibliolake.sources.archive import Archive

UNKEYED_TABLES = [name for name, layout in LAYOUTS.items() if not layout.key]

_CANDIDATE_KEYS_SCHEMA = (
    "table_name string, key_columns string, n_columns int, n_null_keys bigint,"
    " n_distinct_rows bigint, n_rows bigint"
)


def find_candidate_keys(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find every minimal set of ``key_columns`` that uniquely identifies each typed table's rows.

    Exact duplicate rows count as one, and an empty table has no keys. ``n_null_keys`` counts the
    distinct rows with a null in a key column, which a primary key would not allow.
    """

    def find_table_keys(name: str) -> list[tuple]:
        row_counts = tables[name].groupBy(*LAYOUTS[name].header).count()
        distinct_df, metrics = stage_measured(
            row_counts, n_distinct="count(*)", n_rows="sum(count)"
        )
        if not metrics["n_distinct"]:
            return []
        keys = find_minimal_unique_sets(distinct_df.drop("count"))
        null_predicates = (
            " OR ".join(f"{column} IS NULL" for column in key) for key in keys
        )
        null_counts = distinct_df.select(
            *(count_if(expr(sql)) for sql in null_predicates)
        ).first()
        return [
            (
                name,
                ",".join(key),
                len(key),
                n_null,
                metrics["n_distinct"],
                metrics["n_rows"],
            )
            for key, n_null in zip(keys, null_counts)
        ]

    return create_literal_df(
        spark,
        chain.from_iterable(map_concurrently(spark, find_table_keys, tables)),
        _CANDIDATE_KEYS_SCHEMA,
    )


def discover_table_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find all candidate keys of the fifteen tables that have no primary key."""
    archive = Archive(spark, archive_dir)

    def build_unkeyed_tables(entity: Entity) -> list[tuple[str, DataFrame]]:
        layouts = [layout for layout in entity.layouts if layout.name in UNKEYED_TABLES]
        records = stage(archive.kept_records(entity, record_keys(layouts)))
        return [
            (layout.name, flatten_to_typed_rows(records, layout)) for layout in layouts
        ]

    entities = {ENTITIES[LAYOUTS[name].entity] for name in UNKEYED_TABLES}
    return find_candidate_keys(
        spark,
        dict(
            chain.from_iterable(map_concurrently(spark, build_unkeyed_tables, entities))
        ),
    )
