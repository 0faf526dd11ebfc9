"""Serve batch lookups by id from dedicated lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.entities import CONCEPTS, WORKS, Entity
from bibliolake.plans.table_rows import concept_link_rows, works_location_rows
from bibliolake.runtime.scratch import create_scratch_dir
from bibliolake.sinks.keyed_lookup import lookup_by_key, write_lookup_table
from bibliolake.sources.archive import Archive

_MIN_BUCKETS = 4

# This much archive data yields a few megabytes of lookup columns, the amount read to find one key.
_ARCHIVE_BYTES_PER_BUCKET = 64 << 20


def _n_buckets(archive: Archive, entity: Entity) -> int:
    return max(_MIN_BUCKETS, archive.size(entity) // _ARCHIVE_BYTES_PER_BUCKET)


def _get_lookup_requests(archive: Archive, key: str) -> DataFrame:
    return archive.lookup_keys().toDF("request_id", key).distinct()


def lookup_work_locations(
    spark: SparkSession, archive_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the three location tables keyed by work id, and look up the archived requests in them.

    `lookup_by_key` can serve later requests from the same ``output_dir``.
    """
    archive = Archive(spark, archive_dir)
    lookup_dir = f"{output_dir or create_scratch_dir(spark, 'lookup')}/work_locations"
    locations = works_location_rows(spark, archive_dir)
    write_lookup_table(
        locations, "work_id", lookup_dir, _n_buckets(archive, WORKS), ["table_name"]
    )
    results = lookup_by_key(spark, lookup_dir, _get_lookup_requests(archive, "work_id"))
    return results.selectExpr("request_id", *locations.columns)


def lookup_concept_links(
    spark: SparkSession, archive_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store concept links keyed by concept id, and look up the archived requests in them.

    A lookup returns the concept's ``ancestor`` links, its outgoing ``related_out`` links and its
    incoming ``related_in`` links. Related links are stored twice, once for each endpoint.
    """
    archive = Archive(spark, archive_dir)
    lookup_dir = f"{output_dir or create_scratch_dir(spark, 'lookup')}/concept_links"
    is_ancestor = "table_name = 'concepts_ancestors'"
    links = (
        concept_link_rows(spark, archive_dir)
        .selectExpr(
            f"""stack(2,
                concept_id, if({is_ancestor}, 'ancestor', 'related_out'), target_id,
                target_id, if({is_ancestor}, NULL, 'related_in'), concept_id
            ) AS (concept_id, kind, other_id)""",
            "score",
        )
        .where("kind IS NOT NULL")
    )
    write_lookup_table(
        links, "concept_id", lookup_dir, _n_buckets(archive, CONCEPTS), ["kind"]
    )
    results = lookup_by_key(
        spark, lookup_dir, _get_lookup_requests(archive, "concept_id")
    )
    return results.selectExpr("request_id", *links.columns)
