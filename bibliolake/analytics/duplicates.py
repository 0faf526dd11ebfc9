"""Detect duplicate works: different work ids that refer to the same publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.graph.components import connected_components
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage

# Lowercase the DOI and strip its resolver prefix and trailing spaces.
_NORMALIZED_DOI_SQL = (
    "if(contains(doi, '10.'), lower(rtrim(substring(doi, instr(doi, '10.')))), NULL)"
)


def duplicate_work_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster works linked by a shared DOI, MAG id or PubMed id, labelled by minimum work id.

    Each work is linked only to the minimum work id with the same identifier, so the edge count
    stays linear rather than quadratic when millions of works share a placeholder value.
    """
    works = Corpus(spark, archive_dir).works("doi", "mag", "pmid")
    unpivot_sql = f"stack(3, 'doi', {_NORMALIZED_DOI_SQL}, 'mag', string(mag), 'pmid', pmid) AS (kind, value)"
    identifiers = stage(
        works.selectExpr("work_id AS source", unpivot_sql).where("value IS NOT NULL")
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(expr("min(source) AS target"), expr("count(*) AS n_holders"))
        .where("n_holders > 1")
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"])
    return connected_components(edges).toDF("work_id", "cluster_id", "cluster_size")
