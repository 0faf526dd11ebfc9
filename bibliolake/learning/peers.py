"""Cluster institutions by the distribution of their works across fields."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from bibliolake.analytics.corpus import Corpus
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage, stage_with_count


def build_field_profiles(corpus: Corpus, min_works: int) -> DataFrame:
    """Return ``n_works`` and ``shares`` by field for each institution with at least ``min_works``.

    Only works that have a field are counted. ``shares`` lists the non-zero fields by index, and
    ``features`` holds the same values as a sparse vector.
    """
    counts = stage(
        corpus.works_with_field("institution_ids")
        .where("field_id IS NOT NULL")
        .selectExpr("explode(institution_ids) AS institution_id", "field_id")
        .groupBy("institution_id", "field_id")
        .count()
    )
    field_index, n_fields = stage_with_count(
        counts.select("field_id")
        .distinct()
        .selectExpr("*", "row_number() OVER (ORDER BY field_id) - 1 AS field_no")
    )
    # Spark has no built-in function to create a sparse vector, but can parse one from JSON.
    vector_fields = f"0 AS type, {n_fields} AS size, shares.field_no AS indices, shares.share AS `values`"
    vector_struct = from_json(
        expr(f"to_json(struct(struct({vector_fields}) AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    return (
        lookup(counts, field_index, "field_id")
        .groupBy("institution_id")
        .agg(
            expr("sum(count) AS n_works"),
            expr("sort_array(collect_list(struct(field_no, count))) AS counts"),
        )
        .where(f"n_works >= {min_works}")
        .selectExpr(
            "institution_id",
            "n_works",
            "transform(counts, it -> struct(it.field_no, it.count / n_works AS share)) AS shares",
        )
        .withColumn("features", vector_struct["vector"])
    )


def cluster_institutions(
    spark: SparkSession,
    archive_dir: str,
    n_clusters: int = 12,
    min_works: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each institution's k-means cluster and its squared distance to the centroid."""
    profiles, n_profiles = stage_with_count(
        build_field_profiles(Corpus(spark, archive_dir), min_works)
    )
    if n_profiles:
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=n_clusters, seed=seed, solver="row", predictionCol="cluster_no"
        )
        clustered = k_means.fit(profiles).transform(profiles)
    else:
        clustered = profiles.selectExpr("*", "0 AS cluster_no")

    # Recompute centroids: the model's lag one iteration behind its assignments until convergence.
    institution_cols = ["institution_id", "n_works", "cluster_no"]
    shares = stage(
        clustered.selectExpr(
            *institution_cols, "posexplode(shares) AS (place, it)"
        ).selectExpr(*institution_cols, "place = 0 AS is_first", "it.*")
    )
    cluster_window = "OVER (PARTITION BY cluster_no)"
    centroids = (
        shares.groupBy("cluster_no", "field_no")
        .agg(expr("sum(share) AS total"), expr("count_if(is_first) AS n_members"))
        .selectExpr(
            "cluster_no", "field_no", f"total / sum(n_members) {cluster_window} AS mean"
        )
        .selectExpr("*", f"sum(mean * mean) {cluster_window} AS squared_length")
    )
    missing_fields_term = "greatest(max(squared_length) - sum(mean * mean), 0)"
    return (
        lookup(shares, centroids, ["cluster_no", "field_no"])
        .groupBy(*institution_cols)
        .agg(
            expr(
                f"sum(pow(share - mean, 2)) + {missing_fields_term} AS squared_distance"
            )
        )
    )
