"""Citation graph analysis: PageRank, similarity, community detection and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus, explode_references
from bibliolake.graph.communities import modularity_communities
from bibliolake.graph.labels import label_groups_by_min_node, with_node_ids
from bibliolake.graph.pagerank import pagerank
from bibliolake.graph.paths import find_nearest_origins
from bibliolake.operators.pairs import find_frequent_pairs, with_item_totals
from bibliolake.operators.similarity import find_similar_sets
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage


def _build_citation_graph(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Return the ``work_id`` to ``node`` mapping and the citation edges between those nodes."""
    works = stage(with_node_ids(corpus.works("reference_ids"), "work_id"))
    nodes = works.select("work_id", "node")
    targets = nodes.toDF("cited_id", "target")
    edges = lookup(explode_references(works, "node AS source"), targets, "cited_id")
    return nodes, edges.select("source", "target")


def citation_pagerank(
    spark: SparkSession, archive_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each work's PageRank, which weights a citation by the rank of the citing work."""
    nodes, edges = _build_citation_graph(Corpus(spark, archive_dir))
    return nodes.join(pagerank(nodes, stage(edges), iterations, damping), "node").drop(
        "node"
    )


def cocitation_pairs(
    spark: SparkSession, archive_dir: str, min_citing: int = 3
) -> DataFrame:
    """Return work pairs co-cited by at least ``min_citing`` works, with their cosine similarity."""
    works = stage(Corpus(spark, archive_dir).works("reference_ids"))
    citation_counts = (
        explode_references(works)
        .groupBy("cited_id")
        .count()
        .where(f"count >= {min_citing}")
    )
    frequently_cited = stage(
        citation_counts.join(works.selectExpr("work_id AS cited_id"), "cited_id")
    )
    reference_lists = stage(
        lookup(explode_references(works), frequently_cited, "cited_id", "left_semi")
        .groupBy(expr("citing_id AS group_id"))
        .agg(expr("collect_list(cited_id) AS items"))
    )
    pair_counts = (
        find_frequent_pairs(reference_lists, min_citing)
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS n_citing"))
        .where(f"n_citing >= {min_citing}")
    )
    return with_item_totals(pair_counts, frequently_cited).selectExpr(
        "item_a AS work_a",
        "item_b AS work_b",
        "n_citing",
        "n_citing / sqrt(double(total_a) * total_b) AS similarity",
    )


def bibliographic_coupling(
    spark: SparkSession, archive_dir: str, min_shared: int = 5, min_overlap: float = 0.5
) -> DataFrame:
    """Return all work pairs that share most of their references, including unresolved ones."""
    works = Corpus(spark, archive_dir).works("reference_ids").toDF("id", "items")
    coupled_pairs = find_similar_sets(works, min_shared, min_overlap)
    return coupled_pairs.toDF("work_a", "work_b", "n_shared", "overlap")


def retraction_propagation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return works with a citation path to a retracted work, and the hops to the nearest one."""
    works = stage(Corpus(spark, archive_dir).works("is_retracted", "reference_ids"))
    reversed_edges = explode_references(works).selectExpr(
        "cited_id AS source", "citing_id AS target"
    )
    retracted = works.where("is_retracted").selectExpr("work_id AS node")
    return find_nearest_origins(reversed_edges, retracted).toDF(
        "work_id", "hops", "retracted_id"
    )


def citation_communities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect communities in the citation graph and label each with its minimum work id."""
    nodes, edges = _build_citation_graph(Corpus(spark, archive_dir))
    labels = nodes.join(modularity_communities(edges), "node")
    communities = label_groups_by_min_node(
        labels.selectExpr("work_id AS node", "leader")
    )
    return communities.toDF("work_id", "community_id", "community_size")
