"""Reports on co-authorship, geographic collaboration and subject co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.analytics.output import get_work_countries
from bibliolake.functions.conversion import to_double
from bibliolake.functions.geo import great_circle_km
from bibliolake.graph.components import connected_components
from bibliolake.model.entities import INSTITUTIONS
from bibliolake.operators.pair_totals import aggregate_pair_totals
from bibliolake.operators.pairs import (
    generate_all_pairs,
    find_frequent_pairs,
    with_item_totals,
)
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage, stage_with_count


def coauthor_pairs(
    spark: SparkSession, archive_dir: str, min_works: int = 2
) -> DataFrame:
    """Return author pairs with at least ``min_works`` joint works, with no limit on team size.

    A work with k authors adds 1 / (k - 1) to the ``weight`` of each of its pairs (Newman, 2001).
    Works are pre-aggregated by author set, so each team's pairs are generated only once.
    """
    works = Corpus(spark, archive_dir).works("publication_year", "author_ids")
    teams = stage(
        works.where("size(author_ids) > 1")
        .groupBy(expr("sort_array(author_ids) AS items"))
        .agg(
            expr("min(work_id) AS group_id"),
            expr("count(*) AS n_works"),
            expr("min(publication_year) AS first_year"),
            expr("max(publication_year) AS last_year"),
        )
        .selectExpr("*", "n_works / (size(items) - 1) AS weight")
    )
    aggregations = {
        "n_works": "sum",
        "weight": "sum",
        "first_year": "min",
        "last_year": "max",
    }
    pairs = aggregate_pair_totals(teams, aggregations, f"n_works >= {min_works}")
    return pairs.toDF("author_a", "author_b", *aggregations)


def coauthor_components(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the co-authorship graph's connected components, labelled by minimum author id.

    Linking each author to one team member gives the same components as linking all pairs.
    """
    works = Corpus(spark, archive_dir).works("author_ids")
    edges = stage(
        works.selectExpr("array_min(author_ids) AS target", "author_ids")
        .selectExpr("explode(author_ids) AS source", "target")
        .distinct()
    )
    return (
        edges.selectExpr("source AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS author_id",
            "coalesce(component, node) AS component_id",
            "coalesce(size, 1) AS component_size",
        )
    )


def country_collaboration(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count joint works per country pair, with ``strength`` normalised by both countries' output.

    Works are pre-aggregated by country set before pairs are generated.
    """
    corpus = Corpus(spark, archive_dir)
    work_countries = get_work_countries(corpus, stage(corpus.works("institution_ids")))
    country_sets = stage(work_countries.groupBy(expr("countries AS items")).count())
    totals = (
        country_sets.selectExpr("explode(items) AS item", "count")
        .groupBy("item")
        .sum("count")
    )
    pair_counts = (
        generate_all_pairs(country_sets)
        .groupBy("item_a", "item_b")
        .agg(expr("sum(count) AS n_works"))
    )
    return with_item_totals(pair_counts, totals).selectExpr(
        "item_a AS country_a",
        "item_b AS country_b",
        "n_works",
        "n_works / sqrt(double(total_a) * total_b) AS strength",
    )


def collaboration_distance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the maximum and mean distance between each work's geolocated institutions."""
    corpus = Corpus(spark, archive_dir)
    coordinates = corpus.entities(
        INSTITUTIONS,
        ["geo"],
        latitude=to_double("geo.latitude"),
        longitude=to_double("geo.longitude"),
    ).where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    work_columns = ("work_id", "publication_year")
    works = corpus.works("publication_year", "institution_ids")
    work_institutions = stage(works.where("size(institution_ids) > 1")).selectExpr(
        *work_columns, "explode(institution_ids) AS institution_id"
    )
    work_locations = stage(
        lookup(work_institutions, coordinates, "institution_id")
        .groupBy(*work_columns)
        .agg(
            expr("count(*) AS n_located"),
            expr("collect_list(struct(latitude, longitude)) AS items"),
        )
    )
    return (
        generate_all_pairs(work_locations)
        .selectExpr(
            *work_columns, "n_located", f"{great_circle_km('item_a', 'item_b')} AS km"
        )
        .groupBy(*work_columns, "n_located")
        .agg(expr("max(km) AS max_km"), expr("avg(km) AS mean_km"))
    )


def mesh_cooccurrence(
    spark: SparkSession, archive_dir: str, min_works: int = 2
) -> DataFrame:
    """Count co-occurring MeSH headings; ``lift`` is the ratio of observed to expected count."""
    works = Corpus(spark, archive_dir).works("headings", "major_headings")
    indexed_works, n_indexed = stage_with_count(
        works.where("size(headings) > 0").toDF("group_id", "items", "major")
    )
    totals = indexed_works.selectExpr("explode(items) AS item").groupBy("item").count()
    both_major = "array_contains(major, item_a) AND array_contains(major, item_b)"
    pair_counts = (
        find_frequent_pairs(indexed_works, min_works)
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS n_works"), expr(f"count_if({both_major}) AS n_major"))
        .where(f"n_works >= {min_works}")
    )
    return with_item_totals(pair_counts, totals).selectExpr(
        "item_a AS descriptor_a",
        "item_b AS descriptor_b",
        "n_works",
        "n_major",
        f"n_works * {n_indexed}D / (double(total_a) * total_b) AS lift",
    )
