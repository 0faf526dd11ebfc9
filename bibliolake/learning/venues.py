"""Publication venue recommendations for authors.

Each author is assigned a main topic: the concept with the largest fractional authorship share,
weighted towards concepts with enough works to rank sources reliably. Sources are ranked by their
work count in that topic, falling back to their overall work count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.operators.ranking import top_n_by_count, top_n_per_group
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage, stage_measured

# Smoothing prior: a concept with this many works gets half weight when choosing the main topic.
_PRIOR_WORKS = 200

# Sentinel topic that covers all works. Safe because no concept has an empty id.
_WILDCARD_TOPIC = "''"


def _get_top_topics(works: DataFrame) -> DataFrame:
    """Return each author's main topic, summing decimals so ties do not depend on row order."""
    work_topics = works.selectExpr("author_ids", "explode(concept_ids) AS topic")
    interests = (
        work_topics.selectExpr(
            "*", "CAST(1 / size(author_ids) AS decimal(7, 6)) AS part"
        )
        .selectExpr("topic", "part", "explode(author_ids) AS author_id")
        .groupBy("author_id", "topic")
        .agg(expr("sum(part) AS interest"))
    )
    score_sql = f"double(interest) * count / (count + {_PRIOR_WORKS})"
    return (
        lookup(
            interests,
            work_topics.groupBy("topic").count(),
            "topic",
            keys_like=work_topics,
        )
        .groupBy("author_id")
        .agg(expr(f"max_by(topic, ({score_sql}, topic)) AS main_topic"))
    )


def suggest_sources(works: DataFrame, n_suggestions: int) -> DataFrame:
    """Return the top sources each author has not published in, with their rank in ``place``.

    ``works`` must have a ``source_id``, non-empty ``author_ids`` and possibly empty
    ``concept_ids``. An author who has used n sources only needs the top n + ``n_suggestions``
    candidates per topic, which avoids a cross join of authors and sources.

    Spark estimates the size of exploded arrays from the compressed source table and would collect
    them on the driver for a broadcast. Joins that scale with the number of authors are therefore
    hinted as sort-merge joins.
    """
    used_sources = works.selectExpr(
        "explode(author_ids) AS author_id", "source_id"
    ).distinct()
    authors, metrics = stage_measured(
        used_sources.groupBy("author_id")
        .agg(expr(f"int(count(*)) + {n_suggestions} AS depth"))
        .join(_get_top_topics(works).hint("merge"), "author_id", "left"),
        depth="coalesce(max(depth), 0)",
    )
    counts = stage(
        works.selectExpr(
            "source_id",
            f"explode(array_append(concept_ids, {_WILDCARD_TOPIC})) AS topic",
        )
        .groupBy("topic", "source_id")
        .count()
    )
    rankings = top_n_by_count(
        counts.hint("merge"), "topic", "source_id", metrics["depth"]
    )
    candidate_ranks = authors.selectExpr(
        "author_id",
        "depth",
        f"posexplode(array(main_topic, {_WILDCARD_TOPIC})) AS (tier, topic)",
    ).selectExpr("author_id", "tier", "topic", "explode(sequence(1, depth)) AS place")
    unused_sources = (
        lookup(candidate_ranks, rankings.hint("merge"), ["topic", "place"])
        .groupBy(*used_sources.columns)
        .agg(expr("min(shiftleft(bigint(tier), 32) + place) AS standing"))
        .join(used_sources.hint("merge"), used_sources.columns, "left_anti")
    )
    top_sources = top_n_per_group(
        unused_sources, ["author_id"], "standing", n_suggestions
    )
    return top_sources.select("author_id", "place", "source_id")


def recommend_sources(
    spark: SparkSession,
    archive_dir: str,
    before_year: int = 2021,
    n_suggestions: int = 5,
) -> DataFrame:
    """Recommend sources from works before ``before_year``, leaving later works for evaluation."""
    works = Corpus(spark, archive_dir).works(
        "publication_year", "source_id", "author_ids", "concept_ids"
    )
    train_filter = f"publication_year < {before_year} AND source_id IS NOT NULL AND size(author_ids) > 0"
    return suggest_sources(stage(works.where(train_filter)), n_suggestions)
