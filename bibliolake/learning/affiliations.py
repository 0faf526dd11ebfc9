"""Link raw affiliation strings to institutions.

The model is a table of unigrams and bigrams (the ``clue`` column), each weighted by how strongly
it predicts an institution. A string is assigned to the institution with the highest total weight.
An n-gram is kept only for institutions with a minimum share of its occurrences. This filters out
generic words such as "department" and limits the join fan-out to a few institutions per n-gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.names import with_bigrams, words
from bibliolake.functions.text import distinct_ids, coalesce_empty_array
from bibliolake.learning.holdout import IS_HELD_OUT
from bibliolake.model.entities import INSTITUTIONS
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage


def _extract_ngrams(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    return texts.selectExpr(
        *passthrough_cols, f"explode(array({words('text')})) AS words"
    ).selectExpr(*passthrough_cols, f"explode({with_bigrams('words')}) AS clue")


def get_registered_names(corpus: Corpus) -> DataFrame:
    """Build a "name, city" affiliation string for each name variant in the institution records."""

    def parse_json_array(column: str) -> str:
        return coalesce_empty_array(f"from_json({column}, 'array<string>')")

    alias_cols = [
        "display_name_alternatives",
        "display_name_acroynyms",
        "display_name_acronyms",
    ]
    initials = (
        f"array_join(transform({words('display_name')}, word -> left(word, 1)), '')"
    )
    names = f"concat(array(display_name, {initials}), {', '.join(map(parse_json_array, alias_cols))})"
    return (
        corpus.entities(
            INSTITUTIONS,
            ["display_name", "geo", *alias_cols],
            names=names,
            city="geo.city",
        )
        .selectExpr("institution_id", "city", "explode(names) AS name")
        .selectExpr("concat_ws(', ', name, city) AS text", "institution_id")
    )


def fit_ngram_weights(examples: DataFrame, min_share: float) -> DataFrame:
    """Fit a ``weight`` per n-gram and institution from rows of ``text`` and ``institution_id``.

    Counts are log-scaled so that large institutions do not dominate every shared n-gram.
    """
    ngram_counts = stage(
        _extract_ngrams(examples.distinct(), "institution_id")
        .groupBy("clue", "institution_id")
        .agg(expr("bigint(ceil(10 * ln(1 + count(*)))) AS uses"))
    )
    ngram_totals = ngram_counts.groupBy("clue").agg(expr("sum(uses) AS all_uses"))
    return (
        lookup(ngram_counts, ngram_totals, "clue")
        .where(f"uses >= {min_share} * all_uses")
        .selectExpr(
            "clue",
            "institution_id",
            "CAST(pow(uses / all_uses, 2) AS decimal(7, 6)) AS weight",
        )
    )


def predict_institutions(
    texts: DataFrame, ngram_weights: DataFrame, min_weight: float
) -> DataFrame:
    """Return ``predicted_institution_id`` for each distinct ``text`` reaching ``min_weight``."""
    return (
        lookup(
            stage(_extract_ngrams(texts.select("text").distinct(), "text")),
            ngram_weights,
            "clue",
        )
        .groupBy("text", "institution_id")
        .agg(expr("sum(weight) AS weight"))
        .where(f"weight >= {min_weight}")
        .groupBy("text")
        .agg(expr("min_by(institution_id, (-weight, institution_id))"))
        .toDF("text", "predicted_institution_id")
    )


def match_affiliations(
    spark: SparkSession,
    archive_dir: str,
    min_share: float = 0.1,
    min_weight: float = 0.3,
) -> DataFrame:
    """Predict an institution for each unlinked affiliation string of each work.

    The model is trained on institution records and on strings linked to exactly one known
    institution. For held-out works, such strings are predicted and returned with their true label.

    An n-gram contributes to institutions with at least ``min_share`` of its occurrences, weighted
    by the squared share. A string stays unlinked if its best total weight is below ``min_weight``.
    """
    corpus = Corpus(spark, archive_dir)
    registered_names = stage(get_registered_names(corpus))
    affiliations = stage(
        corpus.works("authorships")
        .selectExpr("work_id", "inline(authorships)")
        .where("raw_affiliation_string != ''")
        .selectExpr(
            "work_id",
            "raw_affiliation_string AS text",
            f"explode_outer({distinct_ids('institutions.id')}) AS link",
        )
        .groupBy("work_id", "text")
        .agg(expr("min(link) AS institution_id"), expr("max(link) AS last_link"))
        .where("institution_id <=> last_link")
        .drop("last_link")
    )
    known_ids = registered_names.select("institution_id").distinct()
    labeled = lookup(affiliations, known_ids, "institution_id", "left_semi")
    examples = (
        labeled.where(f"NOT {IS_HELD_OUT}")
        .drop("work_id")
        .unionByName(registered_names)
    )
    to_predict = stage(
        affiliations.where("institution_id IS NULL").unionByName(
            labeled.where(IS_HELD_OUT)
        )
    )
    matches = predict_institutions(
        to_predict, fit_ngram_weights(examples, min_share), min_weight
    )
    return lookup(to_predict, matches, "text", "left").selectExpr(
        "work_id",
        "text AS raw_affiliation_string",
        "institution_id AS true_institution_id",
        "predicted_institution_id",
    )
