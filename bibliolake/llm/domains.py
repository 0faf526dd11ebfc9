"""A naive Bayes classifier that gives each document a posterior over domains. Built-ins only.

A document's features are its distinct words, their distinct last characters, and how varied its
words are. They are hashed into a fixed number of buckets, which bounds the broadcast weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    replace,
    split,
    xxhash64,
)

from bibliolake.llm.columns import column, deterministic_uniform, prefilter_by_keys
from bibliolake.llm.exact_copies import sha256
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.scratch import stage, stage_measured

_FEATURE_BUCKETS = 1 << 20

# Counts are drawn this many standard deviations towards chance, so rare words carry no weight.
_SHRINKAGE = 2


@dataclass(frozen=True)
class DomainClassifier:
    """A domain's logit is its log prior plus, for each feature, its weight less the normaliser.

    ``weights`` has a ``weight`` array, in the order of ``domains``, for each telling ``feature``.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    normalisers: tuple[float, ...]
    weights: DataFrame

    def memberships(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Each ``doc_id`` and ``text_hash`` with its ``n_rows``, ``n_tokens`` and ``posterior``.

        Tokens are the words of the whole text between spaces, tabs and line ends; a null text has
        none. The posterior is an array in the order of ``domains``. Null is an id like any other,
        and repeated rows are counted in ``n_rows``. Other columns are ignored, whatever their
        names, and an empty table gives no rows. Features are summed in the task that reads them,
        so one row per document is shuffled.
        """
        keys = [
            column(id_col).alias("doc_id"),
            xxhash64(column(text_col)).alias("text_hash"),
        ]
        n_rows = "count_if(place = 0)"
        logits = ", ".join(
            f"{prior}D + (coalesce(sum(weight[{at}]), 0) - {normaliser}D * count(*)) / {n_rows}"
            for at, (prior, normaliser) in enumerate(
                zip(self.log_priors, self.normalisers)
            )
        )
        return (
            _extract_features(docs, text_col, *keys)
            .join(broadcast(self.weights), "feature", "left")
            .groupBy("doc_id", "text_hash", "n_tokens")
            .agg(
                expr(f"{n_rows} AS n_rows"),
                expr(f"CAST(array({logits}) AS array<double>) AS logits"),
            )
            .withColumn(
                "odds", expr("transform(logits, x -> exp(x - array_max(logits)))")
            )
            .withColumn("total", expr("aggregate(odds, 0D, (sum, x) -> sum + x)"))
            .withColumn("posterior", expr("transform(odds, x -> x / total)"))
            .select("doc_id", "text_hash", "n_rows", "n_tokens", "posterior")
        )


def fit_domain_classifier(
    labelled: DataFrame,
    max_rows: int | None = 200_000,
    domain_col: str = "domain",
    text_col: str = "text",
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
) -> DomainClassifier:
    """Learn the domains that occur in ``labelled``; rows whose domain is null teach nothing.

    Of more than ``max_rows`` rows, a hash of the text picks about that many; None learns from all.
    Identical texts count once, or a large group of copies would define its domain; all others count
    in full. Without labelled rows there are no domains, and every posterior is empty.

    If the domains are in a table of their own, pass it as ``labels``, because joining it beforehand
    would shuffle every text. The rows are then those of the inner join on ``id_col``, so a null id
    matches nothing. ``labelled`` is read twice: the examples are chosen by their SHA-256 digests,
    and then their texts are shuffled once.
    """
    domain = column(domain_col).cast("string").alias("domain")
    text = column(text_col)
    if labels is None:
        examples = _hash_texts(labelled, text, domain)
    else:
        key = column(id_col).alias("doc_id")
        examples = _hash_texts(labelled, text, key).join(
            labels.select(key, domain), "doc_id"
        )
    examples = examples.where("domain IS NOT NULL")
    if max_rows is not None:
        examples = examples.where(
            deterministic_uniform(0, col("text")) * examples.count() < max_rows
        )
    examples = stage(examples.select("domain", "text_hash", "digest").distinct())
    sizes = dict(sorted(examples.groupBy("domain").count().collect()))
    if not sizes:
        schema = "feature bigint, weight array<double>"
        return DomainClassifier(
            (), (), (), create_literal_df(labelled.sparkSession, [], schema)
        )
    n_rows = sum(sizes.values())
    numbers = range(1, len(sizes) + 1)
    number = array_position(lit(list(sizes)), col("domain")).alias("number")
    texts = prefilter_by_keys(_hash_texts(labelled, text), examples, "text_hash")
    counts, totals = stage_measured(
        _extract_features(
            texts.dropDuplicates(["digest"]).join(examples, "digest"), "text", number
        )
        .groupBy("feature")
        .agg(
            expr("count(*) AS n"),
            *(expr(f"count_if(number = {d}) AS n_{d}") for d in numbers),
        ),
        **{f"n_{d}": f"greatest(sum(n_{d}), 1)" for d in numbers},
    )
    expected = {
        name: f"(n * {total / sum(totals.values())}D)" for name, total in totals.items()
    }
    excesses = [
        f"{_soft_threshold_residual(name, expected[name])} AS excess_{name}"
        for name in totals
    ]
    ratios = ", ".join(
        f"log1p(excess_{name} / ({expected[name]} + 1))" for name in totals
    )
    weights, excess = stage_measured(
        counts.selectExpr("feature", "n", *excesses)
        .selectExpr("*", f"array({ratios}) AS weight")
        .where(" OR ".join(f"excess_{name} != 0" for name in totals)),
        **{name: f"coalesce(sum(excess_{name}), 0)" for name in totals},
    )
    return DomainClassifier(
        tuple(sizes),
        tuple(math.log(size / n_rows) for size in sizes.values()),
        tuple(math.log1p(excess[name] / total) for name, total in totals.items()),
        weights.select("feature", "weight"),
    )


def _hash_texts(docs: DataFrame, text: Column, *keys: Column) -> DataFrame:
    """``keys`` and ``text``, with a quick ``text_hash`` to filter by and a ``digest`` to join by.

    A null text has a digest too, which differs from that of an empty one.
    """
    digest = coalesce(sha256(text), lit(b"")).alias("digest")
    return docs.select(
        *keys, text.alias("text"), xxhash64(text).alias("text_hash"), digest
    )


def _soft_threshold_residual(observed: str, expected: str) -> str:
    gap = f"({observed} - {expected})"
    return (
        f"signum({gap}) * greatest(abs({gap}) - {_SHRINKAGE} * sqrt({expected} + 1), 0)"
    )


def _words(text_col: str) -> Column:
    spaced = coalesce(column(text_col), lit(""))
    for separator in "\t\r\n":
        spaced = replace(spaced, lit(separator), lit(" "))
    return array_remove(split(spaced, " "), "")


def _extract_features(docs: DataFrame, text_col: str, *keys: Column) -> DataFrame:
    """``keys`` and ``n_tokens`` with each ``feature``, the first of a row at ``place`` 0."""
    words = docs.select(*keys, _words(text_col).alias("words"))
    kept = words.columns[:-1]
    features = """concat(
        array(xxhash64('variety', ceil(try_divide(10 * size(words), n_tokens)))),
        transform(words, word -> xxhash64(word)),
        array_distinct(transform(words, word -> ~xxhash64(right(word, 1)))))"""
    return (
        words.selectExpr(
            *kept, "bigint(size(words)) AS n_tokens", "array_distinct(words) AS words"
        )
        .selectExpr(*kept, "n_tokens", f"posexplode({features}) AS (place, feature)")
        .withColumn("feature", expr(f"pmod(feature, {_FEATURE_BUCKETS})"))
    )
