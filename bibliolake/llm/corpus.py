"""Corpus directory layout, and the models and settings used to preprocess its documents.

The directory contains the following Parquet tables. A job only requires the ones it reads.

``documents.parquet``
    ``doc_id``, ``text``, ``lang`` and ``source``.
``labels.parquet``
    Binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of the documents.
``embeddings.parquet``
    ``vec_id`` and ``embedding``.
``pages.parquet``
    ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from bibliolake.llm.bpe import BytePairCodec
from bibliolake.llm.domains import DomainClassifier, fit_domain_classifier
from bibliolake.llm.language import (
    LanguageProfiles,
    calibrate_scores,
    fit_profiles,
    filter_by_language,
)
from bibliolake.llm.mixing import Mixture, fit_mixture
from bibliolake.llm.vocabularies import tokenizer_path
from bibliolake.runtime.storage import literal_path

# Target share of training tokens for each domain.
DOMAIN_WEIGHTS = {"clean": 0.9, "low_quality": 0.07, "toxic": 0.03}


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{corpus_dir}/{table}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language profile training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles on the training split, which includes documents with a null id."""
    return fit_profiles(docs.where(~is_held_out()))


def filter_known_languages(docs: DataFrame) -> DataFrame:
    """Keep documents that score close to a known language's training texts of similar length."""
    profiles = fit_language_profiles(docs)
    baseline_scores = calibrate_scores(docs.where(~is_held_out()), profiles)
    return filter_by_language(docs, profiles, usual_scores=baseline_scores)


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_rank_file(
        tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def train_domain_classifier(spark: SparkSession, corpus_dir: str) -> DomainClassifier:
    """Train a classifier for clean, low-quality and toxic text on all labelled documents."""
    domain_sql = """CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality'
        WHEN quality = 1 AND toxic = 0 THEN 'clean' END AS domain"""
    labels = read_table(spark, corpus_dir, "labels").selectExpr("doc_id", domain_sql)
    texts = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return fit_domain_classifier(texts, max_rows=None, labels=labels)


def fit_domain_mixture(
    docs: DataFrame, corpus_dir: str, max_rate: float, anchor: str | None = None
) -> Mixture:
    """Fit sampling rates that match ``docs`` to `DOMAIN_WEIGHTS`, using the corpus labels."""
    classifier = train_domain_classifier(docs.sparkSession, corpus_dir)
    memberships = classifier.memberships(docs)
    return fit_mixture(
        memberships,
        classifier.domains,
        DOMAIN_WEIGHTS,
        max_rate=max_rate,
        anchor=anchor,
    )
