"""Predict citations from a work's age, type, source, authors, references and open access status.

The model is a ridge regression on ``ln(1 + citations)``. Sources have too high a cardinality to
one-hot encode, so each is target-encoded as its offset from the global mean, via a lookup table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.learning.holdout import IS_HELD_OUT
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import (
    read_parquet,
    create_scratch_dir,
    stage_measured,
    store,
)

_NUMERIC_FEATURES = {
    "age": "age",
    "log_age": "ln(1 + age)",
    "is_undated": "double(publication_year IS NULL)",
    "log_authors": "ln(1 + n_authors)",
    "log_references": "ln(1 + n_listed_references)",
    "source_effect": "coalesce(source_effect, 0)",
}
_CATEGORICAL_FEATURES = ["type", "oa_status", "is_oa"]


def _build_features(works: DataFrame, model_dir: str, are_examples: bool) -> DataFrame:
    """Add numeric features. Training examples use leave-one-out encoding to avoid leakage."""
    spark = works.sparkSession
    params_schema = "mean double, this_year int, prior_works int"
    params = read_parquet(spark, params_schema, f"{model_dir}/scale").first()
    source_stats = read_parquet(
        spark, "source_id string, total double, n_works bigint", f"{model_dir}/sources"
    )
    total, n_works = (
        ("total - actual_log", "n_works - 1") if are_examples else ("total", "n_works")
    )
    source_effect = f"({total} - ({n_works}) * {params.mean!r}D) / ({n_works} + {params.prior_works})"
    age = f"greatest({params.this_year}D - publication_year, 0)"
    return (
        lookup(works, source_stats, "source_id", "left")
        .selectExpr(
            *works.columns, f"{source_effect} AS source_effect", f"{age} AS age"
        )
        .selectExpr(
            *works.columns,
            *(f"{sql} AS {name}" for name, sql in _NUMERIC_FEATURES.items()),
        )
    )


def train_citation_model(works: DataFrame, model_dir: str, prior_works: int) -> None:
    """Fit the model on rows from `get_labeled_works` and save it to ``model_dir``."""
    # Use a percentile rather than the max, as a few works are dated far into the future.
    this_year = "coalesce(int(percentile(publication_year, 0.98)), 0) AS this_year"
    params = works.selectExpr(
        "avg(actual_log) AS mean", this_year, f"{prior_works} AS prior_works"
    )
    store(params, f"{model_dir}/scale")
    source_stats = works.groupBy("source_id").agg(
        expr("sum(actual_log) AS total"), expr("count(*) AS n_works")
    )
    store(source_stats, f"{model_dir}/sources")
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=128
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        LinearRegression(
            labelCol="actual_log",
            predictionCol="predicted_log",
            solver="normal",
            regParam=0.01,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        _build_features(works, model_dir, are_examples=True)
    )
    model.write().overwrite().save(f"{model_dir}/regression")


def predict_citations(works: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_log`` from the saved model. The works' own citation counts are not used."""
    model = PipelineModel.load(f"{model_dir}/regression")
    predictions = model.transform(_build_features(works, model_dir, are_examples=False))
    return predictions.selectExpr(
        *works.columns, "greatest(predicted_log, 0D) AS predicted_log"
    )


def get_labeled_works(corpus: Corpus) -> DataFrame:
    """Return works that have a citation count, with model inputs and the ``actual_log`` label."""
    feature_cols = [
        "publication_year",
        "source_id",
        "n_listed_references",
        *_CATEGORICAL_FEATURES,
    ]
    return (
        corpus.works(*feature_cols, "author_ids", "cited_by_count")
        .where("cited_by_count >= 0")
        .selectExpr(
            "work_id",
            *feature_cols,
            "size(author_ids) AS n_authors",
            "ln(1D + cited_by_count) AS actual_log",
        )
    )


def predict_citation_counts(
    spark: SparkSession,
    archive_dir: str,
    prior_works: int = 5,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the model and return actual and predicted ``ln(1 + citations)`` for held-out works.

    Each source's effect is shrunk towards the global mean with a pseudo-count of ``prior_works``.
    If the training set is empty, all predictions are zero.
    """
    model_dir = model_dir or create_scratch_dir(spark, "model")
    works, metrics = stage_measured(
        get_labeled_works(Corpus(spark, archive_dir)),
        n_examples=f"count_if(NOT {IS_HELD_OUT})",
    )
    if metrics["n_examples"]:
        train_citation_model(works.where(f"NOT {IS_HELD_OUT}"), model_dir, prior_works)
        predictions = predict_citations(works.where(IS_HELD_OUT), model_dir)
    else:
        predictions = works.selectExpr("*", "0D AS predicted_log")
    return predictions.select("work_id", "actual_log", "predicted_log")
