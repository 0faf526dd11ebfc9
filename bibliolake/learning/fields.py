"""Classify works into top-level concepts using only their titles.

The model is multinomial naive Bayes, stored as a table with one row per vocabulary word. It is
joined rather than collected to the driver, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.names import words
from bibliolake.learning.holdout import IS_HELD_OUT
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import create_scratch_dir, stage, stage_measured, store
from bibliolake.runtime.storage import literal_path

_SMOOTHING = 0.3


def _decimal_log(value: str) -> str:
    """Return SQL for ``ln(value)`` cast to decimal, so that sums do not depend on row order."""
    return f"CAST(ln({value}) AS decimal(9, 6))"


def train_field_model(works: DataFrame, model_dir: str) -> None:
    """Fit the model from ``title`` word counts per ``field_id`` and save it to ``model_dir``."""
    word_counts = stage(
        works.selectExpr("field_id", f"explode({words('title')}) AS word")
        .groupBy("word", "field_id")
        .count()
    )
    vocab_size = word_counts.select("word").distinct().count()
    field_counts = store(works.groupBy("field_id").count(), f"{model_dir}/fields")
    unseen_log_prob = _decimal_log(
        f"{_SMOOTHING}D / (sum(count) + {_SMOOTHING}D * {vocab_size})"
    )
    field_params = (
        word_counts.groupBy("field_id")
        .agg(expr(f"{unseen_log_prob} AS unseen"))
        .join(
            field_counts.selectExpr("field_id", f"{_decimal_log('count')} AS prior"),
            "field_id",
        )
    )
    seen_log_ratio = f"{_decimal_log(f'1 + count / {_SMOOTHING}D')} AS seen"
    word_params = (
        lookup(word_counts, field_params, "field_id")
        .groupBy("word")
        .agg(
            expr(
                f"collect_list(struct(field_id, prior, unseen, {seen_log_ratio})) AS uses"
            )
        )
    )
    store(word_params, f"{model_dir}/words")


def predict_fields(works: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_field_id`` to rows with a ``title``.

    Predicts the most likely field among those seen in training with any word of the title. Falls
    back to the most frequent field if all words are out of vocabulary.
    """
    read = works.sparkSession.read.parquet
    field_counts, word_params = (
        read(literal_path(f"{model_dir}/{name}")) for name in ("fields", "words")
    )
    most_frequent_field = (
        field_counts.orderBy(desc("count"), "field_id").first().field_id
    )
    titles = stage(works.select("title").distinct())
    title_predictions = (
        lookup(
            titles.selectExpr("title", f"explode({words('title')}) AS word"),
            word_params,
            "word",
        )
        .selectExpr("title", "posexplode(uses) AS (place, use)")
        .groupBy("title", "use.field_id", "use.prior", "use.unseen")
        .agg(expr("sum(use.seen) AS seen"), expr("count_if(place = 0) AS n_known"))
        .selectExpr(
            "*",
            "prior + seen + unseen * sum(n_known) OVER (PARTITION BY title) AS score",
        )
        .groupBy("title")
        .agg(expr("min_by(field_id, (-score, field_id)) AS predicted_field_id"))
    )
    predictions = lookup(works, title_predictions, "title", "left")
    return predictions.fillna(most_frequent_field, "predicted_field_id").select(
        *works.columns, "predicted_field_id"
    )


def classify_work_field(
    spark: SparkSession, archive_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train on works that have a field, then predict for unlabelled and held-out works.

    If the training set is empty, all predictions are null.
    """
    model_dir = model_dir or create_scratch_dir(spark, "model")
    is_training = f"(field_id IS NOT NULL AND NOT {IS_HELD_OUT})"
    works, metrics = stage_measured(
        Corpus(spark, archive_dir).works_with_field("title").where("title IS NOT NULL"),
        n_examples=f"count_if({is_training})",
    )
    to_predict = works.where(f"NOT {is_training}")
    if metrics["n_examples"]:
        train_field_model(works.where(is_training), model_dir)
        predictions = predict_fields(to_predict, model_dir)
    else:
        predictions = to_predict.selectExpr("*", "string(NULL) AS predicted_field_id")
    return predictions.selectExpr(
        "work_id", "field_id AS true_field_id", "predicted_field_id"
    )
