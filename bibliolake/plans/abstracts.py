"""Rebuild abstracts as plain text. The ``works`` table omits them because of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliolake.functions.conversion import to_int
from bibliolake.functions.text import coalesce_empty_array
from bibliolake.model.entities import WORKS
from bibliolake.operators.versions import get_latest_records
from bibliolake.sources.archive import Archive


def abstract_words_sql(inverted_index: str) -> str:
    """Return SQL for the words of an inverted index (a word-to-positions map) in text order.

    Non-integer positions are skipped, gaps are ignored, and words that share a position are sorted.
    """
    occurrence = f"struct({to_int('place')} AS position, entry.key AS word)"
    word_occurrences = (
        f"transform({coalesce_empty_array('entry.value')}, place -> {occurrence})"
    )
    all_occurrences = f"flatten(transform(map_entries({inverted_index}), entry -> {word_occurrences}))"
    return f"sort_array(filter({all_occurrences}, found -> found.position IS NOT NULL)).word"


def rebuild_abstracts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full abstract and word count of each work whose latest record has an abstract."""
    records = Archive(spark, archive_dir).records(
        WORKS, ["updated_date", "abstract_inverted_index"]
    )
    return (
        get_latest_records(
            records, f"{abstract_words_sql('abstract_inverted_index')} AS words"
        )
        .where("size(words) > 0")
        .selectExpr(
            "id AS work_id",
            "array_join(words, ' ') AS abstract",
            "size(words) AS n_words",
        )
    )
