"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1-, 2- and 3-grams of lowercased words, each word padded
with a boundary marker. A document's out-of-place distance to a language is the sum of the rank
differences of its n-grams, with the maximum penalty for n-grams missing from the language profile.
Prediction needs no shuffle: the profiles, a fixed number of n-grams per language, are broadcast.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    expr,
    greatest,
    lit,
    log2,
    octet_length,
    when,
)

from bibliolake.llm.arrays import slice_by_size, find_run_starts, find_runs
from bibliolake.llm.columns import (
    column,
    unique_column_name,
    deterministic_uniform,
    clean_text_col,
    with_struct_fields,
)
from bibliolake.llm.workers import make_arrow_udf, ship_library
from bibliolake.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# An n-gram is packed into one integer, using this many bits per code point.
_CHARACTER_BITS = 21
_CHARACTER_MASK = (1 << _CHARACTER_BITS) - 1
_BOUNDARY = ord(" ")
_LETTER_PATTERN = regex.compile(r"\p{L}")

_MIN_TEXTS_PER_MEDIAN = 10


class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, in descending order of frequency."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int):
        self.languages = sorted(ranked_ngrams)
        self.size = size
        self._grams = np.array(sorted({0}.union(*ranked_ngrams.values())), np.int64)
        # Row 0 is the sentinel for n-grams that are not in any profile.
        self._ranks = np.full(
            (len(self._grams), len(ranked_ngrams)), 2 * size, np.int32
        )
        for lang_idx, language in enumerate(self.languages):
            ngrams = ranked_ngrams[language]
            self._ranks[np.searchsorted(self._grams, ngrams), lang_idx] = np.arange(
                len(ngrams)
            )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        return_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(map(self._nearest, texts.to_pylist()), return_type)

    def _nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self._grams, profile, "right") - 1
        ranks = self._ranks[rows * (self._grams[rows] == profile)]
        out_of_place = np.minimum(abs(ranks.T - np.arange(len(profile))), self.size)
        distances = out_of_place.sum(axis=1)
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            self.size * len(profile)
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts.

    Only trigrams need sorting; the shorter n-grams are their prefixes and so are already sorted.
    """
    padded = f" {unicodedata.normalize('NFC', text.lower())}  ".encode("utf-32-le")
    chars = _build_word_char_table().take(np.frombuffer(padded, "<u4")).astype(np.int64)
    trigrams = (chars[:-2] << _CHARACTER_BITS | chars[1:-1]) << _CHARACTER_BITS | chars[
        2:
    ]
    trigrams.sort()
    starts, trigram_counts = find_runs(trigrams)
    trigrams = trigrams[starts]
    bigrams, bigram_counts = _count_ngram_prefixes(trigrams, trigram_counts)
    unigrams, unigram_counts = _count_ngram_prefixes(bigrams, bigram_counts)
    within_word = np.concatenate(
        [
            unigrams != _BOUNDARY,
            bigrams != _BOUNDARY << _CHARACTER_BITS | _BOUNDARY,
            trigrams >> _CHARACTER_BITS & _CHARACTER_MASK != _BOUNDARY,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        ngrams[within_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[within_word],
    )


def _count_ngram_prefixes(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefixes = ngrams >> _CHARACTER_BITS
    starts = find_run_starts(prefixes)
    return prefixes[starts], np.add.reduceat(counts, starts)


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.full_like(code_points, _BOUNDARY)
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
        table[slice(*match.span())] = code_points[slice(*match.span())]
    return table


def fit_profiles(
    labelled: DataFrame,
    size: int = 400,
    rows_per_language: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit a profile of ``size`` n-grams for each language; ties go to the smaller n-gram.

    By default all texts are used in full. They are deduplicated first, so that a large group of
    duplicates cannot dominate a profile. For a quick trial, ``rows_per_language`` samples about
    that many distinct texts per language by hash. Rows with a null language or no letters are
    ignored, and empty input gives no profiles.
    """
    ship_library(labelled.sparkSession)
    ngram_counts = (
        _sample_examples(labelled, rows_per_language, text_col, lang_col)
        .mapInArrow(_count_ngrams_by_language, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked_ngrams = (
        top_n_per_group(ngram_counts, ["lang"], "n DESC, gram", size)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(place, gram))).gram"))
    )
    return LanguageProfiles(dict(ranked_ngrams.collect()), size)


def calibrate_scores(
    labelled: DataFrame,
    profiles: LanguageProfiles,
    rows_per_language: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, list[float]]:
    """Return each language's median score per text length bucket (1, 2, 4, 8, ... bytes).

    Buckets with few or no texts are interpolated from neighbouring buckets. Texts are sampled as in
    `fit_profiles`. Only correctly classified texts count, and a language with none is omitted.
    Medians are exact (the lower median for even counts) and are computed from a score histogram.
    """
    examples = _sample_examples(labelled, rows_per_language, text_col, lang_col)
    partition_clause = "PARTITION BY lang, length"
    medians = (
        identify_languages(examples, profiles)
        .groupBy("lang", _length_bucket("text").alias("length"), "score")
        .agg(expr("count_if(lang = lang_pred) AS n_texts"))
        .where("n_texts > 0")
        .selectExpr(
            "*",
            f"sum(n_texts) OVER ({partition_clause}) AS n",
            f"sum(n_texts) OVER ({partition_clause} ORDER BY score) AS n_up_to",
        )
        .where("2 * n_up_to >= n AND 2 * (n_up_to - n_texts) < n")
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(length, score, n)))"))
    )
    median_scores = {}
    for language, buckets in medians.collect():
        lengths, scores, counts = np.array(buckets).T
        is_reliable = counts >= min(_MIN_TEXTS_PER_MEDIAN, counts.max())
        median_scores[language] = np.interp(
            range(32), lengths[is_reliable], scores[is_reliable]
        ).tolist()
    return median_scores


def _sample_examples(
    labelled: DataFrame, rows_per_language: int | None, text_col: str, lang_col: str
) -> DataFrame:
    examples = labelled.select(
        column(lang_col).cast("string").alias("lang"),
        clean_text_col(text_col).alias("text"),
    ).where("lang IS NOT NULL")
    if rows_per_language is not None:
        counts = examples.groupBy("lang").agg(
            approx_count_distinct("text").alias("n_texts")
        )
        fraction = when(lit(False), 1.0)
        for language, n_texts in counts.where(
            col("n_texts") > rows_per_language
        ).collect():
            fraction = fraction.when(
                col("lang") == language, rows_per_language / n_texts
            )
        examples = examples.where(
            deterministic_uniform(0, col("text")) < fraction.otherwise(1.0)
        )
    return examples.distinct()


def _length_bucket(text_col: str) -> Column:
    return log2(greatest(octet_length(clean_text_col(text_col)), lit(1))).cast("int")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_by_size(texts, 1 << 20):
                ngrams, counts = count_ngrams(" ".join(texts[rows].to_pylist()))
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language closest to the full text, and a ``score`` from 0 to 1.

    The score is 1 - distance / maximum possible distance. Ties go to the language that sorts first.
    A text that is null or has no letters gets ``und`` and 0, as does every text if there are no
    profiles. All rows and other columns are kept; existing columns with these names are replaced.
    """
    return with_struct_fields(docs, _predict_language(docs, profiles, text_col))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    languages: Collection[str] | None = None,
    text_col: str = "text",
    usual_scores: Mapping[str, Sequence[float]] | None = None,
    min_share: float = 0.65,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all fitted languages. The threshold
    rejects unknown scripts and texts with no letters. An unknown language in a known script scores
    higher, by an amount that depends on text length. Given ``usual_scores`` from
    `calibrate_scores`, a text must also reach ``min_share`` of its language's median at that length.
    """
    prediction_col = unique_column_name(docs, "prediction")
    threshold = lit(min_score)
    if usual_scores:
        scores_by_language = create_map(
            *(lit(part) for item in usual_scores.items() for part in item)
        )
        median_score = scores_by_language[col(prediction_col)["lang_pred"]][
            _length_bucket(text_col)
        ]
        threshold = greatest(threshold, min_share * median_score)
    allowed_languages = list(profiles.languages if languages is None else languages)
    return (
        docs.withColumn(prediction_col, _predict_language(docs, profiles, text_col))
        .where(
            col(prediction_col)["lang_pred"].isin(allowed_languages)
            & (col(prediction_col)["score"] >= threshold)
        )
        .drop(prediction_col)
    )


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str
) -> Column:
    return_type = "struct<lang_pred: string, score: double>"
    return make_arrow_udf(docs.sparkSession, profiles.predict, return_type)(
        clean_text_col(text_col)
    )
