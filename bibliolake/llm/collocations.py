"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, lit, log2, make_valid_utf8

from bibliolake.llm.columns import column, clean_text_col
from bibliolake.llm.language import UNDETERMINED
from bibliolake.llm.phrase_counts import PhraseCounts, count_phrases
from bibliolake.operators.ranking import top_n_by_count
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage

_RANK_ORDER_SQL = "score DESC, a DESC, phrase"

# Use 38-digit decimals because the products overflow 64 bits on a billion-word corpus.
_SCORE_SQL = "1000 * CAST(a AS decimal(19)) * n DIV (CAST(l AS decimal(19)) * r)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_percent: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words seen ``min_count`` times or more in a ``lang``.

    Texts are lower-cased (A-Z only), split into segments on ``.,;:!?`` and line breaks, then split
    into words on spaces and tabs. ``a`` is the phrase count within segments, including overlaps,
    and ``n`` is the language's total word count. For each two-way split of a phrase, ``l`` and
    ``r`` are the counts of its left and right parts, and ``score`` is floor(1000 a n / (l r)). The
    lowest-scoring split is reported, with ties going to the first.

    A phrase is dropped if a longer one containing it has at least ``subsumption_percent`` percent
    of its count.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are each counted,
    other columns are ignored, and empty input gives an empty result.
    """
    lang = make_valid_utf8(coalesce(column(lang_col).cast("string"), lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), clean_text_col(text_col).alias("text"))
    counts = count_phrases(texts, min_count, max_words)
    parts = stage(_split_phrases_with_counts(counts))

    # Any longer phrase contains a one-word extension that is at least as frequent, so checking
    # those extensions is sufficient.
    subsumed = parts.where(
        f"100 * a >= {subsumption_percent} * count AND contains(part, ' ')"
    )
    subsumed = subsumed.selectExpr("lang", "part AS phrase").distinct()
    splits = (
        parts.join(subsumed, ["lang", "phrase"], "left_anti")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            expr("max(if(is_left, count, NULL)) AS l"),
            expr("max(if(is_left, NULL, count)) AS r"),
        )
    )
    return (
        lookup(splits, counts.totals, "lang", keys_like=parts)
        .groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({_SCORE_SQL} AS score, cut, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def get_top_collocations(collocations: DataFrame, n_per_language: int) -> DataFrame:
    """Return the top rows per language by score, count and phrase, with a 1-based ``rank``.

    Scores are first counted in narrow buckets, so only rows that can reach the top N are sorted,
    each within its own bucket.
    """
    bucketed = stage(
        collocations.withColumn("count", floor(8 * log2(col("score") + 1)))
    )
    return top_n_by_count(bucketed, "lang", _RANK_ORDER_SQL, n_per_language).selectExpr(
        "lang", "bigint(place) AS rank", *collocations.columns[1:]
    )


def _split_phrases_with_counts(counts: PhraseCounts) -> DataFrame:
    """Return the left and right ``part`` of every phrase split, each with its own ``count``."""
    parts = counts.phrases.selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS n_words"
    ).withColumn("cut", expr("explode(sequence(1, n_words - 1))"))
    parts = parts.selectExpr(
        "* EXCEPT (n_words)",
        """stack(2,
            true, substring_index(phrase, ' ', cut),
            false, substring_index(phrase, ' ', cut - n_words)) AS (is_left, part)""",
    )
    ngram_counts = counts.words.union(counts.phrases).withColumnRenamed(
        "phrase", "part"
    )
    return lookup(parts, ngram_counts, ["lang", "part"])
