"""Group rare spelling variants under more frequent words at edit distance 1.

The vocabulary is never collected on one node. A single edit leaves either the first or the second
half of a word unchanged, so words are partitioned by an unchanged prefix (``head``), an unchanged
suffix (``tail``) and the length between them (``span``). Each partition is an initial state of the
`acceptor`, which reads only the differing infixes. A partition with too many words, or with
infixes that are too long, is split again in the same way.

Each pair of neighbours is accepted in exactly one partition. The task that enumerates the pairs
reduces them to a count and a best neighbour per word, so pairs are never shuffled.
"""

from __future__ import annotations

import math
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)

from bibliolake.llm.acceptor import Acceptor, OneEditComposition
from bibliolake.llm.columns import clean_text_col
from bibliolake.llm.workers import ship_library
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import get_target_parallelism, union_all
from bibliolake.runtime.scratch import stage, stage_with_count, stage_measured

# Matches runs of ASCII and Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# A partition is split while its word count or span exceeds these limits.
MAX_PARTITION_WORDS, MAX_SPAN = 50_000, 32

_WORDS_PER_BUCKET = 25_000

_PARTITION_KEYS = ["head", "tail", "span"]
_NEIGHBOURS_SCHEMA = (
    "word string, n bigint, n_near bigint, nearest string, nearest_n bigint"
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def group_spelling_variants(
    docs: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    word_pattern: str = WORD_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Map each ``word`` in the full texts to the more frequent ``form`` that it likely misspells.

    Words are matches of ``word_pattern``, with A-Z lowercased, that have at least ``min_length``
    code points and occur ``n`` >= ``min_count`` times. ``n_near`` counts a word's neighbours: words
    that differ by one inserted, deleted or substituted code point. The most frequent neighbour,
    with ties going to the smallest word, is the ``form`` if its count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of
    forms, and identifies the word's group.

    Null or empty text yields no words, and there is no maximum word length. Duplicate rows are each
    counted, other columns are ignored, and empty input produces no rows.
    """
    if min_length < 1 or min_ratio <= 1:
        raise ValueError("min_length must be positive, and min_ratio above 1")
    ship_library(docs.sparkSession)
    matches = regexp_extract_all(clean_text_col(text_col), lit(word_pattern), 0)
    words, n_words = stage_with_count(
        docs.select(explode(matches).alias("spelling"))
        .where(length("spelling") >= min_length)
        .groupBy("spelling")
        .count()
        .groupBy(ascii_lower(col("spelling")).alias("word"))
        .agg(F.sum("count").alias("n"))
        .where(col("n") >= min_count)
    )
    meets_min_ratio = f"-best.rarity >= {min_ratio} * n"
    forms = (
        union_all([words, _find_neighbours(words, n_words)])
        .groupBy("word", "n")
        .agg(
            expr("coalesce(sum(n_near), 0) AS n_near"),
            expr(
                "min(if(n_near > 0, struct(-nearest_n AS rarity, nearest), NULL)) AS best"
            ),
        )
        .selectExpr(
            "word",
            f"if({meets_min_ratio}, best.nearest, NULL) AS form",
            "n",
            "n_near",
            f"if({meets_min_ratio}, -best.rarity, NULL) AS form_n",
        )
    )
    return _resolve_root_forms(forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def assign_partitions(words: DataFrame) -> DataFrame:
    """Replicate each word to every partition in which it may have a neighbour.

    A partition holds the words with ``span`` or ``span + 1`` code points between its ``head`` and
    ``tail``. A partition with a span of 1 cannot be split, but its size is bounded by the alphabet.
    """
    unsplit = words.selectExpr(
        "*",
        "'' AS head",
        "'' AS tail",
        "explode(array(length(word), length(word) - 1)) AS span",
    )
    entries = _split_partitions(unsplit.where("span > 1"))
    completed = [unsplit.where("span = 1")]
    while True:
        oversized, n_oversized = stage_with_count(
            entries.groupBy(*_PARTITION_KEYS)
            .count()
            .where(f"span > {MAX_SPAN} OR span > 1 AND count > {MAX_PARTITION_WORDS}")
        )
        if not n_oversized:
            return union_all([*completed, entries])
        flagged = stage(lookup(entries, oversized, _PARTITION_KEYS, "left"))
        completed.append(flagged.where("count IS NULL").drop("count"))
        entries = _split_partitions(flagged.where("count > 1").drop("count"))


def _split_partitions(entries: DataFrame) -> DataFrame:
    """Emit each entry twice, extending either ``head`` or ``tail`` by half of its infix."""
    left_len = "int(span DIV 2)"
    right_len = "(span - int(span DIV 2))"
    return entries.selectExpr(
        "word",
        "n",
        f"""stack(2,
            left(word, length(head) + {left_len}), tail, {right_len},
            head, right(word, length(tail) + {right_len}), {left_len}) AS (head, tail, span)""",
    )


def _find_neighbours(words: DataFrame, n_words: int) -> DataFrame:
    """Return the neighbour count and the most frequent neighbour per word and partition."""
    n_buckets = max(
        get_target_parallelism(words.sparkSession),
        math.ceil(n_words / _WORDS_PER_BUCKET),
    )
    return (
        assign_partitions(words)
        .withColumn("bucket", pmod(xxhash64(*_PARTITION_KEYS), lit(n_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            lambda entries: _find_neighbours_in_bucket(entries), _NEIGHBOURS_SCHEMA
        )
    )


def _find_neighbours_in_bucket(entries: pa.Table) -> pa.Table:
    """Build one acceptor for all partitions in a bucket, and aggregate their neighbour pairs."""
    word_len, head_len, tail_len = (
        pc.utf8_length(entries[name]) for name in ("word", "head", "tail")
    )
    words_with_affix_lens = zip(
        entries["word"].to_pylist(), head_len.to_pylist(), tail_len.to_pylist()
    )
    infixes = [
        word[n_head : len(word) - n_tail]
        for word, n_head, n_tail in words_with_affix_lens
    ]
    head_ids, tail_ids = (
        np.asarray(entries[name].combine_chunks().dictionary_encode().indices, np.int64)
        for name in ("head", "tail")
    )
    span = entries["span"].to_numpy()
    infix_len = np.asarray(word_len) - head_len - tail_len

    # In each partition, the shorter words get an even set id and the longer words get that id + 1.
    set_ids = 2 * ((head_ids * len(entries) + tail_ids) * (span.max() + 1) + span) + (
        infix_len - span
    )
    sort_keys = pa.table({"length": infix_len, "number": set_ids, "middle": infixes})
    tiebreakers = [("number", "ascending"), ("middle", "ascending")]
    order = np.asarray(
        pc.sort_indices(sort_keys, [("length", "descending"), *tiebreakers])
    )
    entries, set_ids = entries.take(order), set_ids[order]
    symbols = np.frombuffer(
        "".join(infixes[i] for i in order).encode("utf-32-le"), "<u4"
    )
    acceptor = Acceptor(symbols, infix_len[order], np.diff(set_ids, prepend=-1) != 0)

    unique_set_ids = set_ids[acceptor.first_words]
    shorter_sets = np.flatnonzero(unique_set_ids % 2 == 0)
    _, paired_indices, longer_sets = np.intersect1d(
        unique_set_ids[shorter_sets] + 1, unique_set_ids, return_indices=True
    )
    composition = OneEditComposition(acceptor)
    # A deletion just before a non-empty tail is counted in the partition for the other half.
    can_delete_last = np.asarray(tail_len)[order] == 0
    pairs = chain(
        composition.replacements(shorter_sets),
        composition.deletions(
            longer_sets, shorter_sets[paired_indices], can_delete_last
        ),
    )

    rank_order = np.asarray(
        pc.sort_indices(entries, [("n", "descending"), ("word", "ascending")])
    )
    ranks = np.argsort(rank_order)
    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries))
    for pair in pairs:
        for src, dst in (pair, pair[::-1]):
            np.add.at(n_near, src, 1)
            np.minimum.at(best_rank, src, ranks[dst])
    matched_indices = np.flatnonzero(n_near)
    matched = entries.take(matched_indices)
    nearest = entries.take(rank_order[best_rank[matched_indices]])
    return pa.table(
        {
            "word": matched["word"],
            "n": matched["n"],
            "n_near": n_near[matched_indices],
            "nearest": nearest["word"],
            "nearest_n": nearest["n"],
        }
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling. Counts increase along a chain, so there are no cycles."""
    df = forms.selectExpr(
        "*", "coalesce(form, word) AS root", "form IS NULL AS is_settled"
    )
    while True:
        df, metrics = stage_measured(df, n_unsettled="count_if(NOT is_settled)")
        if not metrics["n_unsettled"]:
            return df
        next_hops = df.selectExpr("word AS root", "root AS further", "is_settled")
        updated = lookup(
            df.where("NOT is_settled").drop("is_settled"), next_hops, "root"
        )
        updated = updated.drop("root").withColumnRenamed("further", "root")
        df = df.where("is_settled").unionByName(updated)
