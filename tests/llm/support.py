"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bibliolake.runtime.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  theirs, isn't it?!\n\n  Yes: 12,345.6 ...",
    "Zoë 𝛼 中文  wide　 spaces \n é ΟΔΟΣ. İ",
    "before<|endoftext|> after <|startoftext|>x, <|endoftext",
    "nul\x00inside \x1c \x85 ﻿ end ",
    "a" * 5000 + " " * 300 + "ab" * 2000,
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "digest salt row fields prediction place bits dropped drawn count origin text_hash rate hash"
    " shard_slot shard_list speaker tokens n words vector_ a.b back`tick"
).split()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts`` with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def random_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    """Randomly replace, delete or duplicate some of ``words`` and join the result into a string."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"new{seed}"], [], [words[i]] * 2])
    return " ".join(words)
