"""Convert raw documents to token ids: filter by language, deduplicate, mix domains and tokenize.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage
except the last returns a subset of its input rows unchanged, including any extra columns.
Texts are never truncated. To run the pipeline as a job::

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from bibliolake.llm import corpus
from bibliolake.llm.bpe import encode_and_decode
from bibliolake.llm.exact_copies import drop_exact_copies
from bibliolake.llm.jaccard import drop_near_duplicates
from bibliolake.llm.queries import round_trip_summary
from bibliolake.runtime.scratch import stage
from bibliolake.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or do not resemble any language in the ``lang`` column.

    Rows are classified by text only, so a row with a null ``lang`` or id may be kept, and duplicate
    rows are kept or dropped together. If no row has a language to train on, the result is empty.
    """
    return corpus.filter_known_languages(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with a null id or no words."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the clean domain and downsample the others to their weights relative to it.

    Sampling rates are capped at 1 to avoid reintroducing duplicates. Duplicate rows are sampled
    together and null text is treated as empty. If there are no labels, all rows are kept.
    """
    return corpus.fit_domain_mixture(
        docs, sf_dir, max_rate=1.0, anchor="clean"
    ).resample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids``, a token count and digests of the ids and decoded bytes.

    Null or empty text yields no tokens. Other columns are preserved unless their names conflict
    with the output columns.
    """
    encoded_df = encode_and_decode(docs, corpus.load_byte_pair_codec())
    return encoded_df.withColumns(round_trip_summary()).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("mixing", mix_domains),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in shared scratch space.

    An empty input table passes through every stage and produces an empty result.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus folder into token ids.")
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
