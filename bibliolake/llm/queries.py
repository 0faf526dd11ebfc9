"""Queries that run each operator over a full corpus directory; see `corpus` for the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, sha2, size

from bibliolake.llm import corpus
from bibliolake.llm.bpe import encode_and_decode
from bibliolake.llm.collocations import mine_collocations, get_top_collocations
from bibliolake.llm.corpus import read_table
from bibliolake.llm.exact_copies import group_exact_copies
from bibliolake.llm.jaccard import cluster_by_jaccard
from bibliolake.llm.language import identify_languages
from bibliolake.llm.license_texts import BASE_LICENSE_NAMES
from bibliolake.llm.licenses import scan_licenses
from bibliolake.llm.sharding import build_directory, write_shards
from bibliolake.llm.token_counts import count_tokens
from bibliolake.llm.token_records import read_token_records, write_token_records
from bibliolake.llm.top_k import quantise_vector, top_k_inner_products
from bibliolake.llm.vocabularies import FileTokenizer, tokenizer_path
from bibliolake.llm.warc import fetch_records, resolve_revisits, write_warc
from bibliolake.runtime.frames import estimate_input_bytes, shuffle_partitions
from bibliolake.runtime.scratch import create_scratch_dir, stage

CONTEXT_TOKENS = 512
EOS_TOKEN_ID = 2
PHRASES_PER_LANGUAGE = 2000
SHARD_BYTES = 16 << 20
TOKEN_FILE_BYTES = 256 << 20

# Repeating text helps training for about four epochs (Muennighoff et al., 2023).
MAX_EPOCHS = 4.0


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, corpus_dir, "documents"), count_links=False
    )


def byte_pair_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    summary_cols = round_trip_summary()
    encoded = encode_and_decode(docs, corpus.load_byte_pair_codec(tokenizer_dir))
    return encoded.withColumns(summary_cols).select("doc_id", *summary_cols)


def round_trip_summary() -> dict[str, Column]:
    """Return summary columns for comparing `encode_and_decode` runs without their full output."""
    return {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, excluding itself."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantise_vector(col("embedding")).alias("vector")
    )
    return top_k_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def document_token_counts(
    spark: SparkSession,
    corpus_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"),
        FileTokenizer(tokenizer_path("byte_bpe_50k.json", tokenizer_dir)),
        cache_dir or create_scratch_dir(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_record_checksums(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    file_bytes: int = TOKEN_FILE_BYTES,
) -> DataFrame:
    """Write all documents as token records, then read them back and checksum each record.

    Each file covers about ``file_bytes`` of the input table, or less to keep all tasks busy.
    """
    output_path = output_dir or create_scratch_dir(spark, "token-records")
    tokenizer = FileTokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    docs = read_table(spark, corpus_dir, "documents")
    n_files = max(
        estimate_input_bytes(docs) // file_bytes + 1, shuffle_partitions(spark)
    )
    index = write_token_records(docs, tokenizer, output_path, EOS_TOKEN_ID, n_files)
    return read_token_records(index, output_path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    return identify_languages(docs, corpus.fit_language_profiles(docs)).select(
        "doc_id", corpus.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents with identical text, and identify the one to keep in each group."""
    groups = group_exact_copies(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect each document's licences, and locate mentions of the four most common names.

    ``spans`` is a JSON list of the word ranges that match a licence notice or licence text.
    """
    base_mentions = F.filter(
        "mentions", lambda mention: mention["name"].isin(list(BASE_LICENSE_NAMES))
    )
    return (
        scan_licenses(read_table(spark, corpus_dir, "documents"))
        .withColumn("base", base_mentions)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
            "to_json(spans) AS spans",
        )
    )


def document_shards(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write documents to shards of at most ``shard_bytes`` of text, and return the assignments."""
    docs = read_table(spark, corpus_dir, "documents")
    output_path = output_dir or create_scratch_dir(spark, "shards")
    return write_shards(
        docs, build_directory(docs, shard_bytes), output_path
    ).selectExpr(
        "doc_id",
        "shard",
        "length(shard) - 1 AS depth",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    )


def document_mixing_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's domain posteriors and sampling rate for the target domain weights."""
    docs = read_table(spark, corpus_dir, "documents")
    mixture = corpus.fit_domain_mixture(docs, corpus_dir, MAX_EPOCHS)
    domain_indices = {domain: i for i, domain in enumerate(mixture.target_tokens)}
    posteriors = (
        (
            col("posterior")[domain_indices[name]]
            if name in domain_indices
            else lit(0.0)
        ).alias(f"p_{name}")
        for name in corpus.DOMAIN_WEIGHTS
    )
    return mixture.draws().select("doc_id", "n_tokens", *posteriors, "rate", "n_draws")


def language_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive 2- to 5-word phrases with 100+ occurrences."""
    collocations = mine_collocations(read_table(spark, corpus_dir, "documents"))
    return get_top_collocations(collocations, PHRASES_PER_LANGUAGE)


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC bundles, then read them back and return each record's metadata."""
    output_path = output_dir or create_scratch_dir(spark, "warc")
    index = write_warc(read_table(spark, corpus_dir, "pages"), output_path)
    records = stage(fetch_records(index, output_path).drop("payload", "url", "date"))
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
