"""Tests for extendible hashing against a reference that splits one bucket at a time."""

import pytest

from bibliolake.llm import sharding
from bibliolake.llm.corpus import read_table
from bibliolake.llm.queries import document_shards
from bibliolake.llm.sharding import build_directory, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def reference_shard_split(docs, max_bytes: int) -> list[tuple]:
    def split_bucket(shard, rows):
        if (
            sum(row[2] for row in rows) <= max_bytes
            or len({row[1] for row in rows}) == 1
        ):
            return [(row[0], shard) for row in rows]
        rows_by_bit = {
            bit: [row for row in rows if row[1][len(shard) - 1] == bit] for bit in "01"
        }
        return [
            assignment
            for bit, child_rows in rows_by_bit.items()
            for assignment in split_bucket(shard + bit, child_rows)
        ]

    def hash_prefix_sql(expr, n_bits):
        return f"left(lpad(bin(xxhash64({expr})), 64, '0'), {n_bits})"

    hash_expr = (
        f"{hash_prefix_sql('string(doc_id)', 36)} || {hash_prefix_sql('text', 26)}"
    )
    return split_bucket(
        "b",
        collect_sorted_rows(
            docs, "doc_id", hash_expr, "coalesce(octet_length(text), 0)"
        ),
    )


@pytest.mark.parametrize(("bits_per_pass", "broadcast_shards"), [(16, 1000), (5, 0)])
def test_only_oversized_buckets_are_split(
    spark, monkeypatch, bits_per_pass, broadcast_shards
):
    monkeypatch.setattr(sharding, "MAX_BITS_PER_PASS", bits_per_pass)
    monkeypatch.setattr(sharding, "BROADCAST_SHARDS", broadcast_shards)
    docs = make_documents_df(
        spark, ["é" * (400 if n % 25 == 0 else n % 20) for n in range(600)]
    )
    directory = build_directory(docs, 1000)
    assert_rows_equal(
        directory.assign(docs).drop("text"), reference_shard_split(docs, 1000)
    )
    totals_df = directory.shards.selectExpr(
        "sum(n_docs)", "max(n_bytes) <= 1000", "any(oversized)"
    )
    assert collect_sorted_rows(totals_df) == [(600, True, False)]


def test_writes_all_edge_case_rows_and_isolates_oversized_documents(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(77, "again " * 10)] * 3]
    docs = add_conflicting_columns(make_documents_with_ids(spark, rows)).selectExpr(
        "*", "0 AS shard"
    )
    directory = build_directory(docs, 100)
    written_df = write_shards(docs, directory, str(tmp_path))
    assert_rows_equal(written_df.drop("shard"), docs.drop("shard").collect())
    assert_rows_equal(
        written_df.select("doc_id", "shard"), reference_shard_split(docs, 100)
    )
    directory_df = spark.read.parquet(str(tmp_path / "directory"))
    assert collect_sorted_rows(
        directory_df.where("oversized"), "n_docs", "n_bytes"
    ) == [(1, 9300), (3, 180)]
    assert len(list(tmp_path.glob("documents/*/*.parquet"))) == directory.n_shards


def test_splits_skewed_key_and_keeps_small_keys_colocated(spark):
    docs = make_documents_with_ids(
        spark, [(n // 3 if n % 3 else None, f"text {n}") for n in range(900)]
    )
    assigned_df = (directory := build_directory(docs, 500)).assign(docs)
    assert_rows_equal(assigned_df.drop("text"), reference_shard_split(docs, 500))
    assert directory.shards.where("n_bytes > 500").isEmpty()
    assert assigned_df.select("doc_id", "shard").dropna().distinct().count() == 300


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    def assign_shards(n_docs):
        docs = make_documents_df(spark, ["ten bytes."] * n_docs)
        return dict(
            collect_sorted_rows(
                build_directory(docs, 100).assign(docs), "doc_id", "shard"
            )
        )

    exact_fit = assign_shards(10)
    before = assign_shards(100)
    after = assign_shards(130)
    assert set(exact_fit.values()) == {"b"}
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 100


def test_empty_input_produces_no_shards(spark, tmp_path):
    directory = build_directory(docs := make_documents_df(spark, []), 100)
    assert (
        directory.n_shards == 0
        and write_shards(docs, directory, str(tmp_path)).isEmpty()
    )


def test_document_shards_match_reference(spark, tiny_archive):
    docs = read_table(spark, tiny_archive, "documents")
    result_df = document_shards(spark, tiny_archive, shard_bytes=50_000)
    assert result_df.select("shard").distinct().count() > 5
    assert_rows_equal(
        result_df.select("doc_id", "shard"), reference_shard_split(docs, 50_000)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes"),
        collect_sorted_rows(docs, "doc_id", "octet_length(text)"),
    )
