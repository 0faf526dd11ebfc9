"""Test tables optimized for key lookups."""

import pytest

from bibliolake.runtime.frames import create_literal_df
from bibliolake.sinks import keyed_lookup
from bibliolake.sinks.keyed_lookup import (
    ROWS_PER_GROUP,
    lookup_by_key,
    write_lookup_table,
)
from bibliolake.sinks.versioned import BUCKET_COLUMN, VersionedTables
from tests.support.compare import collect_sorted_rows
from tests.support.scale import (
    iter_plan_nodes,
    largest_task_share,
    count_node_output_rows,
)


@pytest.fixture
def answer(spark, tmp_path):
    df = spark.range(400).selectExpr("concat('K', id DIV 2) AS key", "id")
    for _write_then_overwrite in range(2):
        write_lookup_table(df, "key", str(tmp_path), n_buckets=8)

    def lookup_keys(*keys):
        return lookup_by_key(
            spark, str(tmp_path), create_literal_df(spark, zip(keys), "key string")
        )

    return lookup_keys


@pytest.mark.parametrize(
    ("per_scan", "in_all"), [(1000, 1000), (1, 1000), (1000, 2), (0, 0)]
)
def test_keys_match_exactly(answer, monkeypatch, per_scan, in_all):
    monkeypatch.setattr(keyed_lookup, "MAX_PUSHED_KEYS", per_scan)
    monkeypatch.setattr(keyed_lookup, "MAX_KEYS_IN_PLAN", in_all)
    assert collect_sorted_rows(answer("K3", "k4", "K5 ", "", None, "it's")) == [
        ("K3", 6),
        ("K3", 7),
    ]
    assert collect_sorted_rows(answer()) == []


@pytest.mark.parametrize("n_other_keys", [0, 1500])
def test_lookup_prunes_unrelated_buckets(spark, tmp_path, answer, n_other_keys):
    bucket = spark.read.parquet(str(tmp_path)).where("key = 'K3'").first().bucket
    for path in tmp_path.glob("bucket=*/*.parquet"):
        if path.parent.name != f"bucket={bucket}":
            path.write_bytes(b"unreadable on purpose")
    missing_df = spark.range(20_000).selectExpr("concat('X', id) AS key")
    same_bucket_rows = missing_df.where(f"pmod(hash(key), 8) = {bucket}").take(
        n_other_keys
    )
    assert answer("K3", *(row.key for row in same_bucket_rows)).count() == 2


@pytest.mark.parametrize("n_buckets", [1, 8])
def test_lookup_of_thousands_of_keys_skips_non_matching_row_groups(
    spark, tmp_path, n_buckets
):
    def add_key_column(ids_df):
        return ids_df.selectExpr("concat('K', id) AS key", "id")

    stored_df = add_key_column(spark.range(0, 200_000, 2))
    write_lookup_table(stored_df, "key", str(tmp_path), n_buckets, rows_per_group=500)
    # Missing keys fall within every row group's key range, so min/max statistics cannot prune any.
    existing_df = spark.range(0, 200_000, 10_000)
    missing_df = spark.range(1, 200_000, 50)
    result_df = lookup_by_key(
        spark,
        str(tmp_path),
        add_key_column(existing_df.union(missing_df)).select("key"),
    )
    assert sorted(row.id for row in result_df.collect()) == list(
        range(0, 200_000, 10_000)
    )
    assert 20 <= count_node_output_rows(result_df, "Scan parquet") <= 25 * 500


def test_lookup_uses_single_scan_when_keys_span_all_row_groups(spark, tmp_path):
    stored_df = spark.range(30_000).selectExpr("concat('K', id) AS key", "id")
    write_lookup_table(stored_df, "key", str(tmp_path), n_buckets=2)
    result_df = lookup_by_key(
        spark, str(tmp_path), stored_df.where("id % 5 = 0").select("key")
    )
    assert sorted(row.id for row in result_df.collect()) == list(range(0, 30_000, 5))
    assert (
        sum(
            node.nodeName().startswith("Scan parquet")
            for node in iter_plan_nodes(result_df)
        )
        == 1
    )
    assert count_node_output_rows(result_df, "Scan parquet") == 30_000


@pytest.mark.usefixtures("as_if_large", "shuffled_joins")
def test_hot_key_lookup_is_distributed_across_tasks(spark, tmp_path, answer):
    key_expr = "concat('K', if(id % 3 = 0, id % 200, 7)) AS key"
    result_df = lookup_by_key(
        spark, str(tmp_path), spark.range(6000).selectExpr("id AS asker", key_expr)
    )
    assert result_df.count() == 12_000 and largest_task_share(result_df) < 0.4


def test_upserted_table_skips_row_groups_when_keys_span_all_buckets(spark, tmp_path):
    def make_bucketed_df(step, value):
        keyed_df = spark.range(0, 600_000, step).selectExpr(
            "concat('K', id) AS key", f"{value} AS v"
        )
        return keyed_df.selectExpr("*", f"pmod(hash(key), 2) AS {BUCKET_COLUMN}")

    tables = VersionedTables(spark, str(tmp_path))
    key_columns = ["key", BUCKET_COLUMN]
    for updates_df in (make_bucketed_df(1, 0), make_bucketed_df(150_000, 1)):
        tables.commit({"held": tables.upsert("held", key_columns, updates_df)})
    small_result_df = tables.current(
        "held", key_columns, among=make_bucketed_df(50_000, 2)
    )
    rows = small_result_df.collect()
    assert {row.key: row.v for row in rows} == {
        f"K{n * 50_000}": n % 3 == 0 for n in range(12)
    }
    assert {row[BUCKET_COLUMN] for row in rows} == {0, 1}
    assert (
        12
        <= count_node_output_rows(small_result_df, "Scan parquet")
        <= 13 * ROWS_PER_GROUP
    )
    large_result_df = tables.current("held", key_columns, among=make_bucketed_df(3, 2))
    assert collect_sorted_rows(large_result_df, "count(*)", "sum(v)") == [(200_000, 4)]
