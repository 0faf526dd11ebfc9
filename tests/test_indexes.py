"""Test that secondary indexes stay in sync with their tables. Failures and corruption are simulated."""

import uuid
from unittest.mock import Mock

import pytest

from bibliolake.plans.indexes import SecondaryIndex, refresh_indexes
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.journal import Journal
from bibliolake.sinks.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows

TABLE, KEY = "concepts_ancestors", "concept_id"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}").create_namespace(
        str(tmp_path / "a b")
    )


def make_ancestor_links(spark, start: int, end: int):
    """Return one row per ancestor id in [start, end), linked to concept ``C<id % 1000>``."""
    ids_df = spark.range(start, end, numPartitions=1)
    return ids_df.selectExpr(
        "concat('C', id % 1000) AS concept_id", "string(id) AS ancestor_id"
    )


def lookup_ancestor_ids(warehouse: Warehouse, *keys: str | None) -> list[int]:
    keys_df = create_literal_df(warehouse.spark, zip(keys), f"{KEY} string")
    result_df = SecondaryIndex(warehouse, TABLE, KEY).find(keys_df)
    assert result_df.columns == [KEY, "ancestor_id"]
    return sorted(int(row.ancestor_id) for row in result_df.collect())


@pytest.mark.parametrize("n_buckets", [None, 2])
def test_lookups_are_up_to_date_before_and_after_refresh(spark, warehouse, n_buckets):
    warehouse.create_tables([TABLE], n_buckets=n_buckets)
    assert lookup_ancestor_ids(warehouse, "C7") == []
    for write, id_range, expected in [
        (warehouse.append, (0, 2000), [7, 1007]),
        (warehouse.append, (2000, 2010), [7, 1007, 2007]),
        (warehouse.replace, (3000, 3010), [3007]),
        (warehouse.replace, (0, 0), []),
    ]:
        write(TABLE, make_ancestor_links(spark, *id_range))
        assert lookup_ancestor_ids(warehouse, "C7", "c7", "", None) == expected
        refresh_indexes(spark, warehouse.namespace)
        assert lookup_ancestor_ids(warehouse, "C7", "c7", "", None) == expected


def test_refresh_and_lookup_skip_already_indexed_files(spark, tmp_path, warehouse):
    warehouse.create_tables([TABLE])
    for id_range, report in [
        ((0, 5000), (1, 1)),
        ((5000, 5010), (1, 2)),
        (None, (0, 2)),
    ]:
        if id_range:
            warehouse.append(TABLE, make_ancestor_links(spark, *id_range))
        assert collect_sorted_rows(refresh_indexes(spark, warehouse.namespace)) == [
            (TABLE, KEY, *report)
        ]
        assert (paths := list(tmp_path.glob(f"*/{TABLE}/*.parquet")))
        for path in paths:
            path.write_bytes(b"unreadable on purpose")
    assert lookup_ancestor_ids(warehouse, "C7") == list(range(7, 5010, 1000))


def test_segments_are_compacted_across_many_small_appends(spark, warehouse):
    index = SecondaryIndex(warehouse.create_tables([TABLE]), TABLE, KEY)
    reports = []
    for start in range(1000, 9000, 1000):
        warehouse.append(TABLE, make_ancestor_links(spark, start, start + 1000))
        reports.append(index.refresh())
    n_files_read, n_segments = zip(*reports)
    assert max(n_segments) <= 3 and sum(n_files_read) <= 8 * 3
    assert lookup_ancestor_ids(warehouse, "C7") == list(range(1007, 9000, 1000))


def test_overwritten_batch_invalidates_only_its_own_segment(spark, warehouse):
    index = SecondaryIndex(warehouse.create_tables([TABLE], batched=True), TABLE, KEY)
    for batch_id, id_range in [(0, (0, 5000)), (1, (5000, 5010)), (1, (6000, 6010))]:
        warehouse.replace_batch(TABLE, make_ancestor_links(spark, *id_range), batch_id)
        assert index.refresh() == (1, batch_id + 1)
    assert lookup_ancestor_ids(warehouse, "C7") == [*range(7, 5000, 1000), 6007]


def test_interrupted_refresh_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    warehouse.create_tables([TABLE]).append(TABLE, make_ancestor_links(spark, 0, 10))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Journal, "record", Mock(side_effect=OSError("stopped")))
        refresh_indexes(spark, warehouse.namespace)
    assert lookup_ancestor_ids(warehouse, "C7") == [7]
    warehouse.append(TABLE, make_ancestor_links(spark, 0, 10))
    refresh_indexes(spark, warehouse.namespace)
    assert lookup_ancestor_ids(warehouse, "C7") == [7, 7]
