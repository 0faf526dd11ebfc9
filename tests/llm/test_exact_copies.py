"""Test exact deduplication against a pure-Python reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import encode, length

from bibliolake.definitions import load_definition
from bibliolake.llm import exact_copies
from bibliolake.llm.exact_copies import drop_exact_copies, group_exact_copies, sha256
from bibliolake.llm.queries import exact_copy_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal

LONG_TEXT = "x" * 1_000_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *reversed(EDGE_CASE_TEXTS),
    "One",
    "one ",
    f"{LONG_TEXT}a",
    f"{LONG_TEXT}b",
    *["hot"] * 60,
]
ROWS = [*enumerate(TEXTS), *[(500, "two")] * 4, (None, "hot"), *[(None, "no id")] * 3]


def colliding(text):
    return encode((length(text) % 2).cast("string"), "UTF-8")


def expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        groups[text or ""].insert(0, (doc_id, text))
    return [
        (doc_id, members[0][0], len(members), i == 0, text)
        for members in groups.values()
        for i, (doc_id, text) in enumerate(members)
    ]


@pytest.mark.parametrize(
    ("salt_from", "digest"), [(3, sha256), (3, colliding), (999, colliding)]
)
def test_salting_and_hash_collisions_do_not_affect_groups(spark, salt_from, digest):
    docs = add_conflicting_columns(make_documents_with_ids(spark, ROWS))
    expected = expected_groups(ROWS)
    groups_df = group_exact_copies(docs, salt_from=salt_from, digest=digest)
    assert_rows_equal(groups_df.drop("digest"), [row[:4] for row in expected])

    deduped_df = drop_exact_copies(docs, salt_from=salt_from, digest=digest)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df, [(row[0], row[4], *docs.columns[2:]) for row in expected if row[3]]
    )


def test_deduplicates_hot_keys_beyond_salting_limit(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "MAX_SALTED_DIGESTS", 2)
    docs = spark.range(0, 3000, 1, 12).selectExpr(
        "id AS key", "string(id % 3 = 0) AS body", "-id AS twin", "map(id, 1) AS twin"
    )
    expected = [(2997, "true", -2997, {2997: 1}), (2999, "false", -2999, {2999: 1})]
    assert_rows_equal(drop_exact_copies(docs, "key", "body"), expected)


def test_hot_key_is_distributed_across_salts(spark):
    docs = spark.range(0, 9000, 1, 24).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    salted_df = exact_copies._add_salt(docs, "id", "text", 32, sha256)
    assert (
        salted_df.groupBy("digest", "salt").count().agg(F.max("count")).first()[0]
        <= 500
    )


def test_empty_input_returns_no_rows(spark):
    for operator in (group_exact_copies, drop_exact_copies):
        assert operator(make_documents_df(spark, [])).collect() == []


def test_corpus_duplicate_groups_match_reference_sql(spark, small_archive):
    groups_df = exact_copy_groups(spark, small_archive)
    assert_matches_sql(groups_df, small_archive, load_definition("exact_copy_groups"))
