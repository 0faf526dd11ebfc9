"""Test key discovery and nested JSON paths against plain Python. All records are synthetic."""

import json
import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pytest

from bibliolake.operators import unique_sets
from bibliolake.operators.json_paths import count_json_paths
from bibliolake.operators.unique_sets import find_minimal_unique_sets
from bibliolake.quality.drift import track_nested_schema_drift
from bibliolake.runtime.frames import create_literal_df
from tests.support.builders import data_file_path, write_archive
from tests.support.compare import assert_rows_equal, collect_sorted_rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "string",
    bool: "boolean",
    int: "integer",
}
JSON_TYPE_NAMES |= {float: "decimal", type(None): "null"}


def brute_force_unique_keys(rows, columns):
    candidates = (
        set(c)
        for n in range(len(columns))
        for c in combinations(range(len(columns)), n + 1)
    )
    unique = [
        s
        for s in candidates
        if len({tuple(r[i] for i in s) for r in rows}) == len(set(rows))
    ]
    minimal = (key for key in unique if not any(other < key for other in unique))
    return sorted([columns[i] for i in sorted(key)] for key in minimal)


def reference_json_paths(value, path="$"):
    yield path, JSON_TYPE_NAMES[type(value)]
    for key, member in value.items() if isinstance(value, dict) else ():
        yield from reference_json_paths(member, f"{path}.{key}")
    for element in value if isinstance(value, list) else ():
        yield from reference_json_paths(element, f"{path}[]")


@pytest.mark.parametrize("n_rows", [1, 2, 6, 14, 40, 400])
def test_minimal_unique_sets_match_brute_force(spark, n_rows):
    rng = random.Random(n_rows)
    domains = [[None, "", "a", "A", "a "]] * 3 + [
        [None, 0.0, -0.0, 0.5],
        [None, True],
        range(30),
    ]
    rows = [tuple(map(rng.choice, domains)) for _ in range(n_rows)]
    df = create_literal_df(
        spark, rows * 2, "a string, b string, c string, d float, e boolean, f int"
    )
    assert sorted(find_minimal_unique_sets(df)) == brute_force_unique_keys(
        rows, "abcdef"
    )


def test_single_duplicate_invalidates_key_and_counterexamples_prune_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        unique_sets, "agreements", agreements_spy := Mock(wraps=unique_sets.agreements)
    )
    flags = (f"id % {n} = 0 AS flag_{n}" for n in range(2, 10))
    df = spark.range(50_000).selectExpr("id % 49999 AS nearly", "id", *flags)
    expected = [["id"], *(["nearly", f"flag_{n}"] for n in range(2, 10))]
    assert find_minimal_unique_sets(df) == expected
    assert sum(len(call.args[1]) for call in agreements_spy.call_args_list) < 100


def test_hash_collisions_do_not_affect_discovered_keys(spark, monkeypatch):
    monkeypatch.setattr(
        unique_sets, "_cell_hash", lambda column: f"pmod(xxhash64({column}), 7)"
    )
    monkeypatch.setattr(unique_sets, "_SUSPECTS_PER_TEST", 1)
    rows = [(n % 59, n % 6, n // 6, n % 58 // 2) for n in range(60)]
    df = create_literal_df(spark, rows, "a int, b int, c int, d int")
    assert sorted(find_minimal_unique_sets(df)) == brute_force_unique_keys(rows, "abcd")


def test_compares_rows_for_limited_number_of_duplicate_hashes(spark, monkeypatch):
    monkeypatch.setattr(unique_sets, "_SUSPECTS_PER_TEST", 10)
    monkeypatch.setattr(
        unique_sets, "_compared", compare_spy := Mock(wraps=unique_sets._compared)
    )
    df = spark.range(40_000).selectExpr("id DIV 2 AS pair", "id % 20000 AS other", "id")
    assert find_minimal_unique_sets(df) == [["id"], ["pair", "other"]]
    assert max(call.args[0].count() for call in compare_spy.call_args_list) <= 20


def test_counts_json_paths_and_types_at_any_depth(spark):
    records = [
        '{"a": {"b": 1}, "a.b": 2, "": [[], [null, {"c": "1"}]], "A": true}',
        '{"n": [1, -0, 1.0, 1e3, 1E400, 12345678901234567890, 12345678901234567890.0]}',
        '{"12345678901234567890123": "12345678901234567890123", "big": -'
        + "9" * 60
        + "}",
        json.dumps({'é "𝛼"': {"x[]": None}, "t": "[1]", "u": '{"a": 1}'}),
        '{"deep": ' * 9 + "[[[[[1, 2]]]]]" + "}" * 9,
        " {} ",
    ] * 2
    lines_df = create_literal_df(
        spark, zip([*records, "", "[{}]", "{} x", "{'a': 1}"]), "line string"
    )
    record_paths = [
        list(reference_json_paths(json.loads(record))) for record in records
    ]
    n_values, n_records = (
        Counter(p for paths in record_paths for p in container(paths))
        for container in (list, set)
    )
    assert_rows_equal(
        count_json_paths(lines_df),
        [(*key, n, n_records[key]) for key, n in n_values.items()],
    )


def test_record_with_duplicate_keys_is_reported_as_unreadable(spark):
    counts_df = count_json_paths(
        create_literal_df(spark, [('{"a": 1, "a": 2}',)], "line string")
    )
    assert collect_sorted_rows(counts_df) == [
        ("$", "object", 1, 1),
        ("$.*", "unreadable", 1, 1),
    ]


def test_schema_drift_flags_new_paths_and_types_in_their_first_partition(
    spark, tmp_path
):
    index_record = {"abstract_inverted_index": {"one": 0, "two": 1}}
    partitions = [
        [{}],
        [{"a": {"b": 1}}],
        [{"a": {"b": "1"}}, {"a": {"b": 2}}, index_record],
    ]
    files = {
        data_file_path("works", f"2023-0{month}-01"): records
        for month, records in enumerate(partitions, 1)
    }
    files[data_file_path("authors", "2023-03-01")] = [
        {"abstract_inverted_index": {"one": 0}}
    ]
    drift_df = track_nested_schema_drift(spark, write_archive(tmp_path, files))
    columns = "month(folder_date)", "json_path", "json_type", "n_values", "change"
    assert collect_sorted_rows(drift_df.where("json_type != 'object'"), *columns) == [
        (2, "$.a.b", "integer", 1, "new_path"),
        (3, "$.a.b", "integer", 1, "known"),
        (3, "$.a.b", "string", 1, "new_type"),
        (3, "$.abstract_inverted_index.*", "integer", 2, "new_path"),
        (3, "$.abstract_inverted_index.one", "integer", 1, "initial"),
    ]
