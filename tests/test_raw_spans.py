"""JSON objects and arrays stored in a single column preserve their tokens. Data is synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st

from bibliolake.model.entities import ENTITIES
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.records import parse_records
from bibliolake.operators.unnest import flatten_to_text_rows
from bibliolake.runtime.frames import create_literal_df

NUMBERS = [
    "0.50",
    "1e3",
    "-0",
    "1.0E+2",
    "7",
    "1e999",
    "0.00001",
    "123456789012345678901.10",
]
STRINGS = ['"x"', '"0.50"', r'"a \"b\": 1.10, ]}"', '" :"', '"Zoë 𝛼"']
ESCAPED_STRINGS = [json.dumps("Zoë 𝛼"), r'"a\/b"']
KEYS = ['"id"', '"score"', '"parent_publisher"', '"country_codes"', '"a b"']


def collect_column_values(
    spark, table: str, column: str, lines: list[str]
) -> list[str]:
    layout = LAYOUTS[table]
    lines_df = create_literal_df(
        spark, enumerate(lines), "line_no int, line string"
    ).coalesce(1)
    flat_df = flatten_to_text_rows(
        parse_records(lines_df, ENTITIES[layout.entity]), layout, "line_no"
    )
    return [value for _, value in sorted(flat_df.select("line_no", column).collect())]


def enclose_tokens(opening: str, parts, closing: str) -> list[str]:
    return [opening, *[token for part in parts for token in (",", *part)][1:], closing]


def json_array_strategy(values):
    return st.lists(values, max_size=3).map(
        lambda items: enclose_tokens("[", items, "]")
    )


def json_object_strategy(values):
    members = st.dictionaries(st.sampled_from(KEYS), values, max_size=3)
    return members.map(
        lambda obj: enclose_tokens("{", ([k, ":", *v] for k, v in obj.items()), "}")
    )


def json_tokens_strategy(scalars: list[str]):
    leaves = st.sampled_from([*scalars, "null", "true"]).map(lambda token: [token])
    return st.recursive(
        leaves,
        lambda inner: json_array_strategy(inner) | json_object_strategy(inner),
        max_leaves=6,
    )


def test_parent_publisher_preserves_numeric_literals(spark):
    parents = ['{"id":"P2","score":0.50}', r'"{\"id\": 1.10}"', "1.10", "{}", "null"]
    lines = [f'{{"id": "P1", "parent_publisher": {parent}}}' for parent in parents]
    lines.append(
        r'{"x": {"parent_publisher": {"n": 1}}, "parent_publish\u0065r": {"n" : 2.0e0}}'
    )
    expected = [parents[0], '{"id": 1.10}', "1.10", "{}", None, '{"n":2.0e0}']
    assert (
        collect_column_values(spark, "publishers", "parent_publisher", lines)
        == expected
    )


@given(
    st.lists(
        json_object_strategy(json_tokens_strategy(NUMBERS + STRINGS + ESCAPED_STRINGS)),
        min_size=8,
        max_size=12,
    )
)
def test_objects_only_lose_whitespace_between_tokens(spark, objects):
    json_texts = map(" ".join, objects)
    lines = [
        f'{{"a": {text}, "parent_publisher": {text}, "z": [{text}]}}'
        for text in json_texts
    ]
    assert collect_column_values(
        spark, "publishers", "parent_publisher", lines
    ) == list(map("".join, objects))


@given(
    st.lists(
        json_array_strategy(json_tokens_strategy(NUMBERS + STRINGS)),
        min_size=8,
        max_size=12,
    )
)
def test_arrays_preserve_numeric_literals(spark, arrays):
    json_texts = map("\t".join, arrays)
    lines = [
        f'{{"before": {text}, "country_codes": {text}, "after": {text}}}'
        for text in json_texts
    ]
    expected = [
        "".join(f"{t} " if t in (",", ":") else t for t in tokens) for tokens in arrays
    ]
    assert (
        collect_column_values(spark, "publishers", "country_codes", lines) == expected
    )


def test_distinguishes_nested_and_top_level_arrays_with_same_key(spark):
    line = '{"issn": [1.10], "ids": {"issn": [2.20, "é"], "mag": 1}, "other": {"issn": [3.30]}}'
    assert collect_column_values(spark, "sources", "issn", [line]) == ["[1.10]"]
    assert collect_column_values(spark, "sources_ids", "issn", [line]) == [
        f"[2.20, {json.dumps('é')}]"
    ]
