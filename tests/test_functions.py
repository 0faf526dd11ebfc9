"""Test the scalar functions against Python's standard library. All malformed text is synthetic."""

import csv
import io
import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bibliolake.functions import conversion
from bibliolake.functions.csv_text import split_fields, table_key, table_key_of
from bibliolake.functions.geo import great_circle_km
from bibliolake.functions.json_text import (
    ascii_json_text,
    is_json,
    json_text,
    parse_enveloped,
    get_parsed_value,
)
from bibliolake.functions.names import name_words, with_bigrams, words
from bibliolake.functions.text import quoted
from bibliolake.runtime.frames import create_literal_df
from tests.support.catalogue import EDGE_CASE_STRINGS

TEXTS = st.text(
    st.sampled_from('"\\,: \n\r\x00\x1f\x7fuD83a{}[]é𝛼') | st.characters(codec="utf-8")
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=5,
)


def batch_strategy(elements):
    return st.lists(elements, min_size=25, max_size=40)


def evaluate(spark, function, texts) -> list:
    df = create_literal_df(
        spark, enumerate(texts), "place int, text string"
    ).repartition(2)
    results = df.selectExpr("place", f"{function('text')} AS result").collect()
    return [row.result for row in sorted(results, key=lambda row: row.place)]


def is_standard_json(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


CONVERSION_CASES = {
    conversion.to_int: (
        {"12": 12, " +012 ": 12, "-2147483648": -(2**31)},
        ["2020.0", "2147483648", "1e3", "", "+", "1 2", "12\n", "١٢", "true"],
    ),
    conversion.to_bigint: (
        {"3000000000": 3_000_000_000},
        ["9223372036854775808", "1L"],
    ),
    conversion.to_float: (
        {"0": 0.0, ".5": 0.5, "2.": 2.0, " -25E-2 ": -0.25},
        ["NaN", "Infinity", "1f", "0x1p3", "1e99", ".", "1,5"],
    ),
    conversion.to_boolean: (
        {
            "True": True,
            " ON ": True,
            "y": True,
            "1": True,
            "F": False,
            "off": False,
            "0": False,
        },
        ["tru", "2", "yes please", ""],
    ),
    conversion.to_timestamp: (
        {
            "2024-02-29": datetime(2024, 2, 29),
            " 2023-01-01 05:06:07 ": datetime(2023, 1, 1, 5, 6, 7),
            "2023-01-01T05:06:07.123456": datetime(2023, 1, 1, 5, 6, 7, 123456),
            "2023-01-01T23:00:00.5-09:30": datetime(2023, 1, 1, 23, 0, 0, 500000),
            "2023-01-01T23:00:00Z": datetime(2023, 1, 1, 23),
        },
        [
            "2023-02-30",
            "2023-1-1",
            "2023",
            "2023-01-01T05:06",
            "2023-01-01T25:00:00",
            "now",
        ],
    ),
}


@pytest.mark.parametrize(
    "function", CONVERSION_CASES, ids=lambda function: function.__name__
)
def test_conversions_accept_only_valid_formats(spark, function):
    valid, invalid = CONVERSION_CASES[function]
    assert evaluate(spark, function, valid) == list(valid.values())
    assert evaluate(spark, function, [*invalid, None]) == [None] * (len(invalid) + 1)


def test_is_json_accepts_exactly_one_standard_value(spark):
    texts = [
        *("{}", " [1] ", "null", '""', "-0.5e3", '{"value": 1}'),
        *(
            "",
            "{'a': 1}",
            "{a: 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            "[1,]",
            '"a\tb"',
        ),
        *(
            '"\\q"',
            "{} x",
            "{}{}",
            "{},{}",
            "{}}}",
            '{},"a":{}',
            '1,"value":2',
            "/**/1",
        ),
        '{"id":"W2"},"_bibliolake_envelope":null}} junk',
    ]
    assert evaluate(spark, is_json, texts) == list(map(is_standard_json, texts))


@given(
    batch_strategy(
        st.tuples(
            JSON_VALUES, st.integers(0, 40), st.integers(0, 3), st.text('"\\,:{}[] 1')
        )
    )
)
def test_is_json_detects_malformed_json(spark, mutations):
    texts = [
        (text := json.dumps(value))[:offset] + inserted[:2] + text[offset + n_deleted :]
        for value, offset, n_deleted, inserted in mutations
    ]
    assert evaluate(spark, is_json, texts) == list(map(is_standard_json, texts))


@pytest.mark.parametrize(
    ("spell", "only_ascii"), [(json_text, False), (ascii_json_text, True)]
)
@given(lists=batch_strategy(st.none() | st.lists(JSON_VALUES, max_size=3)))
def test_list_serialization_matches_json_dumps(spark, spell, only_ascii, lists):
    def parse_and_serialize(text):
        parsed = get_parsed_value(parse_enveloped(text, "string"))
        return f"transform(array({parsed}), compact -> {spell('compact')})[0]"

    expected = [json.dumps(value, ensure_ascii=only_ascii) for value in lists]
    inputs = [json.dumps(value, separators=(" ,", ":")) for value in lists]
    assert evaluate(spark, parse_and_serialize, inputs) == expected


@given(batch_strategy(st.lists(TEXTS, min_size=2, max_size=4)), st.booleans())
def test_csv_fields_round_trip(spark, records, quote_all):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, split_fields, map(to_csv_record, records)) == records


def test_split_fields_handles_unclosed_embedded_and_many_escaped_quotes(spark):
    records = ['a,"open', 'a"b,c"d,e', "", '"' + '""x' * 200_000 + '",y']
    expected = [None, ["ab,cd", "e"], [""], ['"x' * 200_000, "y"]]
    assert evaluate(spark, split_fields, records) == expected


def test_table_key_strips_extension_and_one_shard_suffix(spark):
    keys = {
        "works.csv.gz": "works",
        "works_ids_10.csv.gz": "works_ids",
        "works_.csv.gz": "works",
        "works_0_2.csv.gz": "works_0",
        "works_0.gz": "works_0.gz",
    }
    assert (
        list(map(table_key_of, keys))
        == evaluate(spark, table_key, keys)
        == list(keys.values())
    )


def test_quoted_sql_literals_round_trip(spark):
    texts = [*EDGE_CASE_STRINGS, "it's", "${spark.app.name}", "100%_\\%"]
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts


def test_names_are_normalized_and_reordered(spark):
    assert evaluate(spark, words, ["Łódź-ØST, №7 Мир"]) == [["lodz", "ost", "7", "мир"]]
    names = ["Núñez, J. A.", "J. A. Nunez"]
    assert evaluate(spark, name_words, names) == [["j", "a", "nunez"]] * 2
    ngrams = evaluate(spark, lambda text: with_bigrams(words(text)), ["a b a", ""])
    assert ngrams == [["a", "b", "a b", "b a"], []]


def test_great_circle_distance_to_same_point_pole_and_antipode(spark):
    def make_point(latitude, longitude):
        return f"struct({latitude}D AS latitude, {longitude}D AS longitude)"

    distance_exprs = [
        great_circle_km(make_point(0, 10), make_point(*target))
        for target in ((0, 10), (90, 0), (0, -170))
    ]
    actual = spark.range(1).selectExpr(*distance_exprs).first()
    assert list(actual) == pytest.approx([0, 10007.543, 20015.087])
