"""Test byte-level BPE against tiktoken and verify that encodings combine as a monoid."""

import base64
import hashlib
import random
import sys
import unicodedata
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.llm import words
from bibliolake.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from bibliolake.llm.corpus import load_byte_pair_codec, read_table
from bibliolake.llm.queries import byte_pair_round_trip
from bibliolake.llm.vocabularies import tokenizer_path
from bibliolake.runtime.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def codec():
    return load_byte_pair_codec()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoder.encode_ordinary(text or "")


@settings(max_examples=200)
@given(
    st.lists(st.text("ab e'st1.,!\n\t\r\x1c\x85\xa0 　é中𝛼", max_size=30), max_size=8)
)
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pretokenization_matches_tiktoken_across_unicode_categories(
    codec, expected_ids
):
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 53)]
    assigned_chars = [
        c for c in map(chr, code_points) if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [f"a{c} {c}1{c}  .{c}\n" for c in assigned_chars]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(8))
def test_join_at_any_split_point_matches_full_encoding(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    ranks = SINGLE_BYTE_VOCAB | {
        token: 256 + n for n, token in enumerate(rng.sample(tokens, 40))
    }
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    codec = BytePairCodec(ranks)
    for data in (bytes(rng.choices(b"aab", k=70)), b"b" + b"a" * 64, b"ab" * 30):
        expected = tuple(reference_encoder.encode_ordinary(data.decode()))
        for split in range(len(data) + 1):
            assert (
                codec.join(codec.reduce(data[:split]), codec.reduce(data[split:]))
                == expected
            )


def test_small_word_cache_does_not_affect_encoding(monkeypatch, expected_ids):
    monkeypatch.setattr(words, "_CACHE_SLOTS", 4)
    monkeypatch.setattr(words, "_CACHE_BYTES", 300)
    codec = load_byte_pair_codec()
    for text in ["the cat sat on the mat", "on the cat, the mat", "a hat"] * 3:
        assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_round_trip_preserves_edge_cases_and_duplicate_rows(spark, codec, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "word " * 1_000_000)]
    docs = add_conflicting_columns(make_documents_with_ids(spark, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    decoded_df = decode_ids(encode_texts(docs, codec), codec)
    assert decoded_df.columns == [*docs.columns, "decoded"]
    results = decoded_df.select("text", "token_ids", "decoded").toArrow().to_pylist()
    assert len(results) == len(rows)
    for row in results:
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [None, [], [104, 105], [104, None], [256], [-1], [195]]
    df = create_literal_df(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in decode_ids(df, BytePairCodec(SINGLE_BYTE_VOCAB)).collect()
    ]
    assert decoded == [None, b"", b"hi", None, None, None, b"\xc3"]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, codec):
    assert encode_texts(make_documents_df(spark, []), codec).collect() == []
    with pytest.raises(ValueError, match="256 single bytes"):
        BytePairCodec({b"a": 0})


def test_corpus_digests_match_tiktoken(spark, tiny_archive, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_sorted_rows(
        read_table(spark, tiny_archive, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text in docs
        for ids in [expected_ids(text)]
    ]
    assert_rows_equal(byte_pair_round_trip(spark, tiny_archive), expected)
