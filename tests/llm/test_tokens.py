"""Tests for token counts and records against the tokenizer libraries. Data corruption is simulated."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lower
from tokenizers import Tokenizer

from bibliolake.llm.corpus import read_table
from bibliolake.llm.queries import document_token_counts, token_record_checksums
from bibliolake.llm.token_counts import read_cached_counts, count_tokens
from bibliolake.llm.token_records import (
    CorruptRecord,
    frame,
    read_index,
    read_token_records,
    decode_record,
    write_token_records,
)
from bibliolake.llm.vocabularies import FileTokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*"aB e'st1.,!<|>=\n\t\x1c\x85\xa0 éΣİ中̸́", "<|endoftext|>", "'ll"]


@pytest.fixture(scope="module")
def ours():
    return {
        name: FileTokenizer(tokenizer_path(name)) for name in (BYTES, WORDS, PIECES)
    }


@pytest.fixture(scope="module")
def library_ids():
    hf_tokenizers = {
        name: Tokenizer.from_file(tokenizer_path(name)) for name in (BYTES, WORDS)
    }
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECES)
    )

    def encode(name: str, text: str | None) -> list[int]:
        if name == PIECES:
            return sp_processor.encode(text or "")
        return hf_tokenizers[name].encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_token_ids_match_reference_library(ours, library_ids, name, texts):
    encoded = ours[name].encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [library_ids(name, text) for text in texts]


def test_context_dependent_tokenizer_encodes_full_text_without_truncation(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    hf_tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "one, two\nthree. Four"
    expected = hf_tokenizer.encode(text).ids
    hf_tokenizer.enable_truncation(2)
    hf_tokenizer.save(path := str(tmp_path / "other.json"))
    assert FileTokenizer(path).encode(pa.array([text])).to_pylist() == [expected]


@pytest.mark.usefixtures("as_if_large")
def test_counts_edge_case_and_duplicate_rows_and_caches_distinct_texts(
    spark, tmp_path, ours, library_ids
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *["hot"] * 30]),
        (3, "one"),
        (3, "other"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(make_documents_with_ids(spark, rows))
    assert_rows_equal(
        count_tokens(docs, ours[BYTES], str(tmp_path)),
        [
            (doc_id, len((text or "").encode()), len(library_ids(BYTES, text)))
            for doc_id, text in rows
        ],
    )
    n_distinct = len({text or "" for _, text in rows})
    assert read_cached_counts(spark, str(tmp_path), ours[BYTES]).count() == n_distinct


def test_encodes_only_cache_misses_per_tokenizer(spark, tmp_path, ours, library_ids):
    def get_token_counts(name, *texts):
        counts_df = count_tokens(
            make_documents_df(spark, texts), ours[name], str(tmp_path), lower
        )
        return [row[2] for row in collect_sorted_rows(counts_df)]

    cache_entry_df = spark.sql(
        "SELECT unhex(sha2('known', 256)) AS content_digest, 99L AS n_tokens"
    )
    for _concurrent_run in range(2):
        cache_entry_df.write.mode("append").parquet(
            f"{tmp_path}/tokenizer={ours[BYTES].version}"
        )
    assert get_token_counts(BYTES, "KNOWN", "new") == [99, 1]
    cache_files = set(tmp_path.rglob("*"))
    assert get_token_counts(BYTES, "New") == [1] and get_token_counts(BYTES) == []
    assert set(tmp_path.rglob("*")) == cache_files
    assert get_token_counts(PIECES, "known") == [len(library_ids(PIECES, "known"))]


def test_document_token_counts_match_reference_library(
    spark, tiny_archive, library_ids
):
    docs = collect_sorted_rows(
        read_table(spark, tiny_archive, "documents"), "doc_id", "text"
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(library_ids(BYTES, text)))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        document_token_counts(spark, tiny_archive),
        [(*row, row[2] > 512) for row in expected_counts],
    )


def test_decode_record_detects_bit_flips_and_truncation():
    record = frame(b"payload")
    assert decode_record(record) == b"payload" and decode_record(frame(b"")) == b""
    assert zlib.crc32(b"payload").to_bytes(4, "little") not in record
    bit_flipped_records = [
        record[:i] + bytes([byte ^ 1]) + record[i + 1 :]
        for i, byte in enumerate(record)
    ]
    for corrupt_record in [
        *bit_flipped_records,
        *(record[:i] for i in range(len(record))),
    ]:
        with pytest.raises(CorruptRecord):
            decode_record(corrupt_record)


def test_writes_edge_case_and_duplicate_rows_in_order(
    spark, tmp_path, ours, library_ids
):
    rows = [
        (None, "no id"),
        *[(-1, "again")] * 9,
        *enumerate([*EDGE_CASE_TEXTS, "long " * 50_000]),
    ]
    output_dir, eos_id = str(tmp_path / "token files #1"), 70_000
    docs = add_conflicting_columns(make_documents_with_ids(spark, reversed(rows)))
    index = write_token_records(docs, ours[WORDS], output_dir, eos_id, n_files=4)
    sequences = [[*library_ids(WORDS, text), eos_id] for _, text in rows]
    token_offsets = accumulate(map(len, sequences), initial=0)
    assert_rows_equal(
        read_token_records(index, output_dir),
        zip((doc_id for doc_id, _ in rows), token_offsets, sequences),
    )
    with pytest.raises(FileExistsError):
        write_token_records(docs, ours[WORDS], output_dir)


def test_records_support_sequential_scan_shuffling_and_corruption_detection(
    spark, tmp_path, ours
):
    output_dir = str(tmp_path)
    write_token_records(
        make_documents_df(spark, map(str, range(40))),
        ours[WORDS],
        output_dir,
        n_files=3,
    )
    files = sorted((tmp_path / "records").iterdir())
    remaining = b"".join(path.read_bytes() for path in files)
    scanned_ids = []
    while remaining:
        record_size = 16 + int.from_bytes(remaining[:8], "little")
        scanned_ids.append(
            int.from_bytes(decode_record(remaining[:record_size])[:8], "little")
        )
        remaining = remaining[record_size:]
    assert len(files) == 3 and scanned_ids == list(range(40))

    def read_doc_ids(seed):
        records_df = read_token_records(read_index(spark, output_dir, seed), output_dir)
        return [row.doc_id for row in records_df.collect()]

    assert (
        sorted(shuffled_ids := read_doc_ids(1))
        == scanned_ids
        != shuffled_ids
        == read_doc_ids(1)
        != read_doc_ids(2)
    )
    files[1].write_bytes(files[1].read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_doc_ids(None)


def test_empty_input_produces_empty_index(spark, tmp_path, ours):
    index = write_token_records(
        make_documents_df(spark, []), ours[WORDS], str(tmp_path)
    )
    assert read_token_records(index, str(tmp_path)).collect() == []


def test_token_record_checksums_match_reference_library(
    spark, tiny_archive, library_ids
):
    docs = sorted(
        collect_sorted_rows(
            read_table(spark, tiny_archive, "documents"), "doc_id", "text"
        )
    )
    sequences = [np.array([*library_ids(WORDS, text), 2], "<u4") for _, text in docs]
    token_offsets = accumulate(map(len, sequences), initial=0)
    expected = zip(
        dict(docs), token_offsets, map(len, sequences), map(zlib.crc32, sequences)
    )
    assert_rows_equal(token_record_checksums(spark, tiny_archive), expected)
