"""Tests for gzip CSV file inspection across buffer sizes. The corrupt files are synthetic."""

import gzip
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.operators.csv_framing import compute_framing, summary_of
from bibliolake.sources import csv_folder
from bibliolake.sources.byte_streams import CorruptGzipError, decompress_gzip
from bibliolake.sources.csv_folder import inspect_csv_units, list_csv_units
from tests.support.builders import write_files

CONCEPTS_TABLE = "works_concepts"


def split_into_chunks(content: bytes, size: int) -> list[bytes]:
    return [content[offset : offset + size] for offset in range(0, len(content), size)]


def reference_framing(text: str) -> tuple[bool, int]:
    header, *lines = text.split("\n")
    header_is_open = header.count('"') % 2 == text.count('"') % 2 == 1
    records = [header]
    in_quotes = header.count('"') % 2 and not header_is_open
    for line in lines:
        records.append(f"{records.pop()}\n{line}" if in_quotes else line)
        in_quotes = records[-1].count('"') % 2
    return header_is_open, max(map(len, records))


def make_corrupt_variants(valid: bytes) -> list[bytes]:
    wrong_checksum = valid[:-8] + bytes(4) + valid[-4:]
    wrong_size = valid[:-4] + bytes(4)
    padded = valid + bytes(20)
    truncated_second_member = valid + valid[:30]
    return [
        valid[:-3],
        valid[2:],
        wrong_checksum,
        wrong_size,
        padded,
        truncated_second_member,
    ]


@settings(max_examples=500)
@given(st.text('a"\n', max_size=30))
def test_framing_is_independent_of_chunk_boundaries(text):
    framings = {
        compute_framing([summary_of(split_into_chunks(text.encode(), size))])
        for size in (1, 2, 3, 7, 100)
    }
    assert framings == {reference_framing(text)}


@pytest.mark.parametrize("size", [1, 7, 280, 1 << 20])
def test_decompress_gzip_yields_bounded_chunks_and_detects_corruption(size):
    content = b"W1,C1,1\n" * 500
    chunks = list(
        decompress_gzip(
            split_into_chunks(gzip.compress(content) * 2 + gzip.compress(b""), size),
            size,
        )
    )
    assert b"".join(chunks) == content * 2 and max(map(len, chunks)) <= size
    for corrupt in make_corrupt_variants(gzip.compress(content)):
        with pytest.raises(CorruptGzipError):
            list(decompress_gzip(split_into_chunks(corrupt, size), size))


def test_large_unterminated_record_is_measured_in_bounded_memory():
    compressed = (
        gzip.compress(b'h\n"') + gzip.compress((b"x" * 1023 + b"\n") * 8192) * 80
    )
    tracemalloc.start()
    try:
        assert compute_framing([summary_of(decompress_gzip([compressed]))]) == (
            False,
            (640 << 20) + 1,
        )
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


def test_inspection_result_is_independent_of_buffer_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_folder, "MAX_RECORD_BYTES", 20)
    records = ['W1,"C\n\n1",1'] * 30
    bodies = [['a,"b', *records], ['"a\nb",c', *records], ["h", "x" * 20]]
    bodies += [["h", '"never closed', "W1,C1,1", "W1,C1,1"]]
    files = {f"{CONCEPTS_TABLE}_{n}.csv.gz": body for n, body in enumerate(bodies)}
    units = list_csv_units(spark, write_files(tmp_path, files))
    for size in (1, 13, 280, 1 << 20):
        actual = [
            (bool(u.open_headers), bool(u.fault))
            for u in inspect_csv_units(spark, units, size)
        ]
        assert actual == [(True, False), (False, False), (False, False), (False, True)]


def test_inspection_on_hadoop_only_filesystem_matches_local(spark, tmp_path):
    rng = random.Random(0)
    valid = gzip.compress(
        b'a,"b\n' + b"".join(b"%r,C,1\n" % rng.random() for _ in range(9000))
    )
    for n, content in enumerate(
        [valid, b"", valid + b"\n", *make_corrupt_variants(valid)]
    ):
        (tmp_path / f"{CONCEPTS_TABLE}_{n}.csv.gz").write_bytes(content)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.export.link./csv"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    try:
        for folder in (str(tmp_path), "viewfs://export/csv"):
            units = inspect_csv_units(spark, list_csv_units(spark, folder))
            actual = [(bool(unit.open_headers), bool(unit.fault)) for unit in units]
            assert actual == [(True, False), (False, False), *[(False, True)] * 7]
    finally:
        hadoop_conf.unset(mount_key)
