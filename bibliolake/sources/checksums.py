"""Compute CRC-32 checksums of whole files, splitting large files across tasks.

A CRC is a polynomial remainder over GF(2), so a file's CRC is the sum (XOR) of the CRCs of its byte
ranges, each multiplied by x to the power of the number of bits that follow the range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from operator import xor

import pyarrow as pa
from pyspark.sql import SparkSession

from bibliolake.runtime.storage import FileEntry
from bibliolake.runtime.task_files import register_pickle_by_value
from bibliolake.sources.byte_streams import (
    buffers,
    digest_with_spark_reader,
    scan_byte_ranges,
    split_into_byte_ranges,
)

# The CRC-32 generator polynomial and x^8, in reflected form (the highest bit is the lowest power).
_DIVISOR, _ONE_BYTE = 0xEDB88320, 1 << 23


def compute_file_checksums(
    spark: SparkSession, files: Sequence[FileEntry]
) -> dict[FileEntry, int]:
    """Compute the CRC-32 of each gzip file's raw bytes in one distributed pass."""
    ranges_by_file = split_into_byte_ranges(spark, files)
    terms = scan_byte_ranges(
        spark, list(chain(*ranges_by_file.values())), _crc32_range_term
    )
    checksums = {
        file: reduce(xor, map(terms.get, file_ranges), 0)
        for file, file_ranges in ranges_by_file.items()
        if all(byte_range in terms for byte_range in file_ranges)
    }
    fallback_files = [file for file in files if file not in checksums]
    return checksums | digest_with_spark_reader(spark, fallback_files, _crc32)


def _crc32(chunks: Iterator[bytes]) -> int:
    return reduce(lambda crc, chunk: zlib.crc32(chunk, crc), chunks, 0)


def _crc32_range_term(file: pa.NativeFile, start: int, end: int) -> int:
    term = _crc32(buffers(file, start, end))
    power = _ONE_BYTE
    trailing_bytes = file.size() - end
    while trailing_bytes:
        if trailing_bytes % 2:
            term = _gf2_multiply(term, power)
        power = _gf2_multiply(power, power)
        trailing_bytes = trailing_bytes // 2
    return term


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b if a >> bit & 1 else 0
        b = b >> 1 ^ (_DIVISOR if b & 1 else 0)
    return product


register_pickle_by_value(__name__)
