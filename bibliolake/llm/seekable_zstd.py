"""Reader and writer for the seekable Zstandard format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the file as usual.
Its layout, in little-endian byte order::

    uint32 skippable magic | uint32 size of the remaining table
    per frame: uint32 compressed size | uint32 decompressed size | uint32 low half of content XXH64
    uint32 number of frames | uint8 flags | uint32 seekable magic
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard

_HEAD = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class CorruptBundleError(ValueError):
    """Raised when a file is truncated or inconsistent with its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Buffers records into frames of up to ``frame_bytes``; a larger record gets its own frame."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3):
        self.n_bytes = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(_HEAD.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._entries.append(
                _ENTRY.pack(len(compressed), len(self._frame), _checksum(self._frame))
            )
            self.n_bytes += len(compressed)
            self._frame.clear()


class SeekableReader:
    """Loads the seek table from the end of a file, then reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size()
        if size < _HEAD.size + _FOOTER.size:
            raise CorruptBundleError("the file is too short to have a seek table")
        n_frames, *flags_and_magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, size - _FOOTER.size)
        )
        table_start = size - _FOOTER.size - n_frames * _ENTRY.size
        if (
            flags_and_magic != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC]
            or table_start < _HEAD.size
        ):
            raise CorruptBundleError("the file does not end with a seek table")
        self._entries = list(
            _ENTRY.iter_unpack(file.read_at(n_frames * _ENTRY.size, table_start))
        )
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]
        if self._offsets[-1] != table_start - _HEAD.size:
            raise CorruptBundleError(
                "the seek table does not add up to the size of the file"
            )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame after verifying its size and checksum."""
        compressed_size, content_size, checksum = self._entries[index]
        compressed = self._file.read_at(compressed_size, self._offsets[index])
        try:
            content = (
                zstandard.ZstdDecompressor()
                .stream_reader(compressed)
                .read(content_size + 1)
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"frame {index} cannot be unpacked") from error
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise CorruptBundleError(f"frame {index} fails its checksum")
        return content
