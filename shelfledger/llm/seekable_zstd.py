"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. Decoders that support the seek table can start at any frame.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Buffers records in memory and compresses them in frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames = bytearray()
        self._entries: list[bytes] = []
        self._open_frame = bytearray()

    @property
    def compressed_bytes(self) -> int:
        return len(self._frames)

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        position = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> bytes:
        """Flush any open frame and return the complete file contents, including the seek table."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        return b"".join(
            [
                self._frames,
                _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._open_frame)))
        self._frames += frame
        self._open_frame.clear()


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``."""

    def __init__(self, file: BinaryIO) -> None:
        file.seek(-_FOOTER.size, os.SEEK_END)
        n_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a supported seek table")
        file.seek(-_FOOTER.size - n_frames * _ENTRY.size, os.SEEK_END)
        compressed_sizes = [
            size for size, _ in _ENTRY.iter_unpack(file.read(n_frames * _ENTRY.size))
        ]
        self._starts = list(accumulate(compressed_sizes, initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
