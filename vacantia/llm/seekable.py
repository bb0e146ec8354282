"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard tool can read a bundle sequentially.
"""

import struct
from itertools import accumulate
from os import SEEK_END
from typing import BinaryIO

import zstandard

# Magic numbers for the seek table's skippable frame and its footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

# Entry: compressed and decompressed frame size. Footer: frame count, flags and magic number.
_ENTRY, _FOOTER = "<II", "<IBI"


class BundleWriter:
    """Builds a bundle by buffering whole records into frames of at least ``frame_bytes``."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames = bytearray()
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    @property
    def size(self) -> int:
        """The number of compressed bytes written so far."""
        return len(self._frames)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the complete bundle."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _FOOTER_MAGIC
        )
        self._frames += struct.pack("<II", _TABLE_MAGIC, len(seek_table)) + seek_table
        return self._frames

    def _close_frame(self) -> None:
        compressed = self._compressor.compress(self._open_frame)
        self._entries.append(
            struct.pack(_ENTRY, len(compressed), len(self._open_frame))
        )
        self._frames += compressed
        self._open_frame.clear()


class BundleReader:
    """Provides random access to a bundle, reading only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        file.seek(-footer_bytes, SEEK_END)
        num_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_bytes))
        if magic != _FOOTER_MAGIC or flags:
            raise ValueError("The bundle does not end in a plain seek table.")
        table_bytes = num_frames * struct.calcsize(_ENTRY)
        file.seek(-footer_bytes - table_bytes, SEEK_END)
        sizes = (size for size, _ in struct.iter_unpack(_ENTRY, file.read(table_bytes)))
        self._starts = [0, *accumulate(sizes)]

    def frame(self, index: int) -> bytes:
        """Read and decompress a frame. The frame's checksum detects corruption."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
