"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file, ignoring the seek table and other skippable frames.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from webtally.llm.arrays import offsets_of

# Constants and struct layouts from the format specification; all are little-endian.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")  # magic, payload size
ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic


class CorruptFileError(ValueError):
    pass


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def add_skippable(self, content: bytes) -> None:
        """Write a skippable frame, which is excluded from the decompressed stream and embeds its own checksum."""
        self._write(
            _build_skippable_frame(
                SKIPPABLE_MAGIC, struct.pack("<I", _checksum(content)) + content
            ),
            b"",
        )

    def finish(self) -> None:
        footer = FOOTER.pack(
            len(self._entries) // ENTRY.size, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._file.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads the seek table eagerly and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.seek(0, os.SEEK_END) - FOOTER.size
        num_frames, flags, magic = FOOTER.unpack(
            self._bytes(footer_start, footer_start + FOOTER.size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError("the file does not end with a seek table")
        table_start = footer_start - num_frames * ENTRY.size
        entries = np.frombuffer(self._bytes(table_start, footer_start), "<u4").reshape(
            num_frames, 3
        )
        self._starts = offsets_of(entries[:, 0]).tolist()
        self.content_sizes = entries[:, 1]
        self._checksums = entries[:, 2]
        if self._starts[-1] + SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError(
                "the seek table does not match the length of the file"
            )

    def read(self, frame_indices: Iterable[int]) -> Iterator[bytes]:
        """Yield the decompressed content of the given frames, coalescing consecutive frames into one read."""
        for _, group in groupby(
            enumerate(frame_indices), lambda entry: entry[1] - entry[0]
        ):
            run = [frame_index for _, frame_index in group]
            base_offset = self._starts[run[0]]
            data = self._bytes(base_offset, self._starts[run[-1] + 1])
            for frame_index in run:
                yield self._content(
                    frame_index,
                    data[
                        self._starts[frame_index]
                        - base_offset : self._starts[frame_index + 1]
                        - base_offset
                    ],
                )

    def read_skippable(self, frame_index: int) -> bytes:
        payload = self._bytes(
            self._starts[frame_index] + SKIPPABLE_HEADER.size,
            self._starts[frame_index + 1],
        )
        return _verify_checksum(
            payload[4:], int.from_bytes(payload[:4], "little"), frame_index
        )

    def _content(self, frame_index: int, compressed: bytes) -> bytes:
        try:
            if (
                zstandard.frame_content_size(compressed)
                != self.content_sizes[frame_index]
            ):
                raise CorruptFileError(
                    f"frame {frame_index} does not have the size that the seek table gives"
                )
            return _verify_checksum(
                self._decompressor.decompress(compressed),
                self._checksums[frame_index],
                frame_index,
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(start)
        return self._file.read(end - start)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _verify_checksum(content: bytes, checksum: int, frame_index: int) -> bytes:
    if _checksum(content) != checksum:
        raise CorruptFileError(f"frame {frame_index} does not match its checksum")
    return content
