"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from webtally.llm.arrays import mix64, positions_in_sequence

LETTER = r"[\p{L}\p{M}]"
LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded, case-folded words. `entries` index into `vocabulary`; `offsets` delimit the texts."""

    vocabulary: pa.Array
    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, character: str = LETTER_OR_DIGIT) -> Words:
        """Split texts into words, defined as maximal runs of characters matching the pattern `character`."""
        data, text_offsets = utf8_bytes(texts)
        in_word = byte_match_mask(data, character)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[text_offsets] = False
        is_start = in_word & ~prev_in_word[:-1]
        word_bytes = data[in_word]
        words = from_utf8_bytes(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        ).dictionary_encode()
        vocabulary = pc.replace_substring(pc.utf8_lower(words.dictionary), "ß", "ss")
        return cls(
            vocabulary,
            words.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_start), text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        data, offsets = utf8_bytes(self.vocabulary)
        return mix64(
            np.add.reduceat(
                mix64(positions_in_sequence(offsets) * 256 + data), offsets[:-1]
            )
        )[self.entries]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def byte_match_mask(data: np.ndarray, character: str) -> np.ndarray:
    """Return a mask of the bytes whose character matches the pattern `character`. `data` must be valid UTF-8."""
    code_point_mask = _code_point_mask(character)
    byte_mask = np.frombuffer(
        bytearray(data).translate(code_point_mask[:256].tobytes()), bool
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = (
        2
        + (data[lead_positions] >= 0xE0).astype(np.int8)
        + (data[lead_positions] >= 0xF0)
    )
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for byte_index in range(1, width):
            code_points = (code_points << 6) | (data[starts + byte_index] & 0x3F)
        for byte_index in range(width):
            byte_mask[starts + byte_index] = code_point_mask[code_points]
    return byte_mask


@cache
def _code_point_mask(character: str) -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask
