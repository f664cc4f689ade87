"""Token streams for a batch of pages, split once and stored dictionary-encoded."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from webtally.llm.arrays import mix64, offsets_of, positions_in_sequence
from webtally.llm.words import Words, from_utf8_bytes, utf8_bytes

# A page's host, followed by the tokens of each of its blocks.
Stream = tuple[str, ...]

_PART_TYPES = np.uint64, np.uint8, np.int32, np.int64, np.int64, np.int64


@dataclass(frozen=True)
class TokenStreams:
    """Encoded pages: `hosts` has one hash per page, `tokens.offsets` delimits blocks and `first_blocks` pages."""

    hosts: np.ndarray
    tokens: Words
    first_blocks: np.ndarray

    @classmethod
    def of(cls, streams: Collection[Stream]) -> TokenStreams:
        blocks = pa.array(
            [block for stream in streams for block in stream[1:]], pa.large_string()
        )
        block_tokens = pc.split_pattern(blocks, " ")
        encoded = block_tokens.values.dictionary_encode()
        host_hashes = np.array(
            [xxhash.xxh3_64_intdigest(stream[0].encode()) for stream in streams],
            np.uint64,
        )
        tokens = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            block_tokens.offsets.to_numpy(),
        )
        return cls(
            host_hashes, tokens, offsets_of([len(stream) - 1 for stream in streams])
        )

    @classmethod
    def unpacked(cls, buffers: list[bytes]) -> TokenStreams:
        """Deserialize the compressed buffers produced by `packed`."""
        host_hashes, vocab_bytes, token_ids, *lengths = map(
            _decompress_array, buffers, _PART_TYPES
        )
        vocab_offsets, block_offsets, first_blocks = map(offsets_of, lengths)
        return cls(
            host_hashes,
            Words(
                from_utf8_bytes(vocab_bytes, vocab_offsets), token_ids, block_offsets
            ),
            first_blocks,
        )

    def packed(self) -> list[bytes]:
        vocab_bytes, vocab_offsets = utf8_bytes(self.tokens.vocabulary)
        lengths = map(np.diff, (vocab_offsets, self.tokens.offsets, self.first_blocks))
        return list(
            map(
                _compress_array,
                (self.hosts, vocab_bytes, self.tokens.entries, *lengths),
                _PART_TYPES,
            )
        )

    def page_offsets(self) -> np.ndarray:
        return self.tokens.offsets[self.first_blocks]

    def hashes(self) -> np.ndarray:
        """Return a hash of each token, salted with its page's host."""
        return mix64(
            self.tokens.hashes() ^ np.repeat(self.hosts, np.diff(self.page_offsets()))
        )

    def texts(self, selections: list[list[tuple[int, int]]]) -> pa.Array:
        """Build one text per selection, given as a list of (block index, trailing token count) pairs."""
        block_indices, lengths = (
            np.array([pair for selection in selections for pair in selection], np.int64)
            .reshape(-1, 2)
            .T
        )
        offsets = offsets_of(lengths)
        token_positions = np.repeat(
            self.tokens.offsets[block_indices + 1] - lengths, lengths
        ) + positions_in_sequence(offsets)
        words = self.tokens.vocabulary.take(self.tokens.entries[token_positions])
        word_lists = pa.LargeListArray.from_arrays(
            offsets[offsets_of(list(map(len, selections)))], words
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def _compress_array(values: np.ndarray, kind: type) -> bytes:
    """Byte-shuffle and compress `values`. Grouping bytes by their position in each value improves compression."""
    byte_matrix = (
        values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize)
    )
    return zstandard.compress(byte_matrix.T.ravel())


def _decompress_array(content: bytes, kind: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(kind)
