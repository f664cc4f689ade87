"""Batch tokenization using a vocabulary file from the `tokenizers` library.

Most words in a corpus repeat, and common tokenizers do not merge tokens across the start of whitespace or a
letter-to-punctuation boundary. Texts are therefore split at these boundaries, and each worker tokenizes only uncached
chunks. The token ids match those of the unsplit texts. Tokenizers without this property fall back to full texts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from webtally.llm.words import from_utf8_bytes, byte_match_mask, utf8_bytes

# Size limit of each worker's chunk-to-token-ids cache. The cache is paged to minimize copying on append.
MEMO_BYTES = 32 << 20
CACHE_PAGES = 16
# Punctuation that never continues a word, unlike an apostrophe or the pipe in a special token.
PUNCTUATION = b"!#$%&*,.:;?"
# Covers every type of split point, to detect tokenizers whose output depends on context across a split.
PROBE_TEXT = "It's one of the  tests,\nin a\r\n\r\n  list:\t1 2.\n\nÉté  à 東京 's ;\n) end \ne.g. R&D: café!! C#?"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON `definition` and end-of-document token id. Serialized in full to the executors."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, tokenizer_dir: str | None = None) -> Encoder:
        """Load the file `name` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
        )

    def largest_id(self) -> int:
        return max(
            self.end_id,
            *_get_token_cache(self.definition).tokenizer.get_vocab().values(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and text offsets. Appends `end_id` to each text, but no other special token."""
        token_ids, offsets = _get_token_cache(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TokenCache:
    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._pages = [self._page(pa.array([], pa.string()))]
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])])
        self._may_cut = (
            self._by_chunks(probe)[0].tolist() == self._ask(probe)[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._may_cut:
            return self._by_chunks(texts)
        token_ids = self._ask(texts.fill_null(""))
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        chunks = from_utf8_bytes(data, split_points).dictionary_encode()
        token_ids = self._recall(chunks.dictionary.cast(pa.string())).take(
            chunks.indices
        )
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks, tokenizing and caching any misses."""
        cached = pa.Table.from_batches(self._pages)
        hits = cached.filter(pc.is_in(cached["chunk"], chunks))
        new_entries = self._page(
            chunks.filter(pc.invert(pc.is_in(chunks, hits["chunk"])))
        )
        self._remember(new_entries)
        entries = pa.concat_batches([*hits.to_batches(), new_entries])
        return entries["ids"].take(pc.index_in(chunks, entries["chunk"]))

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Add entries to the cache. When full, evict the newer half, as the older half holds the frequent words."""
        if self._pages[-1].nbytes < MEMO_BYTES / CACHE_PAGES:
            new_entries = pa.concat_batches([self._pages.pop(), new_entries])
        self._pages.append(new_entries)
        while (
            len(self._pages) > 1
            and sum(page.nbytes for page in self._pages) > MEMO_BYTES
        ):
            del self._pages[len(self._pages) // 2 :]

    def _page(self, chunks: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"chunk": chunks, "ids": self._ask(chunks)})

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Tokenize in small batches, since `Encoding` objects are many times larger than their token ids."""
        batches = (
            texts[start : start + 2048].to_pylist()
            for start in range(0, len(texts), 2048)
        )
        encodings = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encodings)],
            pa.list_(pa.uint32()),
        )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_whitespace = byte_match_mask(data, r"\p{White_Space}")
    is_punctuation = np.frombuffer(
        data.tobytes().translate(bytes(byte in PUNCTUATION for byte in range(256))),
        bool,
    )
    # Split before punctuation only after Latin letters, which all Unicode versions classify the same way.
    is_letter = byte_match_mask(data, "[A-Za-zÀ-ÖØ-öø-ÿ]")
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


@lru_cache(maxsize=1)
def _get_token_cache(definition: str) -> _TokenCache:
    return _TokenCache(definition)
