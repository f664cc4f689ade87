import io
import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    random_words,
    with_conflicting_columns,
)
from webtally.llm import queries, tokenization
from webtally.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from webtally.llm.token_files import TokenFiles
from webtally.llm.tokenization import Encoder

FRAGMENTS = [
    *" \n\t\r.,!&1aZéΣ東😀'́  \x1c\x85\x00",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def expected_contents(rows):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    start = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 2_000)
    encoder = Encoder.load(name, end_id=7)
    tokenizer = load_reference_tokenizer(name)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()


def test_boundary_sensitive_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(load_reference_tokenizer("byte_bpe_50k.json").to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition), end_id=0)
    text = "one\ntwo\tthree"
    assert encode_texts(encoder, [text, None]) == [
        [*Tokenizer.from_str(encoder.definition).encode(text).ids, 0],
        [0],
    ]


def test_corruption_is_detected_and_isolated_to_its_frame():
    file = io.BytesIO()
    contents = [os.urandom(100), b"", b"abc" * 500]
    writer = FrameWriter(file, level=3)
    for content in contents:
        writer.add(content)
    writer.finish()
    corrupted = bytearray(file.getvalue())
    corrupted[50] ^= 1

    reader = FrameReader(io.BytesIO(corrupted))
    assert list(reader.read([1, 2])) == contents[1:]
    with pytest.raises(CorruptFileError, match="checksum"):
        list(reader.read([0]))
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        (9, "last"),
        (-3, None),
        (4, ""),
        (5, "b"),
        (5, "a"),
        (5, "a"),
        (7, " ".join(random_words(0, 80_000))),
    ]
    rows += [(100 - n, f"Größe {n} 😀") for n in range(30)]
    output_dir = tmp_path / "token files"
    files = TokenFiles(spark, str(output_dir))
    encoder = Encoder.load("byte_bpe_50k.json", end_id=0)
    files.write(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, (None, "no id")]), "ids", "start"
        ),
        encoder,
        shard_tokens=50,
    )

    expected = list(expected_contents(rows))
    assert collect_sorted_rows(files.read()) == expected
    assert collect_sorted_rows(files.read([5, 8, 99])) == [
        row for row in expected if row[0] in (5, 99)
    ]

    shards = [
        (output_dir / name).read_bytes()
        for name, in collect_sorted_rows(files.manifest().select("file"))
    ]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(b"".join(shards), read_across_frames=True)
        .read()
    )
    assert len(shards) > 4
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )
    with pytest.raises(FileExistsError):
        files.write(create_documents_df(spark, ["again"]), encoder)


def test_empty_input_and_32_bit_token_ids_round_trip(spark, tmp_path):
    encoder = Encoder.load("byte_bpe_50k.json", end_id=70_000)
    empty_files = TokenFiles(spark, str(tmp_path / "empty"))
    uint32_files = TokenFiles(spark, str(tmp_path / "wide"))
    empty_files.write(create_documents_df(spark, []), encoder)
    uint32_files.write(create_documents_df(spark, [""]), encoder)
    assert empty_files.read().collect() == []
    assert collect_sorted_rows(uint32_files.read()) == [
        (0, 0, 1, (70_000).to_bytes(4, "little"))
    ]


def test_query_matches_reference_tokenizer(spark, sample_export):
    table = pq.read_table(f"{sample_export}/documents.parquet").to_pydict()
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_contents(zip(table["doc_id"], table["text"]))
    ]
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, sample_export))
        == expected
    )
