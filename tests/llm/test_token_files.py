"""Test lossless round trips through Stream VByte encoding and token files."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillworks.llm import stream_vbyte, tokenizing
from tillworks.llm.jobs import token_file_index
from tillworks.llm.token_files import read_blocks, read_token_files, write_token_files
from tillworks.llm.tokenizing import TextEncoder


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(), end_id=1, by_words=True)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_stream_vbyte_layout_matches_spec():
    control, data = stream_vbyte.encode(np.array([1, 0x0200, 0x030000, 0x04000000, 0]))
    assert control == bytes([0b11100100, 0]) and data == bytes(
        [1, 0, 2, 0, 0, 3, 0, 0, 0, 4, 0]
    )


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZ's 1.\n\x1c\x85\u0301\u00a0Σİ")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    packed = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in packed] == [
        ids_of(text) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 20)
    for text in (generate_text(1, 300), generate_text(2, 300)):
        assert np.frombuffer(
            encoder.encode(pa.array([text]))[0].as_py(), encoder.id_type
        ).tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, 0, by_words=True)
    packed = TextEncoder(path, 70_000).encode(pa.array(["a  b\n"]))[0].as_py()
    assert np.frombuffer(packed, "<u4").tolist() == [
        *Tokenizer.from_file(path).encode("a  b\n").ids,
        70_000,
    ]


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, encoder, ids_of, tmp_path, as_if_large
):
    rows = make_edge_case_documents()
    output_dir = str(tmp_path / "token files 100%")
    manifest = write_token_files(
        with_conflicting_columns(documents(spark, rows)), encoder, output_dir
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert manifest.count() > 1
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, ids_of(text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]

    stream = []
    for path in sorted(Path(output_dir).glob("*.svb")):
        with path.open("rb") as file:
            stream += [token for _, ids in read_blocks(file) for token in ids.tolist()]
    assert struct.unpack("<I", path.read_bytes()[8:12]) == (
        np.bincount(stream).argmax(),
    )
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.ids for row in actual
    )

    write_token_files(documents(spark, []), encoder, output_dir)
    assert read_token_files(spark, output_dir).collect() == []


def test_truncated_file_fails_job(spark, encoder, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_text(1, 50))]), encoder, str(tmp_path)
    )
    (path,) = tmp_path.glob("*.svb")
    # Simulate corruption by truncating the file.
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(Exception, match="cut off"):
        read_token_files(spark, str(tmp_path)).collect()


def test_job_reports_offsets_and_checksums(spark, sample_dir, ids_of):
    expected, offset = [], 0
    for row in stored(sample_dir, "documents").sort_by("doc_id").to_pylist():
        ids = ids_of(row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert_same_rows(token_file_index(spark, sample_dir), expected)
