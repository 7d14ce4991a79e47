"""Test WARC round trips and reading archives written by other tools."""

import gzip
import hashlib
import io
import tracemalloc

import pytest

from tests.llm.corpus import (
    assert_job_matches_sql,
    generate_text,
    write_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, tuples
from tillworks.llm.jobs import warc_round_trip
from tillworks.llm.tables import SCHEMAS
from tillworks.llm.warc import chunk_pages, read_warc, write_warc
from tillworks.llm.warc_records import read_records, write_record

# The header injected into a URL and the record embedded in a payload are synthetic test data.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://a.test/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    *((page_id, "http://a.test/é", "é" * 500) for page_id in (4, 6, 5, 6, None)),
    *((page_id, "http://a.test/small", "x" * 999) for page_id in (7, 8)),
    *((None, "http://a.test/no-ids", "y" * 1000) for _ in range(2)),
    *((page_id, "http://a.test/hot", "z" * 2000) for page_id in range(-60, 0)),
    (2**63 - 1, "http://a.test/long", "😀" + generate_text("long", 50_000)),
]


def test_job_matches_sql(spark, sample_dir):
    assert all(
        assert_job_matches_sql(spark, warc_round_trip, sample_dir)["intact"].to_pylist()
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_sql_without_broadcasts(
    spark, tmp_path, as_if_large, pages
):
    data_dir = write_corpus(tmp_path, pages=pages)
    assert all(
        assert_job_matches_sql(spark, warc_round_trip, data_dir)["intact"].to_pylist()
    )


def test_chunks_contain_payload_and_running_digest(spark, tmp_path):
    payload = ("é" + generate_text("page", 100)).encode()
    pages = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], [(1, "http://a.test/", payload.decode())])
    )
    write_warc(chunk_pages(pages, chunk_bytes=33), str(tmp_path))
    chunks = read_warc(spark, str(tmp_path), chunk_bytes=100).select(
        "chunk_no", "data", "running_sha1", "is_last"
    )
    assert tuples(chunks) == [
        (
            chunk_no,
            payload[end - 100 : end],
            hashlib.sha1(payload[:end]).hexdigest(),
            end >= len(payload),
        )
        for chunk_no, end in enumerate(range(100, len(payload) + 100, 100))
    ]
    (archive,) = tmp_path.glob("*.warc.gz")
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"\r\n\r\n%b\r\n\r\n" % payload)

    with pytest.raises(Exception, match="out of order"):
        write_warc(
            chunk_pages(pages, chunk_bytes=33).filter("chunk_no != 2"),
            str(tmp_path / "gap"),
        )


def test_reads_uncompressed_and_gzipped_third_party_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: file:a\r\n\tb\r\n"
    record += b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "plain one.warc").write_bytes(record * 2)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(record))
    chunks = read_warc(spark, str(tmp_path), "*.warc*").select(
        "record_type", "url", "page_id", "data"
    )
    assert tuples(chunks) == [("resource", "file:a b", None, b"hello")] * 3


@pytest.mark.parametrize(
    "ending", [b"9\r\n\r\nhello", b"2\r\n\r\nhello\r\n\r\n", b"x\r\n\r\n"]
)
def test_rejects_corrupt_archives(ending):
    # Simulate corruption with an incorrect or non-numeric Content-Length.
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: " + ending), 100))


def test_large_record_is_streamed_with_bounded_memory():
    chunk = bytes(65_536)
    num_chunks = 1024
    archive = io.BytesIO()
    tracemalloc.start()
    write_record(
        archive,
        {"WARC-Type": "resource"},
        b"",
        num_chunks * len(chunk),
        (chunk for _ in range(num_chunks)),
    )
    archive.seek(0)
    size = sum(
        len(data)
        for record in read_records(archive, len(chunk))
        for data in record.chunks
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == num_chunks * len(chunk) and peak < size / 20
