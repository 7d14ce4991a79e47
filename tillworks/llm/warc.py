"""Read and write WARC archives as a table of chunked records.

Each record has one row per payload chunk, keyed by ``record_id`` and ``chunk_no``. Reads and writes stream
one chunk at a time, so task memory usage is independent of record size.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tillworks.llm.files import Batches, read_files, read_manifest, write_files
from tillworks.llm.frames import text_or_empty
from tillworks.llm.warc_records import read_records, write_record
from tillworks.llm.words import BATCH_BYTES, iter_batch_bounds
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize
from tillworks.sources.task_files import create_file, file_name, open_file

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1000
MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The WARC format requires a target URI for every response.
_PLACEHOLDER_URL = "about:invalid"
_CHUNK_COLUMNS = {
    "file": "string",
    "record_no": "bigint",
    "record_id": "string",
    "record_type": "string",
    "refers_to": "string",
    "page_id": "bigint",
    "url": "string",
    "captured_at": "string",
    "payload_digest": "string",
    "payload_bytes": "bigint",
    "chunk_no": "bigint",
    "is_last": "boolean",
    "running_sha1": "string",
    "data": "binary",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def chunk_pages(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) into one record's chunk rows, ignoring other columns.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` becomes the response and the rest become
    revisits without data. Rows tied for that ID are all responses, and null IDs sort lowest. Record IDs are
    derived from the page ID and payload, so rows that match on both share a record ID.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    ).withColumns(
        {
            "payload_bytes": octet_length("payload").cast("bigint"),
            "payload_digest": F.sha1("payload"),
        }
    )
    # Group by digest rather than payload, and join back only the duplicate digests.
    by_digest = records.filter(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates = by_digest.agg(
        F.max("page_id").alias("response"), count("*").alias("copies")
    ).filter("copies > 1")
    with_response = join_dimension(
        records, materialize(duplicates.drop("copies")), "payload_digest"
    )

    is_revisit = col("response").isNotNull() & ~col("page_id").eqNullSafe(
        col("response")
    )
    starts = sequence(
        lit(1), greatest(octet_length("payload"), lit(1)), lit(chunk_bytes)
    )
    chunks = transform(starts, lambda start: substring("payload", start, chunk_bytes))
    return with_response.select(
        _make_record_id("page_id").alias("record_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, _make_record_id("response")).alias("refers_to"),
        *("page_id", "url", "payload_digest", "payload_bytes"),
        posexplode(when(is_revisit, array(lit(b""))).otherwise(chunks)).alias(
            "chunk_no", "data"
        ),
    )


def write_warc(
    chunks: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write one ``.warc.gz`` file per non-empty partition of :func:`chunk_pages` rows, and return the manifest.

    Does not shuffle. Each record's chunks must still be contiguous and in order, or the job fails.
    """

    def write_partition(stem: str, batches: Batches) -> Batches:
        records = _group_records(batches)
        if (first_record := next(records, None)) is None:
            return
        path, record_count = f"{stem}.warc.gz", 0
        with create_file(path) as file:
            for record_count, rows in enumerate(chain([first_record], records), 1):
                _write_page(file, rows, captured_at)
            manifest_entry = {
                "file": file_name(path),
                "n_records": record_count,
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist([manifest_entry])

    return write_files(chunks, folder, write_partition, MANIFEST_SCHEMA)


def read_warc(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read chunk rows from the archives in a folder's manifest, or from those matching ``pattern`` if given.

    Each row contains its record's fields, its ``data``, and ``running_sha1``, the digest of the payload up to and
    including that chunk. On the ``is_last`` row, this covers the record's entire stored payload. ``payload_digest``
    is the SHA-1 declared in the record header, in hex. A corrupt archive fails the job.
    """
    if pattern is None:
        archives = read_manifest(spark, folder, MANIFEST_SCHEMA)
    else:
        matched_files = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
        archives = matched_files.select(substring_index("path", "/", -1).alias("file"))
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _CHUNK_COLUMNS.items()}
    )

    def read(path: str, _: dict) -> Batches:
        rows, buffered_bytes = [], 0
        for row in _read_rows(path, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"]) + len(row["url"] or "") + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(
        archives,
        folder,
        read,
        ", ".join(f"{name} {dtype}" for name, dtype in _CHUNK_COLUMNS.items()),
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and computed SHA-1 of its full payload.

    A revisit inherits both from the response it references, and reports that response's page ID as ``refers_to``;
    all three are null if the response is missing. ``intact`` is true if the computed and declared digests match.
    """
    columns = (
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        "payload_digest",
        "payload_bytes",
        "running_sha1",
    )
    records = materialize(
        chunks.filter("is_last")
        .select(*columns)
        .withColumnRenamed("payload_digest", "declared")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    revisits = records.filter(is_revisit)

    content = struct("payload_bytes", "running_sha1", col("page_id").alias("response"))
    responses = originals.groupBy(col("record_id").alias("refers_to")).agg(
        F.max(content).alias("content")
    )
    resolved = join_dimension(revisits, responses, "refers_to")
    resolved = resolved.select(
        "record_id", "record_type", "page_id", "declared", "content.*"
    )
    return originals.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        col("running_sha1").alias("payload_digest"),
        "record_type",
        col("response").alias("refers_to"),
        "record_id",
        (col("running_sha1") == col("declared")).alias("intact"),
    )


def _make_record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(":", page_id_col, "payload_digest"))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _group_records(batches: Batches) -> Iterator[Iterator[dict]]:
    """Lazily group consecutive chunk rows by record, without buffering whole records."""

    def iter_numbered_rows() -> Iterator[tuple[int, dict]]:
        record_no, expected_key = 0, None
        for batch in batches:
            for start, stop in iter_batch_bounds(batch["data"]):
                for row in batch[start:stop].to_pylist():
                    if (
                        row["chunk_no"]
                        and (row["record_id"], row["chunk_no"]) != expected_key
                    ):
                        raise ValueError(
                            f"the chunks of {row['record_id']} are out of order"
                        )
                    record_no += row["chunk_no"] == 0
                    expected_key = (row["record_id"], row["chunk_no"] + 1)
                    yield record_no, row

    return (
        (row for _, row in group)
        for _, group in groupby(iter_numbered_rows(), lambda pair: pair[0])
    )


def _write_page(file: pa.NativeFile, rows: Iterator[dict], captured_at: str) -> None:
    first = next(rows)
    is_revisit = first["record_type"] == "revisit"
    headers = {
        "WARC-Type": first["record_type"],
        "WARC-Record-ID": first["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            first["url"] or _PLACEHOLDER_URL,
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(first["payload_digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": first["refers_to"],
        "WARC-Page-ID": first["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    payload_bytes = first["payload_bytes"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    chunks = (row["data"] for row in chain([first], rows))
    write_record(
        file, headers, http_head.encode(), 0 if is_revisit else payload_bytes, chunks
    )


def _read_rows(path: str, chunk_bytes: int) -> Iterator[dict]:
    with open_file(path) as file:
        for record_no, (headers, payload_bytes, chunks) in enumerate(
            read_records(file, chunk_bytes)
        ):
            page_id, url = headers.get("warc-page-id", ""), headers.get(
                "warc-target-uri"
            )
            record = {
                "file": file_name(path),
                "record_no": record_no,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "refers_to": headers.get("warc-refers-to"),
                "page_id": (
                    int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None
                ),
                "url": None if url == _PLACEHOLDER_URL else url,
                "captured_at": headers.get("warc-date"),
                "payload_digest": _parse_sha1_header(
                    headers.get("warc-payload-digest", "")
                ),
                "payload_bytes": payload_bytes,
            }
            sha1, bytes_read = hashlib.sha1(), 0
            for chunk_no, data in enumerate(chunks):
                sha1.update(data)
                bytes_read += len(data)
                chunk = {
                    "chunk_no": chunk_no,
                    "is_last": bytes_read == payload_bytes,
                    "running_sha1": sha1.hexdigest(),
                }
                yield {**record, **chunk, "data": data}


def _parse_sha1_header(header_value: str) -> str | None:
    """Convert a Base32 or hex SHA-1 header to lowercase hex. Return ``None`` for any other format."""
    if match := re.fullmatch(
        "(?i)sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", header_value
    ):
        return (
            base64.b32decode(match[1].upper()).hex() if match[1] else match[2].lower()
        )
    return None
