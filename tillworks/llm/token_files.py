"""Read and write a tokenized corpus as compact binary files, in ascending ``doc_id`` order.

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent tokens take one byte,
and the ranks are encoded with Stream VByte. The output directory contains a ``manifest`` table and ``.svb``
files whose names sort in corpus order. Each file is self-contained, and all integers are little-endian:

    file   "SVB1", u32 number of ranks, u32 token id for each rank, then blocks until EOF
    block  u32 document count, u64 data size in bytes, index, control bytes, data bytes
    index  per document: i64 doc_id, u8 null flag (1 if doc_id is null), u32 token count
"""

import struct
import zlib
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillworks.llm import stream_vbyte
from tillworks.llm.files import Batches, read_files, read_manifest, write_files
from tillworks.llm.frames import broadcast_model, sum_arrays
from tillworks.llm.tokenizing import TextEncoder
from tillworks.llm.words import (
    to_numpy_mask,
    lengths_to_offsets,
    as_byte_view,
    iter_batch_bounds,
    make_text_udf,
)
from tillworks.operators.ordering import sort_rows, with_running_total
from tillworks.sources.scratch import create_owned_scratch_dir
from tillworks.sources.task_files import create_file, file_name, open_file

MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"

_MAGIC = b"SVB1"
_FILE_HEADER_FORMAT = "<4sI"
_BLOCK_HEADER_FORMAT = "<IQ"
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, output_dir: str
) -> DataFrame:
    """Tokenize each ``text`` once without truncation, write the token files and return the manifest.

    A null or empty text encodes to just the end-of-text id. Duplicate rows are preserved. Null ``doc_id`` values
    sort last, and ties are broken by a hash of the tokens. Empty input produces no token files. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_model(docs, encoder)
    id_type = encoder.id_type
    encode_udf = make_text_udf(
        lambda texts: broadcast_encoder.value.encode(texts), "binary"
    )
    encoded = docs.select(col("doc_id").cast("bigint"), encode_udf("text").alias("ids"))
    staging_dir = create_owned_scratch_dir(spark, "tokens")
    encoded.write.parquet(f"{staging_dir.path}/rows", compression="zstd")
    staged = spark.read.schema(encoded.schema).parquet(f"{staging_dir.path}/rows")

    def count_token_ids(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for start, stop in iter_batch_bounds(batch["ids"]):
            acc += np.bincount(
                as_byte_view(batch["ids"][start:stop]).view(id_type), minlength=len(acc)
            )

    counts = sum_arrays(staged.select("ids"), (encoder.id_count,), count_token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable").astype("<u4")
    id_to_rank = np.argsort(ids_by_frequency).astype("<u4")
    rank_to_id = ids_by_frequency[: np.count_nonzero(counts)]

    def write_partition(path_prefix: str, batches: Batches) -> Batches:
        blocks = (
            batch[start:stop]
            for batch in batches
            for start, stop in iter_batch_bounds(batch["ids"])
        )
        if (first_block := next(blocks, None)) is None:
            return
        path = f"{path_prefix}.svb"
        num_docs = 0
        num_tokens = 0
        with create_file(path) as file:
            file.write(
                struct.pack(_FILE_HEADER_FORMAT, _MAGIC, len(rank_to_id))
                + rank_to_id.tobytes()
            )
            for block in chain([first_block], blocks):
                num_docs += len(block)
                num_tokens += _write_block(file, block, id_type, id_to_rank)
            entry = {
                "file": file_name(path),
                "n_documents": num_docs,
                "n_tokens": num_tokens,
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = sort_rows(
        staged.withColumn("tie", xxhash64("ids")), ["doc_id", "tie"]
    ).drop("tie")
    manifest = write_files(sorted_docs, output_dir, write_partition, MANIFEST_SCHEMA)
    staging_dir.remove()
    return manifest


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode the token files into one row per document.

    ``start`` is the document's token offset in the corpus, and ``n_tokens`` is its token count, including the
    end-of-text id. ``ids_crc32`` is the CRC-32 of its token ids as little-endian 32-bit integers. The ``ids``
    column is appended if ``with_ids`` is true. A corrupt file fails the job.
    """
    manifest = with_running_total(
        read_manifest(spark, input_dir, MANIFEST_SCHEMA), ["file"], "n_tokens"
    )

    def decode_file(path: str, entry: dict) -> Batches:
        token_offset = entry["running_total"] - entry["n_tokens"]
        with open_file(path) as file:
            for index, ids in read_blocks(file):
                offsets = lengths_to_offsets(index["n_tokens"])
                columns = {
                    "doc_id": pa.array(
                        index["doc_id"].copy(), mask=index["no_id"].copy()
                    ),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int64)
                    )
                yield pa.record_batch(columns)
                token_offset += len(ids)
        if token_offset != entry["running_total"]:
            raise ValueError(f"{path} doesn't hold the tokens that the manifest lists")

    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<bigint>" * with_ids
    )
    return read_files(manifest, input_dir, decode_file, schema)


def read_blocks(file: BinaryIO):
    """Yield the index and decoded token ids of each block in an open file. Usable in a training loop without Spark."""
    magic, num_ranks = struct.unpack(
        _FILE_HEADER_FORMAT, _read_exactly(file, struct.calcsize(_FILE_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("not a token file")
    rank_to_id = np.frombuffer(_read_exactly(file, 4 * num_ranks), "<u4")
    while first_byte := file.read(1):
        num_docs, data_size = struct.unpack(
            _BLOCK_HEADER_FORMAT,
            first_byte + _read_exactly(file, struct.calcsize(_BLOCK_HEADER_FORMAT) - 1),
        )
        index = np.frombuffer(
            _read_exactly(file, num_docs * _INDEX_DTYPE.itemsize), _INDEX_DTYPE
        )
        num_tokens = int(index["n_tokens"].sum())
        control_bytes = _read_exactly(
            file, stream_vbyte.count_control_bytes(num_tokens)
        )
        yield index, rank_to_id[
            stream_vbyte.decode(
                control_bytes, _read_exactly(file, data_size), num_tokens
            )
        ]


def _write_block(
    file: BinaryIO, block: pa.RecordBatch, id_type: np.dtype, id_to_rank: np.ndarray
) -> int:
    ids = as_byte_view(block["ids"]).view(id_type)
    index = np.empty(len(block), _INDEX_DTYPE)
    index["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
    index["no_id"] = to_numpy_mask(block["doc_id"].is_null())
    index["n_tokens"] = pc.binary_length(block["ids"]).to_numpy() // id_type.itemsize
    control_bytes, data = stream_vbyte.encode(id_to_rank[ids])
    for section in (
        struct.pack(_BLOCK_HEADER_FORMAT, len(block), len(data)),
        index.tobytes(),
        control_bytes,
        data,
    ):
        file.write(section)
    return len(ids)


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the token file is cut off")
    return data
