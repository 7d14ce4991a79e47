"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    transform,
)

from tillworks.functions.draws import uniform_draw
from tillworks.sources.scratch import materialize

_CELLS_PER_CHUNK = 16_384
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets it. Results are unaffected.

    The default allows 64 MB per batch, and each task keeps several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. In a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def broadcast_model(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a model of bounded size, including its class definitions, to the tasks that process ``df``."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def join_skewed(
    df: DataFrame, aggregated_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to an aggregate that has one row per key.

    Adaptive execution splits a hot key across tasks only if both sides come directly from a shuffle, so the
    aggregate is materialized first. This also provides size statistics, so Spark can broadcast it if it is small.
    """
    return df.join(materialize(aggregated_df), on, how)


def sample_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Sample ``doc_id`` and ``text`` for up to ``limit`` documents. The sample is independent of partitioning."""
    return _join_texts(docs, _bottom_k_sample(docs.select("doc_id"), limit).distinct())


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Deterministically sample ``doc_id``, ``label`` (0 or 1) and ``text`` for up to ``limit`` labelled documents.

    Null labels and null ids are ignored. Conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return _join_texts(
        docs,
        _bottom_k_sample(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), limit
        ),
    )


def sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum a fixed-shape array over a DataFrame; ``add_batch(total, batch)`` accumulates one batch in place.

    Each task emits its partial sum once, in chunks. These are summed in one bucket per core and then across buckets,
    so no task has to read a chunk from every input partition. Only the final array is collected.
    """
    schema = "slab int, cells binary"

    def to_record_batch(offset: int, chunk: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"slab": pa.array([offset], pa.int32()), "cells": [chunk.tobytes()]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        for start in range(0, total.size, _CELLS_PER_CHUNK):
            if (chunk := total.ravel()[start : start + _CELLS_PER_CHUNK]).any():
                yield to_record_batch(start, chunk)

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(
            key[0].as_py(),
            sum(
                np.frombuffer(chunk.as_py())
                for batch in batches
                for chunk in batch["cells"]
            ),
        )

    bucket = spark_partition_id() % df.sparkSession.sparkContext.defaultParallelism
    partial_sums = (
        df.mapInArrow(sum_partition, schema)
        .withColumn("lane", bucket)
        .groupBy("slab", "lane")
    )
    result = np.zeros(shape)
    for start, chunk in (
        partial_sums.applyInArrow(sum_chunks, schema)
        .groupBy("slab")
        .applyInArrow(sum_chunks, schema)
        .collect()
    ):
        result.ravel()[start : start + _CELLS_PER_CHUNK] = np.frombuffer(chunk)
    return result


class _PickleByValue:
    """Cloudpickle wrapper that unpickles to the wrapped value. A plain broadcast would pickle its classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _bottom_k_sample(df: DataFrame, limit: int) -> DataFrame:
    sample_key = uniform_draw(0, "sample", "doc_id")
    # Prefilter rows well above the expected cutoff so that tasks don't each send ``limit`` rows.
    candidates = df.filter(sample_key * df.count() < 2 * limit + 100)
    return materialize(candidates.orderBy(sample_key, "doc_id").limit(limit))


def _join_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample of ids. For duplicate ids, keep the lexicographically greatest text."""
    matched_docs = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return matched_docs.groupBy(*sample.columns).agg(F.max("text").alias("text"))
