"""Read and write binary files directly from tasks, for formats that Spark has no writer for.

Each folder has a ``manifest`` table that lists its files, which Spark commits after all tasks have finished.
Readers only open files in the manifest, so files left by failed attempts or an earlier, larger run are ignored.
The folder must be shared by all executors, on a file system that PyArrow can open: a mount, HDFS, S3 or GCS.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillworks.session import get_shuffle_partitions
from tillworks.sources.filesystem import qualify_path
from tillworks.sources.writers import write_parquet

Batches = Iterator[pa.RecordBatch]


def write_files(
    df: DataFrame, folder: str, write_fn: Callable[[str, Batches], Batches], schema: str
) -> DataFrame:
    """Run ``write_fn(stem, batches)`` on each partition, then write and return the manifest rows it yields.

    ``stem`` is the path prefix of the partition's files, without an extension.
    """
    base_path = qualify_path(df.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        return write_fn(
            f"{base_path}/part-{TaskContext.get().partitionId():07d}", batches
        )

    return write_parquet(df.mapInArrow(write_partition, schema), f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest table in ``folder``."""
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def read_files(
    entries: DataFrame,
    folder: str,
    read_fn: Callable[[str, dict], Batches],
    schema: str,
) -> DataFrame:
    """Repartition ``entries`` and run ``read_fn(path, row)`` on each row. The ``file`` column is relative to ``folder``."""
    spark = entries.sparkSession
    base_path = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_fn(f"{base_path}/{entry['file']}", entry)

    return entries.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )
