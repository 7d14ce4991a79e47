"""Batch writers. All use Spark's overwrite mode, so rerunning a job replaces its output."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

from tillworks.session import run_concurrently, get_shuffle_partitions
from tillworks.sources import filesystem
from tillworks.sources.formats import CSV_DIALECT, JSON_WRITE_OPTIONS, TIMESTAMP_FORMATS
from tillworks.sources.readers import inline_table, scan_parquet
from tillworks.sources.task_files import move_files

JSON_ARRAY_BYTES = 32 * 1024 * 1024
FEW_BATCHES = 32


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write an unpartitioned Parquet table and read it back."""
    df.write.parquet(path, mode="overwrite")
    return scan_parquet(df.sparkSession, path, df.schema)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Overwrite a whole partitioned dataset, including partitions absent from ``df``, and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(by)
    )
    return scan_parquet(df.sparkSession, path, df.schema).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header in every file. Nulls and empty strings both become empty fields."""
    df.write.options(**CSV_DIALECT, **TIMESTAMP_FORMATS).csv(
        path, mode="overwrite", emptyValue="", lineSep="\n"
    )


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    df.write.options(**JSON_WRITE_OPTIONS).json(path, mode="overwrite")


def write_json_array(
    df: DataFrame, path: str, bytes_per_file: int = JSON_ARRAY_BYTES
) -> None:
    """Write files that each contain one JSON array of records.

    Each array is built, and later parsed, entirely in memory. The total size is therefore computed first and
    the records are hash-partitioned into enough files to keep each near ``bytes_per_file``.
    """
    records = df.select(to_json(struct("*"), JSON_WRITE_OPTIONS).alias("record"))
    total_bytes = records.agg(F.sum(octet_length("record"))).first()[0] or 1
    num_files = math.ceil(total_bytes / bytes_per_file)
    hashed = records.withColumn(
        "file_no", pmod(F.hash("record", spark_partition_id()), lit(num_files))
    )
    # Spark always writes a file for its first task. The null record ensures that file contains at least "[]".
    padded = hashed.union(inline_table(df.sparkSession, [(None, 0)], hashed.schema))
    json_array = concat(lit("["), array_join(collect_list("record"), ","), lit("]"))
    arrays_df = (
        padded.repartitionById(num_files, "file_no")
        .groupBy("file_no")
        .agg(json_array)
        .drop("file_no")
    )
    arrays_df.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def write_batches(
    df: DataFrame, folder: str, batch_column: str, name_format: str, file_format: str
) -> None:
    """Overwrite ``folder`` with one dataset per batch ID, named ``name_format.format(batch_id)``.

    A single Spark job writes all batches as partitions, which are then renamed. With up to ``FEW_BATCHES`` batches,
    the driver renames them. With more, executors move the files, so the driver doesn't list or move every batch.
    """
    spark = df.sparkSession
    options = {
        "partitionOverwriteMode": "static",
        **(JSON_WRITE_OPTIONS if file_format == "json" else {}),
    }
    batch_ids = df.select(batch_column).distinct()
    if len(collected_ids := batch_ids.head(FEW_BATCHES + 1)) <= FEW_BATCHES:
        df.write.save(folder, file_format, "overwrite", batch_column, **options)
        for (batch_id,) in collected_ids:
            filesystem.rename(
                spark,
                f"{folder}/{batch_column}={batch_id}",
                f"{folder}/{name_format.format(batch_id)}",
            )
        return

    df.limit(0).write.save(folder, file_format, "overwrite", batch_column, **options)
    target = filesystem.qualify_path(spark, folder)
    staging_dir = filesystem.OwnFolder(spark, target, "_stage")
    source = f"{staging_dir.path}/rows"
    df.write.save(source, file_format, partitionBy=batch_column, **options)

    def move_batch(row: Row) -> None:
        move_files(
            f"{source}/{batch_column}={row[0]}",
            f"{target}/{name_format.format(row[0])}",
        )

    batch_ids.repartition(get_shuffle_partitions(spark), batch_column).foreach(
        move_batch
    )
    staging_dir.remove()


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently to ``<folder>/<name>.parquet`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_parquet, df, f"{folder}/{name}.parquet")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, writes)))
