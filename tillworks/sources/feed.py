"""Read and parse the transaction feed from a landing directory of JSON Lines files.

Each landed file is either a single file or a directory of part files, as Spark writes for large
outputs. Files are read as text and parsed afterwards, so that malformed lines keep their
raw text and can be counted or quarantined.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
    when,
)

from tillworks.functions import json_values
from tillworks.functions.columns import ColumnLike
from tillworks.operators.joins import estimate_size_bytes
from tillworks.session import run_concurrently
from tillworks.sources import filesystem
from tillworks.sources.formats import file_stream_options
from tillworks.sources.readers import empty_table
from tillworks.sources.scratch import materialize, create_scratch_dir
from tillworks.sources.tables import read_table, stream_table

FieldReaders = Mapping[str, Callable[[Column], Column]]

# Files with any other extension are leftover copies, not part of the feed.
FEED_SUFFIX = ".jsonl"

# Field parsers that map a record to the transaction table schema.
TYPED_FIELDS: FieldReaders = {
    "transaction_id": json_values.as_identifier,
    "customer_id": json_values.as_key,
    "product_id": json_values.as_key,
    "region_id": json_values.as_key,
    "quantity": json_values.as_tinyint,
    "amount": json_values.as_number,
    "ts": json_values.as_midnight,
}

# Field parsers for monitoring jobs. Ids are kept as strings, so invalid ids stay visible instead of becoming null.
TEXT_FIELDS: FieldReaders = {
    "transaction_id": json_values.as_text,
    "customer_id": json_values.as_text,
    "product_id": json_values.as_text,
    "region_id": json_values.as_text,
    "amount": json_values.as_number,
    "ts": json_values.as_day,
    "year": json_values.as_int,
}

_LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_SPLIT_BYTES = 16 * 1024 * 1024
_PARTITION_PREFIX = "file_name="
_EMPTY_NAME_PARTITION = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"


def text_fields(*names: str) -> FieldReaders:
    """Return the ``TEXT_FIELDS`` parsers for the given field names."""
    return {name: TEXT_FIELDS[name] for name in names}


def typed_fields(*names: str) -> FieldReaders:
    """Return the ``TYPED_FIELDS`` parsers for the given field names."""
    return {name: TYPED_FIELDS[name] for name in names}


def with_tokens(lines: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Parse ``raw_line`` into a ``tokens`` column: a struct of the named fields, or by default a map of all fields."""
    # Exploding a one-element array keeps the optimizer from inlining the parse expression into every filter.
    parsed = lines.withColumn(
        "tokens", explode(array(json_values.tokenize("raw_line", names)))
    )
    return parsed.withColumn("tokens", json_values.parse_json_object(col("tokens")))


def parse_lines(
    lines: DataFrame, fields: FieldReaders, flag_unfit: bool = False
) -> DataFrame:
    """Drop blank lines and add ``is_object`` and the given fields, parsed from ``raw_line``.

    A field that is missing or has the wrong type becomes null without affecting other fields. With
    ``flag_unfit``, ``has_unfit_value`` indicates whether any field was present but had the wrong type.
    Supports streaming DataFrames.
    """
    parsed = with_tokens(lines.filter(~json_values.is_blank("raw_line")), fields)
    tokens = {name: json_values.get_field_token(col("tokens"), name) for name in fields}
    columns = {name: parse(tokens[name]) for name, parse in fields.items()}
    if flag_unfit:
        type_mismatches = [
            tokens[name].isNotNull() & value.isNull() for name, value in columns.items()
        ]
        columns["has_unfit_value"] = array_contains(array(*type_mismatches), True)
    return parsed.withColumns({"is_object": isnotnull("tokens"), **columns}).drop(
        "tokens"
    )


def parse_records(lines: DataFrame, fields: FieldReaders) -> DataFrame:
    """Parse lines with :func:`parse_lines`, keeping only well-formed JSON objects."""
    return parse_lines(lines, fields).filter("is_object").drop("is_object")


def read_archive(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read ``shop_feed``, the archive table of every raw line with its source file and arrival time.

    Parsing costs far more than reading, so an archive too small for one input split per core
    is repartitioned first. Larger archives are not shuffled.
    """
    archive = read_table(spark, data_dir, "shop_feed")
    lines = stream_table(spark, data_dir, "shop_feed") if streaming else archive
    num_cores = spark.sparkContext.defaultParallelism
    return (
        lines.repartition(num_cores, "line_id")
        if estimate_size_bytes(archive) < num_cores * _SPLIT_BYTES
        else lines
    )


def restore_landing_folder(archive: DataFrame, folder: str) -> None:
    """Append archived feed lines to a landing directory, partitioned by ``file_name``.

    Each task writes its own part files, which avoids both a shuffle and oversized files.
    """
    archive.select("file_name", "raw_line").write.mode("append").partitionBy(
        "file_name"
    ).text(folder)


def restored_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``shop_feed`` to a scratch landing directory and return its path."""
    folder = create_scratch_dir(spark, "landing")
    restore_landing_folder(read_table(spark, data_dir, "shop_feed"), folder)
    return folder


class ReplayedFeed:
    """A persistent landing directory populated from the archive table, so that a stream reading it can resume."""

    def __init__(self, parent: str):
        self._parent = parent
        self.folder = f"{parent}/landing"

    def land(self, archive: DataFrame) -> DataFrame:
        """Write archived lines not yet in the landing directory, and return a stream over that directory.

        Each batch is staged and published as a unit, with a hidden manifest of its line ids. No stream may run during
        this call, since directory renames are not atomic on object stores.
        """
        spark = archive.sparkSession
        filesystem.make_folder(spark, self.folder)
        if existing_batches := filesystem.list_names(spark, self.folder):
            landed_ids = spark.read.parquet(f"{self.folder}/*/_landed/lines")
            archive = materialize(archive.join(landed_ids, "line_id", "left_anti"))
        if not existing_batches or not archive.isEmpty():
            staging_dir = filesystem.OwnFolder(spark, self._parent, "_delivery").path
            writes = [
                partial(restore_landing_folder, archive, f"{staging_dir}/files"),
                partial(
                    archive.select("line_id").write.parquet,
                    f"{staging_dir}/_landed/lines",
                ),
            ]
            run_concurrently(spark, writes)
            filesystem.rename(
                spark,
                staging_dir,
                f"{self.folder}/delivery-{len(existing_batches):06d}",
            )
        return stream_landing_folder(spark, self.folder)


def read_landing_folder(
    spark: SparkSession, folder: str, suffix: str = ""
) -> DataFrame:
    """Return ``file_path`` and ``raw_line`` for every line in the files whose names end in ``suffix``."""
    filesystem.require_folder(spark, folder)
    path = f"{folder}/*{suffix}" if suffix else folder
    if not filesystem.has_glob_match(spark, path):
        return empty_table(spark, "file_path string, raw_line string")
    lines = spark.read.options(**_LINE_OPTIONS).text(path)
    return lines.select("_metadata.file_path", col("value").alias("raw_line"))


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``raw_line`` from the directory's files, oldest first. Source files are not moved or deleted.

    Raises ``FileNotFoundError`` immediately if the directory is missing.
    """
    filesystem.require_folder(spark, folder)
    reader = spark.readStream.options(
        **_LINE_OPTIONS, **file_stream_options(files_per_batch)
    )
    return reader.text(folder).withColumnRenamed("value", "raw_line")


def landed_file_name(spark: SparkSession, folder: str, file_path: ColumnLike) -> Column:
    """Extract the landed file name from the first component of ``file_path`` below ``folder``."""
    components = split(regexp_replace(file_path, "^[^:/]+:(//[^/]*)?/", ""), "/")
    entry = _unescape(components[filesystem.depth(spark, folder)])
    return (
        when(entry == _EMPTY_NAME_PARTITION, "")
        .when(
            entry.startswith(_PARTITION_PREFIX),
            _unescape(substr(entry, lit(len(_PARTITION_PREFIX) + 1))),
        )
        .otherwise(entry)
    )


def _unescape(text: Column) -> Column:
    # Escape "+" first: it is literal in a path, but url_decode treats it as a form-encoded space.
    return url_decode(replace(text, lit("+"), lit("%2B")))
