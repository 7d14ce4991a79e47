"""Batch readers for Parquet, JSON Lines, JSON arrays and CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import StringType, StructType

from tillworks.functions.dates import parse_timestamp
from tillworks.session import clone_session
from tillworks.sources import filesystem
from tillworks.sources.formats import CSV_DIALECT, TIMESTAMP_FORMATS

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literal rows embedded in the query plan."""
    records = array(*(struct(*map(lit, row)).cast(as_struct(schema)) for row in rows))
    return (
        spark.range(0, 1, 1, 1).select(inline(records))
        if rows
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer eliminates from joins and unions."""
    return inline_table(spark, [[None] * len(as_struct(schema))], schema).limit(0)


def scan_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit schema may omit columns and widen integer types."""
    return spark.read.load(path, format="parquet", schema=schema)


def scan_parquet_nanos(
    spark: SparkSession, path: str, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Read a Parquet table whose ``timestamp_cols`` may have nanosecond precision, as written by pandas.

    Spark needs ``spark.sql.legacy.parquet.nanosAsLong`` to read these files, so the result is bound to a cloned
    session; write it out before joining it to other DataFrames. Timestamps are truncated to microseconds.
    """
    df = clone_session(
        spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}
    ).read.parquet(path)
    epoch = parse_timestamp(lit("1970-01-01"))
    nanos_cols = [
        name
        for name, dtype in df.dtypes
        if name in timestamp_cols and dtype == "bigint"
    ]
    micros_by_col = {
        name: expr(f"`{name}` div 1000 - int(`{name}` % 1000 < 0)")
        for name in nanos_cols
    }
    return df.withColumns(
        {
            name: epoch + expr("INTERVAL '0.000001' SECOND") * micros
            for name, micros in micros_by_col.items()
        }
    )


def scan_parquet_prefix(
    spark: SparkSession, folder: str, prefix: str, schema: Schema | None = None
) -> DataFrame:
    """Read the Parquet files and datasets whose names start with ``prefix`` from a multi-table directory."""
    return scan_matching(spark, folder, f"{prefix}*", "parquet", schema)


def scan_jsonl(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read well-formed JSON Lines. If no schema is given, inference costs an extra pass over the data."""
    return spark.read.load(path, format="json", schema=schema)


def scan_jsonl_glob(
    spark: SparkSession, folder: str, pattern: str, schema: Schema | None = None
) -> DataFrame:
    """Read all JSON Lines files and datasets in ``folder`` that match a glob into one DataFrame."""
    return scan_matching(spark, folder, pattern, "json", schema)


def scan_matching(
    spark: SparkSession,
    folder: str,
    pattern: str,
    file_format: str,
    schema: Schema | None,
    **options: str,
) -> DataFrame:
    """Read the paths in ``folder`` that match a glob. If none match and a schema is given, the result is empty."""
    filesystem.require_folder(spark, folder)
    if schema and not filesystem.has_glob_match(spark, f"{folder}/{pattern}"):
        return empty_table(spark, schema)
    return spark.read.load(
        f"{folder}/{pattern}", file_format, schema, recursiveFileLookup=True, **options
    )


def scan_json_arrays(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files that each contain one JSON array of records. A malformed file fails the job."""
    return spark.read.json(
        path, schema, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def scan_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with a header. A header or record that doesn't match the schema fails the job."""
    # Only string columns can contain line breaks, and files are splittable only when multiLine is off.
    has_string_cols = any(
        isinstance(field.dataType, StringType) for field in as_struct(schema)
    )
    reader = spark.read.options(**CSV_DIALECT, **TIMESTAMP_FORMATS)
    return reader.csv(
        path, schema, multiLine=has_string_cols, enforceSchema=False, mode="FAILFAST"
    )
