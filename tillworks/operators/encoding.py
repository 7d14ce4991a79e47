"""Lossless table compression using integer downcasting and dictionary encoding."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from tillworks.functions.numeric import zero_if_null
from tillworks.operators.cleaning import count_labels, project
from tillworks.operators.joins import fits_broadcast, join_star
from tillworks.operators.lookups import lookup_literal
from tillworks.operators.ordering import with_row_number
from tillworks.operators.profiling import TYPE_WIDTHS, profile_schema
from tillworks.session import run_concurrently
from tillworks.sources.scratch import checkpoint, materialize
from tillworks.sources.writers import write_parquet, write_partitioned

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class CompactTable:
    """A table encoded by :func:`shrink`, with the metadata needed to decode it."""

    rows: DataFrame
    dictionaries: DataFrame
    sizes: DataFrame
    coded_columns: Sequence[str]
    original_schema: StructType

    def store(self, output_dir: str) -> "CompactTable":
        """Write the rows, sizes and one dictionary per encoded column, and return a table backed by those files."""
        writes = [
            partial(write_parquet, self.rows, f"{output_dir}/rows.parquet"),
            partial(
                write_partitioned,
                self.dictionaries,
                f"{output_dir}/dictionaries.parquet",
                ["column_name"],
            ),
            partial(write_parquet, self.sizes, f"{output_dir}/sizes.parquet"),
        ]
        rows, dictionaries, sizes = run_concurrently(self.rows.sparkSession, writes)
        return replace(self, rows=rows, dictionaries=dictionaries, sizes=sizes)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original labels and types in rows from this table. Columns added after encoding are unchanged."""
        decoded = decode_categories(df, self.dictionaries, self.coded_columns)
        original_fields = {field.name: field for field in self.original_schema}
        return project(
            decoded,
            StructType(
                [original_fields.get(field.name, field) for field in decoded.schema]
            ),
        )


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``code`` and ``label``, numbering each column's labels from 0 in code point order."""
    numbered = with_row_number(
        count_labels(df, columns), ["label"], "code", by=["column_name"], start=0
    )
    return materialize(numbered.select("column_name", "code", "label"))


def encode_categories(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the labels in ``columns`` with their codes. Null and unknown labels are encoded as null."""
    return translate(df, dictionaries, columns, "label", "code")


def decode_categories(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the codes in ``columns`` with their labels."""
    return translate(df, dictionaries, columns, "code", "label")


def translate(
    df: DataFrame,
    mapping: DataFrame,
    columns: Sequence[str],
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Map values from ``source_col`` to ``target_col`` using the ``mapping`` rows for each ``column_name``."""
    lookups = {
        name: mapping.filter(col("column_name") == name)
        .select(source_col, target_col)
        .toDF(name, f"_new_{name}")
        for name in columns
    }
    if not fits_broadcast(mapping):
        # A filter inherits the size estimate of the whole mapping. Materialize each lookup so it gets its own.
        lookups = dict(
            zip(
                lookups,
                run_concurrently(
                    df.sparkSession,
                    [partial(materialize, lookup) for lookup in lookups.values()],
                ),
            )
        )
    translated = join_star(df, lookups).select(
        *(f"_new_{name}" if name in lookups else name for name in df.columns)
    )
    return translated.toDF(*df.columns)


def narrowest_integer_type(minimum: Column, maximum: Column) -> Column:
    """Return the name of the narrowest signed integer type that fits the range, or ``tinyint`` if it is null."""
    # In two's complement, -128 needs the same number of bits as 127.
    magnitude = greatest(bitwise_not(minimum), maximum, lit(0))
    return coalesce(
        *(
            when(magnitude <= 2 ** (8 * TYPE_WIDTHS[name] - 1) - 1, name)
            for name in INTEGER_TYPES
        )
    )


def downcast_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each integer column in ``columns`` to the narrowest type that fits all its values."""
    ranges = profile_schema(df.select(*columns)).filter(
        col("data_type").isin(*INTEGER_TYPES)
    )
    target_types = ranges.select(
        "column_name", narrowest_integer_type(col("minimum"), col("maximum"))
    ).collect()
    return df.withColumns(
        {name: col(name).cast(target_type) for name, target_type in target_types}
    )


def shrink(
    df: DataFrame, labels: Sequence[str], narrow_integers: bool = True
) -> CompactTable:
    """Dictionary-encode the string columns in ``labels``, optionally downcast integers, and report the savings.

    ``sizes`` lists each column's type and logical bytes before and after, including dictionaries, plus
    a ``total`` row. It is derived from the column profile, so the encoded table is not scanned.
    """
    jobs = [
        partial(build_dictionaries, df, labels),
        partial(checkpoint, profile_schema(df)),
    ]
    dictionaries, profile = run_concurrently(df.sparkSession, jobs)
    storage_plan = checkpoint(
        _plan_storage_types(profile, dictionaries, labels, narrow_integers)
    )
    target_types = (
        storage_plan.filter(isnotnull("stored_as"))
        .select("column_name", "stored_as")
        .collect()
    )
    encoded = encode_categories(df, dictionaries, labels).withColumns(
        {name: col(name).cast(target_type) for name, target_type in target_types}
    )
    total = storage_plan.agg(
        *(F.sum(name).alias(name) for name in ("bytes_before", "bytes_after"))
    )
    sizes = storage_plan.drop("stored_as").unionByName(
        total.withColumn("column_name", lit("total")), True
    )
    return CompactTable(encoded, dictionaries, sizes, labels, df.schema)


def _plan_storage_types(
    profile: DataFrame,
    dictionaries: DataFrame,
    labels: Sequence[str],
    narrow_integers: bool,
) -> DataFrame:
    dictionary_sizes = dictionaries.groupBy("column_name").agg(
        count("*").alias("entries"),
        F.sum(octet_length("label")).alias("dictionary_bytes"),
    )
    is_encoded = col("column_name").isin(*labels)
    is_downcast = col("data_type").isin(*INTEGER_TYPES) & lit(narrow_integers)
    dtype = when(
        is_encoded | is_downcast,
        narrowest_integer_type(col("minimum"), coalesce("maximum", "entries")),
    )
    encoded_bytes = col("row_count") * lookup_literal(
        "stored_as", TYPE_WIDTHS
    ) + zero_if_null("dictionary_bytes")
    return (
        profile.join(dictionary_sizes, "column_name", "left")
        .withColumn("stored_as", dtype)
        .select(
            "column_name",
            col("data_type").alias("type_before"),
            when(is_encoded, "category")
            .otherwise(coalesce("stored_as", "data_type"))
            .alias("type_after"),
            col("logical_bytes").alias("bytes_before"),
            coalesce(encoded_bytes, "logical_bytes").alias("bytes_after"),
            "stored_as",
        )
    )
