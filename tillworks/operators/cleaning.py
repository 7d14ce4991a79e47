"""Data cleaning: imputation, deduplication, type casting and label normalization."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tillworks.functions.columns import as_column_names
from tillworks.functions.numeric import finite, round_half_even
from tillworks.functions.text import plain_label
from tillworks.operators.joins import join_dimension
from tillworks.sources.readers import Schema, as_struct
from tillworks.sources.scratch import checkpoint


def project(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Overflow raises an error in ANSI mode."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in as_struct(schema)
        )
    )


def derive_product(
    df: DataFrame, left_col: str, right_col: str, output_col: str
) -> DataFrame:
    """Add ``left_col * right_col`` as ``output_col``, widening both operands to 64 bits first."""
    is_integral = all(
        isinstance(df.schema[column].dataType, IntegralType)
        for column in (left_col, right_col)
    )
    result_type = "bigint" if is_integral else "double"
    return df.withColumn(
        output_col, col(left_col).cast(result_type) * col(right_col).cast(result_type)
    )


def mask_first_n(df: DataFrame, column: str, n: int, order_by: str) -> DataFrame:
    """Set ``column`` to null in the first ``n`` rows by ascending ``order_by``, which must be unique."""
    cutoff = (
        df.select(order_by).orderBy(order_by).limit(n).agg(F.max(order_by)).scalar()
    )
    return df.withColumn(
        column, when(col(order_by) <= cutoff, None).otherwise(col(column))
    )


def impute_mean(df: DataFrame, column: str, scale: int = 2) -> DataFrame:
    """Fill null and non-finite values with the mean of the finite values, then round the whole column."""
    mean = df.agg(avg(finite(column))).scalar()
    return df.withColumn(column, round_half_even(coalesce(finite(column), mean), scale))


def dedup_first(
    df: DataFrame, keys: str | Sequence[str], order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by``. Null keys are treated as equal.

    ``order_by`` must be non-null, and rows that tie on it within a key must be identical. ``extra_aggs`` are
    additional aggregates over all rows for the key. Rows are partially aggregated before the shuffle.
    """
    return _dedup_by_key(df, as_column_names(keys), order_by, min_by, extra_aggs)


def dedup_last(
    df: DataFrame, keys: str | Sequence[str], order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Like :func:`dedup_first`, but keep the row with the largest ``order_by``."""
    return _dedup_by_key(df, as_column_names(keys), order_by, max_by, extra_aggs)


def _dedup_by_key(
    df: DataFrame,
    keys: list[str],
    order_by: str,
    agg_fn: Callable[[str, str], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    # Aggregate each column separately instead of as one struct, so fixed-width rows can use hash aggregation.
    agg_exprs = [
        agg_fn(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    deduplicated = df.groupBy(*keys).agg(
        *agg_exprs, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return deduplicated.select(*df.columns, *extra_aggs)


def count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null string value in one pass, returning ``column_name``, ``label`` and ``occurrences``."""
    labels = df.unpivot([], list(columns), "column_name", "label").filter(
        isnotnull("label")
    )
    return labels.groupBy("column_name", "label").agg(count("*").alias("occurrences"))


def find_canonical_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :func:`count_labels` output with each label's most frequent variant as ``preferred_label``.

    Variants differ only in case or leading and trailing spaces. Ties are broken by ascending code point order.
    """
    labels = checkpoint(
        count_labels(df, columns).withColumn("_plain", plain_label("label"))
    )
    most_frequent = min_by("label", struct(-col("occurrences"), "label")).alias(
        "preferred_label"
    )
    canonical_labels = labels.groupBy("column_name", "_plain").agg(most_frequent)
    return join_dimension(labels, canonical_labels, ["column_name", "_plain"]).drop(
        "_plain"
    )
