"""Lookups that enrich a table with columns without adding or dropping rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from tillworks.functions.columns import ColumnLike
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import with_row_number
from tillworks.sources.scratch import materialize


class UnmatchedKeyError(LookupError):
    """Raised when a key has no match in a lookup table that must contain every key."""


def lookup_literal(key: ColumnLike, mapping: Mapping) -> Column:
    """Look up the key in a small dictionary, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Add ``value_cols`` from each key's latest record by ``order_by``, even where they are null."""
    latest = dedup_last(lookup_df.select(key, order_by, *value_cols), key, order_by)
    return join_dimension(df, latest.drop(order_by), key)


def lookup_strict(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add the dimension's columns, eagerly raising :class:`UnmatchedKeyError` for a null or unmatched key."""
    unmatched = df.select(key).distinct().join(dimension, key, "left_anti").head(5)
    if unmatched:
        raise UnmatchedKeyError(
            f"unlisted {key}, for example {[row[key] for row in unmatched]}"
        )
    return join_dimension(df, dimension, key)


def lookup_position(
    df: DataFrame, dimension: DataFrame, index_col: str, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Join each row to the dimension row whose 0-based index, sorted by ``order_by``, equals ``index_col``."""
    return join_dimension(
        df,
        materialize(with_row_number(dimension, order_by, index_col, start=0)),
        index_col,
    )


def lookup_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join: add the values of the key's latest change on or before the row's date.

    Both DataFrames must have ``key`` and ``date_col``; in ``changes`` these must be non-null and unique
    as a pair. Each key's changes are collected into one array, bounded by the number of dates, so this
    is a dimension join: ``df`` is scanned once, and not shuffled if the changes can be broadcast.
    """
    value_cols = [name for name in changes.columns if name not in (key, date_col)]
    history = changes.groupBy(key).agg(
        sort_array(collect_list(struct(date_col, *value_cols))).alias("_changes")
    )
    joined = join_dimension(df, materialize(history), key)
    latest = try_element_at(
        F.filter("_changes", lambda change: change[date_col] <= col(date_col)), lit(-1)
    )
    return joined.withColumn("_latest", latest).select(
        *df.columns, *(f"_latest.{name}" for name in value_cols)
    )
