"""Helpers for arguments that may be a column or its name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, struct

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def as_column_names(names: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def as_sort_keys(order_by: Sequence[ColumnLike]) -> list[Column]:
    """Build sort expressions. Column names sort ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**columns: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*alias_columns(**columns))
