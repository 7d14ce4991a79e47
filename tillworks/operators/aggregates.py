"""Grouped aggregations, rankings and date gap filling for reports.

Null, NaN and infinite values are ignored. Null keys form their own group so that unlabelled
revenue is still reported.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    to_date,
)

from tillworks.functions.dates import CalendarUnit, calendar_periods, month_end
from tillworks.functions.numeric import finite, zero_if_null
from tillworks.operators.ordering import head_rows, top_k_rows, with_row_number
from tillworks.sources.scratch import checkpoint


def group_sum(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum each column per group, or globally if there are no keys. The sum is null if there are no valid values."""
    return df.groupBy(*keys).agg(
        *(F.sum(_finite_if_float(df, name)).alias(name) for name in columns)
    )


def group_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Average each column per group, or globally if there are no keys."""
    return df.groupBy(*keys).agg(
        *(avg(_finite_if_float(df, name)).alias(name) for name in columns)
    )


def _finite_if_float(df: DataFrame, name: str) -> Column:
    return (
        finite(name)
        if df.schema[name].dataType.typeName() in ("float", "double")
        else col(name)
    )


def daily_mean(df: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Average each column per calendar ``day`` present in the data. Rows with a null timestamp are dropped."""
    return group_mean(
        df.filter(isnotnull(time_col)).withColumn("day", to_date(time_col)),
        ["day"],
        columns,
    )


def monthly_sum(df: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Sum each column per ``month_end`` from the first month to the last, filling missing months with 0."""
    totals = group_sum(
        df.withColumn("month_end", month_end(time_col)), ["month_end"], columns
    )
    return fill_calendar(totals, "month_end", "month")


def fill_calendar(
    totals: DataFrame, date_col: str, unit: CalendarUnit, by: Sequence[str] = ()
) -> DataFrame:
    """Fill date gaps so that every group has a row for each day or month end in the table's date range.

    Other columns are treated as additive measures and default to 0. Rows with a null date are dropped.
    """
    totals = checkpoint(totals.filter(isnotnull(date_col)))
    dates = totals.agg(
        calendar_periods(F.min(date_col), F.max(date_col), unit)
    ).scalar()
    spine = (
        totals.groupBy(*by)
        .count()
        .select(*by, dates.alias(date_col))
        .withColumn(date_col, explode(date_col))
    )
    agg_exprs = [
        zero_if_null(F.sum(name)).alias(name)
        for name in totals.columns
        if name not in (*by, date_col)
    ]
    return (
        totals.unionByName(spine, allowMissingColumns=True)
        .groupBy(*by, date_col)
        .agg(*agg_exprs)
    )


def rank_groups(
    totals: DataFrame, key_col: str, value_col: str, k: int | None = None
) -> DataFrame:
    """Add a 1-based ``rank_no`` by descending value (nulls last), then by key. Keep only the top ``k`` if given."""
    order_by = [desc_nulls_last(value_col), key_col]
    return (
        with_row_number(totals, order_by, "rank_no")
        if k is None
        else top_k_rows(totals, order_by, k)
    )


def arg_max(totals: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the row with the largest value, breaking ties by smallest key. Rows missing either are ignored."""
    return head_rows(
        totals.dropna(subset=[key_col, value_col]), 1, [desc(value_col), key_col]
    )


def arg_min(totals: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the row with the smallest value, breaking ties by smallest key. Rows missing either are ignored."""
    return head_rows(
        totals.dropna(subset=[key_col, value_col]), 1, [value_col, key_col]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``source_col`` column containing each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
