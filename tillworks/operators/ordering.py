"""Distributed sorting, row numbering and running totals that avoid single-task windows.

A window such as ``row_number().over(Window.orderBy(...))`` runs in a single task per group. Here the
rows are range-partitioned instead; a slice is one group's rows within one partition. Per-slice
aggregates give each slice its starting offset, and the slices are then processed independently.

In every ``order_by``, a bare column name means ascending with nulls last. Results are deterministic
if rows that tie on the sort keys are interchangeable.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillworks.functions.columns import ColumnLike, as_sort_keys
from tillworks.functions.numeric import zero_if_null
from tillworks.sources.scratch import checkpoint

Measure = tuple[Callable[[str], Column], str]

_SLICE_KEYS = ["_group", "_slice"]
# Up to this rank, Spark applies a window group limit before the shuffle.
_MAX_PRELIMITED_ROWS = 1000


def sort_rows(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Sort globally, breaking ties by source partition so that skewed sort keys are spread across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*as_sort_keys(order_by), "_origin")
        .drop("_origin")
    )


def head_rows(
    df: DataFrame, count: int = 5, order_by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Return the first ``count`` rows without a full sort. The result is deterministic only with ``order_by``."""
    return (df.orderBy(*as_sort_keys(order_by)) if order_by else df).limit(count)


def top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of the table or of each group, with a 1-based ``rank_no``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    if k > _MAX_PRELIMITED_ROWS:
        return with_row_number(df, order_by, "rank_no", by).filter(col("rank_no") <= k)
    candidates = df if by else head_rows(df, k, order_by)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*as_sort_keys(order_by)))
    ranked = candidates.withColumn("rank_no", rank).filter(col("rank_no") <= k)
    return ranked.withColumn("rank_no", col("rank_no").cast("bigint"))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers, globally or per group. Rows are shuffled once."""
    partitioned = _place(df, order_by, by)
    joined = _join_offsets(partitioned, by, {"rows": F.count("*")})
    return joined.select(*df.columns, _row_number(start).alias(output_col))


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnLike], value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_rows`` and ``running_total`` up to and including each row, and its ``group_total``."""
    partitioned = _place(df, order_by, by)
    joined = _join_offsets(
        partitioned, by, {"rows": F.count("*"), "value": F.sum(value)}
    )
    window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        _row_number(1).alias("running_rows"),
        (col("_value_before") + zero_if_null(F.sum(value).over(window))).alias(
            "running_total"
        ),
        col("_value_total").alias("group_total"),
    )


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    measures: Mapping[str, Measure],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over all preceding rows, globally or per group. They are null for the first row.

    Each measure is a tuple of an aggregate function (``F.sum`` or ``F.max``) and a column name.
    """
    partitioned = _place(df, order_by, by)
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*_SLICE_KEYS).orderBy("_row").rowsBetween(*frame_bounds)
    )
    slices = partitioned.groupBy(*_SLICE_KEYS).agg(
        *(agg(value).alias(name) for name, (agg, value) in measures.items())
    )
    offsets = slices.select(
        *_SLICE_KEYS,
        F.count("*").over(preceding_slices).alias("_slices_before"),
        *(
            agg(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, (agg, _) in measures.items()
        ),
    )
    # Safe to broadcast: only a partition's first group can have preceding slices, so at most one row per partition.
    joined = partitioned.join(
        broadcast(offsets.filter("_slices_before > 0")), _SLICE_KEYS, "left"
    )

    def merge_aggs(name: str, agg: Callable[[str], Column], value: str) -> Column:
        offset = col(f"_carried_{name}")
        local = agg(value).over(preceding_rows)
        return (
            greatest(offset, local)
            if agg is F.max
            else coalesce(offset + local, offset, local)
        )

    return joined.select(
        *df.columns,
        *(merge_aggs(name, *measure).alias(name) for name, measure in measures.items()),
    )


def _place(
    df: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, then checkpoint because Spark resamples the range bounds on every evaluation."""
    sort_keys = as_sort_keys([*by, *order_by])
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "_origin"
    )
    position_cols = {
        # Struct equality is null-safe on its fields, so a null key forms a regular group.
        "_group": struct(*by) if by else lit(True),
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return checkpoint(
        partitioned.drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_cols)
    )


def _join_offsets(
    partitioned: DataFrame, by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Add each measure's sum over the group's preceding slices, and over all of its slices."""
    slices = partitioned.groupBy(*_SLICE_KEYS).agg(
        F.min("_row").alias("_first_row"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    group_window = Window.partitionBy("_group")
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.select(
        *_SLICE_KEYS,
        "_first_row",
        *(
            zero_if_null(F.sum(name).over(preceding_slices)).alias(f"_{name}_before")
            for name in measures
        ),
        *(
            zero_if_null(F.sum(name).over(group_window)).alias(f"_{name}_total")
            for name in measures
        ),
    )
    # Without groups there is only one offset row per partition, so the offsets can be broadcast.
    return partitioned.join(offsets if by else broadcast(offsets), _SLICE_KEYS)


def _row_number(start: int) -> Column:
    return expr(f"_rows_before + (_row - _first_row) + {start}")
