"""Column profiling. Each profile is a DataFrame with one row per column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    inline,
    lit,
    nanvl,
    octet_length,
    stddev_samp,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from tillworks.functions.columns import named_struct
from tillworks.functions.dates import epoch_seconds
from tillworks.functions.numeric import finite, zero_if_null
from tillworks.operators.quantiles import QUARTILES, exact_quantiles

# Bytes per value of the fixed-width types.
TYPE_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
    "date": 4,
    "timestamp": 8,
}


def type_name(field: StructField) -> str:
    """Return a column's SQL type name, normalizing ``timestamp_ntz`` to ``timestamp``."""
    return field.dataType.simpleString().removesuffix("_ntz")


def profile_schema(df: DataFrame) -> DataFrame:
    """Compute the position, type, row count, non-null count and logical size of every column in one pass.

    NaN counts as missing. The logical size is rows times type width, or the total byte length
    for strings; it doesn't depend on file layout or compression. Integer columns also get their
    ``minimum`` and ``maximum``.
    """
    profiles = array(
        *(_column_profile(ordinal, field) for ordinal, field in enumerate(df.schema))
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _column_profile(ordinal: int, field: StructField) -> Column:
    dtype = type_name(field)
    col = F.col(field.name)
    row_count = count("*")
    integer_col = (col if isinstance(field.dataType, IntegralType) else lit(None)).cast(
        "bigint"
    )
    size = (
        row_count * TYPE_WIDTHS[dtype]
        if dtype in TYPE_WIDTHS
        else zero_if_null(F.sum(octet_length(col.cast("string"))))
    )
    return named_struct(
        column_name=lit(field.name),
        column_no=lit(ordinal),
        data_type=lit(dtype),
        row_count=row_count,
        non_null=count(nanvl(col, lit(None)) if dtype in ("float", "double") else col),
        logical_bytes=size,
        minimum=F.min(integer_col),
        maximum=F.max(integer_col),
    )


def profile_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of numeric and date columns.

    Non-finite values are ignored. Dates are converted to epoch seconds and have no standard deviation.
    """
    fields = (
        [df.schema[name] for name in columns]
        if columns
        else [field for field in df.schema if _is_numeric_or_temporal(field)]
    )
    numeric_df = df.select(*map(_as_number, fields))
    stats = numeric_df.agg(array(*map(_summary_stats, fields)).alias("moments")).select(
        inline("moments")
    )
    unpivoted = numeric_df.unpivot([], numeric_df.columns, "column_name", "value")
    quartiles = exact_quantiles(unpivoted, "value", QUARTILES, by=["column_name"])
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "value_count", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def _is_temporal(field: StructField) -> bool:
    return type_name(field) in ("date", "timestamp")


def _is_numeric_or_temporal(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType) or _is_temporal(field)


def _as_number(field: StructField) -> Column:
    return (
        epoch_seconds(field.name) if _is_temporal(field) else finite(field.name)
    ).alias(field.name)


def _summary_stats(field: StructField) -> Column:
    stddev = (
        lit(None).cast("double") if _is_temporal(field) else stddev_samp(field.name)
    )
    return named_struct(
        column_name=lit(field.name),
        value_count=count(field.name),
        mean=avg(field.name),
        std=stddev,
        minimum=F.min(field.name),
        maximum=F.max(field.name),
    )
