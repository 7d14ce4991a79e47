"""Arithmetic on amounts and quantities that may be null, NaN or stored in narrow types."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from tillworks.functions.columns import ColumnLike, as_column


def finite(column: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinity with null so that aggregates skip them."""
    value = as_column(column).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < math.inf, value)


def zero_if_null(column: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def cents_or_null(amount: ColumnLike) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Non-finite amounts become null.

    Under ANSI mode, an amount that overflows (see :func:`exceeds_cents`) fails the job.
    """
    scaled = finite(amount) * 100
    # Casts truncate, so the doubled fraction carries one exactly when the fraction reaches 0.5. Unlike
    # ``F.round``, this avoids allocating a BigDecimal per row.
    truncated = scaled.cast("bigint")
    return truncated + ((scaled - truncated) * 2).cast("bigint")


def cents(amount: ColumnLike) -> Column:
    """Convert an amount to integer cents, or 0 if null or non-finite. Integer sums don't depend on row order."""
    return zero_if_null(cents_or_null(amount))


def exceeds_cents(amount: ColumnLike) -> Column:
    """Check whether an amount is finite but overflows a bigint when converted to cents."""
    return coalesce(F.abs(finite(amount) * 100) >= 2.0**63, lit(False))


def round_half_even(column: ColumnLike, scale: int = 2) -> Column:
    """Round like NumPy and pandas: scale the floating-point value, then round half to even.

    ``F.bround`` uses the decimal representation instead and differs for values such as 2.675.
    """
    factor = 10.0**scale
    return rint(as_column(column) * factor) / factor


def round_half_up(column: ColumnLike, scale: int = 2) -> Column:
    """Round half away from zero (commercial rounding)."""
    return F.round(column, scale)


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)
