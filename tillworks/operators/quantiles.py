"""Exact quantiles for groups of any size.

``F.percentile`` collects a group's distinct values in one task. This module instead counts each value's
frequency, computes a distributed running total of the counts, and reads each quantile from the row whose
cumulative count covers its position.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from tillworks.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per non-empty group, with a quantile column per entry of ``probabilities``. Nulls are ignored.

    With ``interpolate``, quantile p is linearly interpolated at the 0-based position p * (n - 1).
    Otherwise, it is the smallest value whose cumulative relative frequency is at least p.
    """
    value_counts = (
        df.filter(isnotnull(value)).groupBy(*by, value).agg(count("*").alias("_copies"))
    )
    cumulative_counts = with_running_total(value_counts, [value], "_copies", by)
    quantile_fn = _interpolated_quantile if interpolate else _discrete_quantile
    # Compute positions with integer arithmetic: in floating point, 0.07 * 100 is greater than 7.
    return cumulative_counts.groupBy(*by).agg(
        *(
            quantile_fn(value, Fraction(str(probability))).alias(name)
            for name, probability in probabilities.items()
        )
    )


def _interpolated_quantile(value: str, share: Fraction) -> Column:
    scaled_position = f"(group_total - 1) * {share.numerator}"
    lower = _value_at(value, f"{scaled_position} div {share.denominator}").cast(
        "double"
    )
    upper = _value_at(
        value, f"({scaled_position} + {share.denominator - 1}) div {share.denominator}"
    ).cast("double")
    return lower + (upper - lower) * expr(
        f"max({scaled_position} % {share.denominator}) / {share.denominator}"
    )


def _discrete_quantile(value: str, share: Fraction) -> Column:
    rank = f"(group_total * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    return _value_at(value, f"{rank} - 1")


def _value_at(value: str, position: str) -> Column:
    return F.min(when(expr(f"running_total > {position}"), col(value)))
