import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import lit

from tests.support import make_df, tuples
from tillworks.functions import dates, draws, numeric
from tillworks.functions.text import plain_label


def evaluate_column_function(spark, dtype, values, func):
    return [
        row[0]
        for row in tuples(
            make_df(spark, f"x {dtype}", [(value,) for value in values]).select(
                func("x")
            )
        )
    ]


def test_finite_converts_nan_and_infinity_to_null(spark):
    assert (
        evaluate_column_function(
            spark, "float", [1.5, math.nan, math.inf, -math.inf, None], numeric.finite
        )
        == [1.5] + [None] * 4
    )


def test_cents_are_rounded_half_away_from_zero(spark):
    amounts = [i / 1000 for i in range(-3000, 3000)] + [
        0.0049999999999999994,
        1e15 + 0.125,
    ]
    expected = [
        int(Decimal(amount * 100).quantize(Decimal(1), ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate_column_function(
        spark, "double", [*amounts, math.nan, None], numeric.cents
    ) == [*expected, 0, 0]


def test_round_half_even_matches_numpy(spark):
    values = np.arange(20_000) / 1000
    assert (
        evaluate_column_function(spark, "double", values, numeric.round_half_even)
        == values.round(2).tolist()
    )


def test_round_half_up_rounds_ties_away_from_zero(spark):
    assert evaluate_column_function(
        spark, "double", [0.125, 0.375, -0.125], numeric.round_half_up
    ) == [0.13, 0.38, -0.13]


def test_safe_ratio_returns_null_unless_denominator_is_positive(spark):
    ratios = evaluate_column_function(
        spark, "int", [4, 0, -1, None], lambda denom: numeric.safe_ratio(lit(1), denom)
    )
    assert ratios == [0.25, None, None, None]


def test_parse_timestamp_supports_patterns_and_raises_on_invalid_input(spark):
    assert evaluate_column_function(
        spark, "string", ["2025-03-04"], dates.parse_timestamp
    ) == [datetime(2025, 3, 4)]
    with_pattern = evaluate_column_function(
        spark, "string", ["4/3/2025"], lambda x: dates.parse_timestamp(x, "d/M/y")
    )
    assert with_pattern == [datetime(2025, 3, 4)]
    with pytest.raises(DateTimeException):
        spark.range(1).select(dates.parse_timestamp(lit("soon"))).collect()


def test_parse_day_accepts_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        " 2024-02-29",
        "2024-02-29T00",
        "",
    ]
    assert (
        evaluate_column_function(spark, "string", inputs, dates.parse_day)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_date_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2021, 9, 5, 0, 30, 0, 250_000)

    def evaluate_in_dst_gap(func):
        return evaluate_column_function(spark, "timestamp_ntz", [dst_gap_ts], func)[0]

    assert (
        evaluate_in_dst_gap(dates.epoch_seconds)
        == (dst_gap_ts - datetime(1970, 1, 1)).total_seconds()
    )
    assert evaluate_in_dst_gap(
        lambda x: dates.add_days(x, lit(-1))
    ) == dst_gap_ts.replace(day=4)
    assert evaluate_in_dst_gap(dates.format_timestamp) == "2021-09-05"
    assert (
        evaluate_in_dst_gap(lambda x: dates.days_between(x, lit("2021-09-04 23:59:00")))
        == 1
    )


def test_calendar_periods_include_both_endpoints(spark):
    start = lit(date(2023, 12, 31))
    end = lit(date(2024, 3, 1))
    periods = [dates.calendar_periods(start, end, unit) for unit in ("month", "day")]
    months, days = spark.range(1).select(*periods).first()
    assert months == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert (days[0], days[-1], len(days)) == (date(2023, 12, 31), date(2024, 3, 1), 62)


def test_plain_label_only_lowercases_and_trims_spaces(spark):
    labels = ["\t DÉCOR\N{NO-BREAK SPACE}", "Pet  Care", "x\n"]
    assert evaluate_column_function(spark, "string", labels, plain_label) == [
        "décor",
        "pet  care",
        "x\n",
    ]


def test_draws_are_uniform_and_independent_and_uuids_are_unique(spark):
    columns = {name: draws.uniform_draw(1, name, "id") for name in ("one", "other")} | {
        "uuid": draws.gen_uuid("id", 1)
    }
    samples = spark.range(50_000).withColumns(columns).toArrow().to_pandas()
    assert 0 <= samples.one.min() and samples.one.max() < 1
    assert np.histogram(samples.one, 10, (0, 1))[0] == pytest.approx(5000, rel=0.05)
    assert abs(samples.one.corr(samples.other)) < 0.02
    assert (
        samples.uuid.is_unique
        and samples.uuid.str.fullmatch(
            "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
        ).all()
    )


def test_cents_support_full_bigint_range(spark):
    assert evaluate_column_function(spark, "double", [5e16, -9e16], numeric.cents) == [
        5 * 10**18,
        -9 * 10**18,
    ]
    assert (
        evaluate_column_function(
            spark, "double", [-1e17, 9e16, math.inf, None], numeric.exceeds_cents
        )
        == [True] + [False] * 3
    )
