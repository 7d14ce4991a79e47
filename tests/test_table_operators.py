"""Tests for the cleaning, aggregation, profiling and encoding operators against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, tuples
from tillworks.operators import aggregates, cleaning, encoding, profiling


def column(spark, dtype, values):
    return make_df(spark, f"x {dtype}", [(value,) for value in values])


def test_missing_values_are_imputed_with_rounded_mean(spark):
    imputed_df = cleaning.impute_mean(
        column(spark, "double", [1.0, None, math.nan, 2.0, 2.0, math.inf]), "x"
    )
    assert tuples(imputed_df) == [(1.0,), (1.67,), (1.67,), (2.0,), (2.0,), (1.67,)]
    assert tuples(
        cleaning.impute_mean(column(spark, "double", [None, math.nan]), "x")
    ) == [(None,), (None,)]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, [1, 2, 3]), (2, [1, None, None]), (9, [None] * 3)]
)
def test_masking_follows_order_column(spark, count, expected):
    df = make_df(spark, "place int, x int", [(30, 1), (-4, 2), (7, 3)])
    assert [
        x for _, x in tuples(cleaning.mask_first_n(df, "x", count, "place"))
    ] == expected


def test_deduplication_keeps_whole_row_and_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        "place int, key string, x int",
        [(2, "a", None), (1, "a", 5), (3, None, 1), (4, None, 2)],
    )
    assert_same_rows(
        cleaning.dedup_first(df, "key", "place"), [(1, "a", 5), (3, None, 1)]
    )
    assert_same_rows(
        cleaning.dedup_last(df, "key", "place", rows=F.count("*")),
        [(2, "a", None, 2), (4, None, 2, 2)],
    )


def test_multiplying_narrow_integers_does_not_overflow(spark):
    assert (
        cleaning.derive_product(
            make_df(spark, "a tinyint, b tinyint", [(49, 99)]), "a", "b", "c"
        )
        .first()
        .c
        == 4851
    )


def test_projection_reorders_and_casts_columns(spark):
    projected_df = cleaning.project(
        make_df(spark, "a int, b int, c int", [(1, 2, 3)]), "c double, a tinyint"
    )
    assert (projected_df.dtypes, tuples(projected_df)) == (
        [("c", "double"), ("a", "tinyint")],
        [(3.0, 1)],
    )


def test_sums_and_means_ignore_non_finite_values(spark):
    df = make_df(
        spark,
        "key string, x float",
        [("a", 1.0), ("a", math.nan), ("a", 2.0), (None, 6.0), ("b", None)],
    )
    assert_same_rows(
        aggregates.group_sum(df, ["key"], ["x"]), [("a", 3.0), (None, 6.0), ("b", None)]
    )
    assert_same_rows(
        aggregates.group_mean(df, ["key"], ["x"]),
        [("a", 1.5), (None, 6.0), ("b", None)],
    )
    assert tuples(aggregates.group_sum(df, [], ["x"])) == [(9.0,)]
    assert tuples(aggregates.group_mean(df, [], ["x"])) == [(3.0,)]


def test_monthly_sum_fills_gaps_but_daily_mean_does_not(spark):
    sales = [(datetime(2024, 1, 31), 5), (datetime(2024, 3, 1, 8), 7), (None, 1)]
    df = make_df(spark, "ts timestamp_ntz, x int", sales)
    expected_monthly = [
        (date(2024, 1, 31), 5),
        (date(2024, 2, 29), 0),
        (date(2024, 3, 31), 7),
    ]
    assert_same_rows(aggregates.monthly_sum(df, "ts", ["x"]), expected_monthly)
    assert_same_rows(
        aggregates.daily_mean(df, "ts", ["x"]),
        [(date(2024, 1, 31), 5.0), (date(2024, 3, 1), 7.0)],
    )


def test_ties_are_broken_by_smallest_key(spark):
    totals_df = make_df(
        spark,
        "key string, x int",
        [("b", 5), ("a", 5), ("d", 1), ("c", 1), (None, 5), ("e", None)],
    )
    assert tuples(aggregates.arg_max(totals_df, "key", "x")) == [("a", 5)]
    assert tuples(aggregates.arg_min(totals_df, "key", "x")) == [("c", 1)]
    ranks = {
        key: rank
        for key, _, rank in tuples(aggregates.rank_groups(totals_df, "key", "x"))
    }
    assert ranks == {"a": 1, "b": 2, None: 3, "c": 4, "d": 5, "e": 6}
    assert tuples(aggregates.rank_groups(totals_df, "key", "x", k=2)) == [
        ("a", 5, 1),
        ("b", 5, 2),
    ]


def test_statistics_are_exact(spark):
    df = make_df(
        spark,
        "x int, nothing double, label string",
        [(x, math.nan, "a") for x in (4, 1, 3, 2)],
    )
    expected = [
        ("x", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("nothing", 0, *[None] * 7),
    ]
    assert_same_rows(profiling.profile_stats(df), expected)


def test_schema_profile_counts_values_and_bytes(spark):
    df = make_df(
        spark,
        "a float, b string, c tinyint",
        [(math.nan, "é", -3), (math.inf, "", 4), (None, None, None)],
    )
    assert tuples(profiling.profile_schema(df)) == [
        ("a", 0, "float", 3, 1, 12, None, None),
        ("b", 1, "string", 3, 2, 2, None, None),
        ("c", 2, "tinyint", 3, 2, 3, -3, 4),
    ]


def test_integers_are_downcast_to_narrowest_lossless_type(spark):
    schema = "a bigint, b bigint, c bigint, d bigint, e bigint, f bigint, g double"
    df = make_df(
        spark,
        schema,
        [(-128, 0, -129, 0, -(2**63), None, 0.5), (127, 128, 0, 32768, 0, None, 1.0)],
    )
    downcast_df = encoding.downcast_integers(df, df.columns)
    assert [
        dtype for _, dtype in downcast_df.dtypes
    ] == "tinyint smallint smallint int bigint tinyint double".split()
    assert tuples(downcast_df) == tuples(df)


def test_category_codes_follow_label_sort_order(spark):
    labels_df = column(spark, "string", ["b", "a", None, "b"])
    encoded_df = encoding.encode_categories(
        labels_df, encoding.build_dictionaries(labels_df, ["x"]), ["x"]
    )
    assert tuples(encoded_df) == [(1,), (0,), (None,), (1,)]


def test_encoded_table_round_trips_through_storage(spark, tmp_path):
    rows = [
        (number, f"label {number % 200}", None, ["", " ", None][number % 3])
        for number in range(300)
    ]
    df = make_df(spark, "number bigint, many string, none string, few string", rows)
    encoded_table = encoding.shrink(df, ["many", "none", "few"]).store(str(tmp_path))
    assert [dtype for _, dtype in encoded_table.rows.dtypes] == [
        "smallint",
        "smallint",
        "tinyint",
        "tinyint",
    ]
    decoded_df = encoded_table.decode(encoded_table.rows)
    assert decoded_df.dtypes == df.dtypes
    assert_same_rows(decoded_df, rows)
