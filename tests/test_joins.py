from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import assert_same_rows, make_df, get_physical_plan, tuples
from tillworks.operators import encoding, joins, lookups
from tillworks.plans.trade.prices import orders_priced_as_of
from tillworks.sources.scratch import checkpoint, checkpoint_for_joins


@pytest.fixture
def fact(spark):
    keys = [1] * 40 + [None] * 20 + [2, 2, 3, 9]
    return make_df(spark, "line int, key tinyint", enumerate(keys))


@pytest.fixture
def dimension(spark):
    return make_df(
        spark,
        "key bigint, label string",
        [(1, "a"), (1, "twin"), (2, None), (None, "none"), (2**40, "far")],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    fact, dimension, as_if_large, how, match_nulls
):
    condition = (
        fact.key.eqNullSafe(dimension.key) if match_nulls else fact.key == dimension.key
    )
    salted = joins.join_dimension(fact, dimension, "key", how, match_nulls=match_nulls)
    assert "_salt" in get_physical_plan(salted)
    assert_same_rows(salted, fact.join(dimension, condition, how).drop(dimension.key))


def test_small_dimension_is_broadcast_without_shuffle(fact, dimension):
    plan = get_physical_plan(joins.join_dimension(fact, dimension, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, dimension, as_if_large
):
    duplicates = checkpoint(
        spark.range(0, 6400, 1, 64).select(lit(2).cast("bigint").alias("key"))
    )
    joined = joins.join_dimension(duplicates, dimension, "key")
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 2


def test_checkpoint_for_joins_avoids_extra_shuffle_and_sort(
    spark, dimension, as_if_large
):
    joined = checkpoint_for_joins(spark.range(100).toDF("key"), ["key"]).join(
        dimension, "key"
    )
    plan = get_physical_plan(joined)
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert_same_rows(joined, [(1, "a"), (1, "twin"), (2, None)])


def test_rejects_join_types_that_would_duplicate_salted_dimension_rows(fact, dimension):
    with pytest.raises(ValueError, match="how must be"):
        joins.join_dimension(fact, dimension, "key", "full")


def test_literal_lookup_returns_null_for_unmatched_key(spark):
    keys = make_df(spark, "key string", [("A",), ("a",), (None,)])
    assert tuples(keys.select(lookups.lookup_literal("key", {"A": 2.5}))) == [
        (2.5,),
        (None,),
        (None,),
    ]


def test_table_lookup_uses_latest_entry_even_if_null(spark):
    lookup_df = make_df(
        spark,
        "entry int, key int, price int",
        [(2, 1, 12), (1, 1, 10), (3, 2, 5), (4, 2, None)],
    )
    result = lookups.lookup_table(
        make_df(spark, "key int", [(1,), (2,), (3,)]),
        lookup_df,
        "key",
        ["price"],
        "entry",
    )
    assert_same_rows(result, [(1, 12), (2, None), (3, None)])


def test_strict_lookup_raises_for_unmatched_or_null_key(spark):
    regions = make_df(spark, "region string, lat double", [("here", 1.0)])
    assert tuples(
        lookups.lookup_strict(regions.select("region"), regions, "region")
    ) == [("here", 1.0)]
    for key in ("there", None):
        with pytest.raises(lookups.UnmatchedKeyError, match=str(key)):
            lookups.lookup_strict(
                make_df(spark, "region string", [("here",), (key,)]), regions, "region"
            )


def test_position_lookup_uses_row_index_not_id(spark):
    positions = make_df(spark, "position bigint", [(0,), (2,), (2,), (3,), (None,)])
    result = lookups.lookup_position(
        positions, make_df(spark, "id int", [(50,), (-7,), (8,)]), "position", ["id"]
    )
    assert_same_rows(result, [(0, -7), (2, 50), (2, 50), (3, None), (None, None)])


def test_as_of_lookup_does_not_forward_fill_past_null_update(spark):
    days = [date(2025, 1, day_of_month) for day_of_month in range(1, 6)]
    price_changes = make_df(
        spark, "key int, day date, price int", [(1, days[1], 10), (1, days[3], None)]
    )
    df = make_df(spark, "key int, day date", [(1, day) for day in [*days, None]])
    price_by_day = {
        day: price
        for _, day, price in tuples(
            lookups.lookup_as_of(df, price_changes, "key", "day")
        )
    }
    assert price_by_day == dict(zip([*days, None], [None, 10, 10, None, None, None]))


def test_category_encoding_shuffles_only_for_large_dictionaries(spark, settings):
    df = checkpoint(
        spark.range(20_000).selectExpr(
            "md5(string(id)) AS supplier", "string(id % 5) AS segment"
        )
    )
    dictionaries = encoding.build_dictionaries(df, df.columns)
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    assert (
        get_physical_plan(
            encoding.encode_categories(df, dictionaries, df.columns)
        ).count("SortMergeJoin")
        == 1
    )


def test_small_price_list_lookup_scans_orders_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(orders_priced_as_of(spark, sample_dir))
    assert (
        plan.count("FileScan parquet [buyer_id") == 1
        and "Exchange hashpartitioning" not in plan
    )
