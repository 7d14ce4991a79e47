import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from tests.support import assert_same_rows, make_df, get_physical_plan, tuples
from tillworks.operators import ordering
from tillworks.operators.quantiles import exact_quantiles
from tillworks.sources.scratch import checkpoint

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows():
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "a", "", None]),
            rng.choice([None, *range(-5, 30)]),
        )
        for row_id in rng.sample(range(500), 500)
    ] + [(500, "single", 4), (501, "no values", None)]


@pytest.fixture
def table(spark, rows):
    return make_df(spark, "id int, team string, points bigint", rows)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function(table, by):
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("points"), desc("id"))
    numbered = ordering.with_row_number(
        table, ["points", desc("id")], "number", by, start=0
    )
    assert_same_rows(
        numbered, table.withColumn("number", F.row_number().over(window) - 1)
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_function(table, by):
    group_window = Window.partitionBy(*by)
    points_sum = F.sum(coalesce("points", lit(0)))
    running_window = group_window.orderBy("id")
    expected = table.select(
        "*",
        count("*").over(running_window),
        points_sum.over(running_window),
        points_sum.over(group_window),
    )
    assert_same_rows(ordering.with_running_total(table, ["id"], "points", by), expected)


def test_duplicate_rows_are_numbered_and_sorted_across_partitions(spark):
    duplicates = checkpoint(
        spark.range(0, 4000, 1, 16).select(lit("same").alias("value"))
    )
    numbered = ordering.with_row_number(duplicates, ["value"], "number")
    assert sorted(row_number for _, row_number in tuples(numbered)) == list(
        range(1, 4001)
    )
    for result in (numbered, ordering.sort_rows(duplicates, ["value"])):
        partition_ids = [
            partition_id
            for (partition_id,) in tuples(result.select(spark_partition_id()))
        ]
        assert np.bincount(partition_ids).max() < 2000


def test_sorting_puts_nulls_last(table):
    points = [row[2] for row in tuples(ordering.sort_rows(table, ["points"]))]
    assert points == sorted(points, key=lambda value: (value is None, value))


def test_top_k_applies_limit_before_shuffle(table, rows):
    top_per_team = ordering.top_k_rows(table, [desc("id")], 2, by=["team"])
    hot_ids = sorted(row[0] for row in rows if row[1] == "hot")
    assert_same_rows(
        top_per_team.filter("team = 'hot'").select("id", "rank_no"),
        [(hot_ids[-1], 1), (hot_ids[-2], 2)],
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_per_team)
    assert "TakeOrderedAndProject" in get_physical_plan(
        ordering.top_k_rows(table, ["id"], 2)
    )
    assert ordering.head_rows(table).count() == 5


def test_top_k_ranks_correctly_when_k_exceeds_per_task_limit(spark):
    result = ordering.top_k_rows(
        spark.range(3000).withColumn("team", col("id") % 2), ["id"], 1200, by=["team"]
    )
    assert_same_rows(
        result, [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2400)]
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_quantiles_match_numpy(table, rows, interpolate, method):
    quantiles = {"low": 0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1}
    by_team = {}
    for _, team, points in rows:
        if points is not None:
            by_team.setdefault(team, []).append(points)
    expected = [
        (team, *np.quantile(points, list(quantiles.values()), method=method).tolist())
        for team, points in by_team.items()
    ]
    assert_same_rows(
        exact_quantiles(table, "points", quantiles, ["team"], interpolate), expected
    )


def test_preceding_aggregates_match_window_function(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 9, 2), 1) AS team", "nullif(hash(id) % 20, 3) AS value"
    )
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    aggregates = {"total": (F.sum, "value"), "best": (F.max, "value")}
    assert_same_rows(
        ordering.with_preceding_aggregates(df, ["id"], aggregates, by=["team"]),
        expected,
    )
