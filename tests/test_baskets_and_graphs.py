"""Test co-occurrence counts and graph algorithms against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, make_df, run_sql, tuples
from tillworks.operators import baskets, pair_tiles
from tillworks.operators.baskets import Baskets
from tillworks.operators.graph import connected_components, page_rank
from tillworks.plans.baskets.network import compute_centrality, product_copurchase_rank


def generate_baskets() -> list[list[int]]:
    """Generate mostly small baskets and some large ones, with one high-frequency item and duplicate rows."""
    rng = random.Random(5)
    items = [-(2**62), *range(-3, 25), 2**62]
    return [
        rng.choices([*items, *[7] * 10], k=rng.choice([1, 2, 3, 4, 4, 9, 30]))
        for _ in range(120)
    ] + [[99, 99]]


def make_baskets(spark, item_lists) -> Baskets:
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(item_lists)
        for item in items
    ] + [(0, None), (None, 1)]
    return Baskets.from_rows(
        make_df(spark, "receipt int, product bigint", rows), ["receipt"], "product"
    )


def count_itemsets(item_lists, size) -> Counter:
    return Counter(
        itemset
        for items in item_lists
        for itemset in combinations(sorted(set(items)), size)
    )


def compute_expected_centrality(item_lists) -> list[tuple]:
    pairs = count_itemsets(item_lists, 2)
    index = {
        node: i for i, node in enumerate({node for pair in pairs for node in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (source, target), weight in pairs.items():
        weights[index[source], index[target]] = weights[
            index[target], index[source]
        ] = weight
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(0)
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    return list(zip(index, (weights > 0).sum(0).tolist(), scores.tolist()))


@pytest.fixture(params=["in place", "one tile", "many tiles"])
def counting_path(request, monkeypatch):
    if request.param != "in place":
        monkeypatch.setattr(baskets, "SMALL_BASKET", 4)
    if request.param == "many tiles":
        monkeypatch.setattr(baskets, "ROWS_PER_ARRAY", 20)
        monkeypatch.setattr(baskets, "ROWS_PER_TILE", 300)
        monkeypatch.setattr(pair_tiles, "CELLS_PER_STEP", 50)


def test_frequent_itemsets_match_brute_force(spark, counting_path):
    item_lists = generate_baskets()
    expected = [
        (list(items), support)
        for size in (2, 3, 4)
        for items, support in count_itemsets(item_lists, size).items()
        if support >= 7
    ]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert_same_rows(make_baskets(spark, item_lists).frequent_sets(7, 4), expected)


def test_centrality_matches_linear_system_solution(spark, counting_path):
    item_lists = generate_baskets()
    assert_same_rows(
        compute_centrality(make_baskets(spark, item_lists)),
        compute_expected_centrality(item_lists),
        tolerance=0.001,
    )


def test_centrality_on_sample_data(spark, sample_dir):
    sql = """SELECT list(product_id) FROM shop_transactions
             WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND product_id IS NOT NULL
             GROUP BY customer_id, ts::DATE"""
    item_lists = [items for (items,) in tuples(run_sql(sql, sample_dir))]
    ranked = tuples(product_copurchase_rank(spark, sample_dir))
    assert_same_rows(ranked, compute_expected_centrality(item_lists), tolerance=0.001)
    assert sum(score for *_, score in ranked) == pytest.approx(1, abs=1e-9)


def test_counts_large_baskets_without_exploding_pairs(spark):
    # Each of the two large baskets has almost two billion pairs.
    large_baskets = make_baskets(
        spark, [range(60_000), range(60_000), [5, 6, 7], [8, 70_000]]
    )
    assert_same_rows(large_baskets.frequent_pairs(3), [(5, 6, 3), (5, 7, 3), (6, 7, 3)])
    degrees = dict(
        tuples(
            make_baskets(spark, [range(60_000), [5, 6], [8, 70_000]]).partner_counts()
        )
    )
    assert (degrees[5], degrees[8], degrees[70_000], len(degrees)) == (
        59_999,
        60_000,
        1,
        60_001,
    )


def test_pairs_from_overlapping_large_baskets_are_distributed_across_partitions(spark):
    pairs = make_baskets(spark, [range(7_000)] * 3).frequent_pairs(3)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 7_000 * 6_999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_large_single_product_basket_creates_no_edges(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ROWS_PER_ARRAY", 5)
    item_lists = [[1] * 50, [2] * 50, [2, 3]]
    assert_same_rows(
        compute_centrality(make_baskets(spark, item_lists)),
        compute_expected_centrality(item_lists),
        tolerance=0.001,
    )


def test_page_rank_on_star_graph_without_broadcasts(spark, as_if_large):
    edges = make_df(
        spark,
        "source int, target int, weight int",
        [(0, leaf, 1) for leaf in range(1, 30)],
    )
    expected = [
        (node, score)
        for node, _, score in compute_expected_centrality(
            [[0, leaf] for leaf in range(1, 30)]
        )
    ]
    assert_same_rows(page_rank(edges), expected, tolerance=0.001)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 950)),
        (2**62, 5000),
        (5000, 2**62),
    ]
    expected = [(node, -100, 300) for node in chain] + [
        (node, 900, 51) for node in [*range(900, 950), 1000]
    ]
    actual = connected_components(make_df(spark, "source bigint, target bigint", edges))
    assert_same_rows(actual, [*expected, (5000, 5000, 2), (2**62, 5000, 2)])


@pytest.mark.parametrize("count", [500, 2000])
def test_hot_pair_in_large_baskets_does_not_cause_task_skew(spark, monkeypatch, count):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 2)
    monkeypatch.setattr(baskets, "ROWS_PER_TILE", 300)
    monkeypatch.setattr(baskets, "MAX_TASKS", 8)
    rng = random.Random(count)
    item_lists = [
        [1, 2, *rng.sample(range(3, 400), rng.choice([0, 1, 2, 3]))]
        for _ in range(count)
    ]
    tiled = make_baskets(spark, item_lists)
    assert (
        max(
            row["count"]
            for row in tiled.tiling.lines.groupBy("tile", "share").count().collect()
        )
        <= 600
    )
    pairs = count_itemsets(item_lists, 2)
    assert_same_rows(
        tiled.frequent_pairs(3),
        [(*pair, support) for pair, support in pairs.items() if support >= 3],
    )
    assert_same_rows(
        tiled.partner_counts(),
        list(Counter(item for pair in pairs for item in pair).items()),
    )
    if count == 500:
        triples = [
            (list(items), support)
            for items, support in count_itemsets(item_lists, 3).items()
            if support >= 3
        ]
        assert_same_rows(tiled.frequent_sets(3, 3).filter("size(items) = 3"), triples)
