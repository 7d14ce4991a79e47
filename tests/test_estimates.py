"""Test sketches and samples against exact results, on tables large enough to exceed sketch capacity."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, make_df, run_sql, tuples
from tillworks.plans.estimates import active_customers, distributions, samples
from tillworks.sources.tables import read_tables


@pytest.fixture(scope="module")
def sales() -> pd.DataFrame:
    rng, size = np.random.default_rng(1), 200_000
    days = rng.choice([*range(20), *range(70, 80)], size)
    return pd.DataFrame(
        {
            "customer_id": pd.array(rng.integers(0, 90_000, size), "Int64"),
            "product_id": np.where(
                rng.random(size) < 0.5,
                rng.zipf(1.3, size),
                rng.integers(0, 10**6, size),
            ),
            "region_id": pd.array(rng.choice([1, 1, 1, 2, None], size), "Int64"),
            "amount": np.where(
                rng.random(size) < 0.01, np.nan, rng.lognormal(3, 1, size) - 5
            ),
            "ts": (pd.Timestamp("2021-01-20") + pd.to_timedelta(days, "D")).date,
        }
    )


@pytest.fixture(scope="module")
def transactions(spark, sales, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sales")
    for part in range(4):
        sales[part::4].to_parquet(data_dir / f"{part}.parquet", index=False)
    return spark.read.parquet(str(data_dir))


def test_distinct_customer_estimates_are_within_tolerance_at_every_grain(
    transactions, sales
):
    estimates = tuples(
        active_customers.merge_customer_sketches(
            active_customers.build_customer_sketches(transactions)
        )
    )
    months = (pd.to_datetime(sales.ts) + pd.offsets.MonthEnd(0)).dt.date
    assert len(estimates) == (3 + 1) * (months.nunique() + 1)
    for grain, region, month, row_count, customer_count in estimates:
        in_region = (sales.region_id.fillna(0) == (region or 0)) | (
            "region" not in grain
        )
        group = sales[in_region & ((months == month) | ("month" not in grain))]
        assert row_count == len(group)
        assert customer_count == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=2
        )


def test_distinct_estimates_are_unaffected_by_duplicates_and_row_order(transactions):
    variants = (
        transactions.coalesce(1),
        transactions.union(transactions).repartition(7),
    )
    baseline_df, duplicated_df = (
        active_customers.merge_customer_sketches(
            active_customers.build_customer_sketches(df)
        )
        for df in variants
    )
    assert_same_rows(
        baseline_df.drop("transactions"), duplicated_df.drop("transactions")
    )


def test_rolling_customer_estimates_are_within_tolerance_and_zero_in_long_gaps(
    transactions, sales
):
    estimates = tuples(active_customers.estimate_rolling_customers(transactions))
    days = pd.to_datetime(sales.ts)
    assert len(estimates) == 80
    for day, row_count, *customer_counts in estimates:
        age_days = (pd.Timestamp(day) - days).dt.days
        assert row_count == (age_days == 0).sum()
        exact = [
            sales.customer_id[age_days.between(0, window_days - 1)].nunique()
            for window_days in (1, 7, 30)
        ]
        assert customer_counts == pytest.approx(exact, rel=0.05)


def test_quantile_rank_error_is_within_tolerance(spark, transactions, sales):
    categories = {1: "hot", 2: "", 3: None, 40: "rare"}
    products = make_df(
        spark,
        "shop_products",
        [(product_id, category, 1.0) for product_id, category in categories.items()],
    )
    estimates = tuples(distributions.estimate_amount_quantiles(transactions, products))
    labels = np.array([categories.get(product_id) for product_id in sales.product_id])
    assert len(estimates) == 5
    for is_total, category, count, *values in estimates:
        amounts = sales.amount[(labels == category) | is_total].dropna()
        assert count == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), values, strict=True):
            assert (amounts < value).sum() <= (quantile + 0.001) * count + 1
            assert (amounts <= value).sum() >= (quantile - 0.001) * count - 1


def test_finds_all_heavy_hitters_with_counts_within_tolerance(transactions, sales):
    estimates = tuples(distributions.find_heavy_hitters(transactions))
    for region, products in sales.groupby(sales.region_id.fillna(0)).product_id:
        shares = products.value_counts(normalize=True)
        actual = {
            product: count / total
            for region_id, product, total, count in estimates
            if (region_id or 0) == region
        }
        assert {
            total for region_id, _, total, _ in estimates if (region_id or 0) == region
        } == {len(products)}
        assert (
            set(shares.index[shares >= 0.005])
            <= set(actual)
            <= set(shares.index[shares >= 0.004])
        )
        assert actual == pytest.approx(shares[list(actual)].to_dict(), abs=0.001)


@pytest.mark.parametrize(
    ("tables", "one_in"), [("sample_dir", 100), ("awkward_dir", 3)]
)
def test_sample_has_exact_stratum_sizes_and_is_subset_of_population(
    spark, request, tables, one_in
):
    data_dir = request.getfixturevalue(tables)
    columns = [*samples.STRATA, *samples.SAMPLED_COLUMNS]
    sql = f"SELECT {', '.join(columns)} FROM shop_transactions LEFT JOIN shop_products USING (product_id)"
    population = tuples(run_sql(sql, data_dir))
    sample = samples.stratified_transaction_sample(spark, data_dir, one_in).toArrow()
    sampled_rows = tuples(sample.select(columns))
    weights = sample["weight"].to_pylist()

    sizes = Counter(row[:2] for row in population)
    assert Counter(row[:2] for row in sampled_rows) == {
        stratum: math.ceil(size / one_in) for stratum, size in sizes.items()
    }
    assert sample["stratum_rows"].to_pylist() == [
        sizes[row[:2]] for row in sampled_rows
    ]
    assert Counter(map(repr, sampled_rows)) <= Counter(map(repr, population))
    assert sum(weights) == pytest.approx(len(population))
    for year, row_count in Counter(
        row[-1] and row[-1].year for row in population
    ).items():
        weighted_count = sum(
            weight
            for row, weight in zip(sampled_rows, weights)
            if (row[-1] and row[-1].year) == year
        )
        assert abs(weighted_count - row_count) / len(population) <= 3 / math.sqrt(
            len(sampled_rows)
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir, as_if_large):
    transactions, products = read_tables(
        spark, awkward_dir, "shop_transactions", "shop_products"
    )
    sample = tuples(samples.sample_transactions(transactions, products, 10))
    assert_same_rows(
        samples.sample_transactions(transactions.repartition(5), products, 10), sample
    )
    reseeded_sample = tuples(
        samples.sample_transactions(transactions, products, 10, seed=1)
    )
    assert set(map(repr, reseeded_sample)) != set(map(repr, sample))
