"""Test models against simple baselines on held-out data, and on sparse or degenerate inputs."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, make_df, get_physical_plan, tuples
from tillworks.models import (
    anomalies,
    forecast,
    profit,
    recommendations,
    repeat_purchase,
    segments,
)
from tillworks.plans.daily.series import daily_units_baseline, compute_baseline_units
from tillworks.sources.tables import read_table, read_tables


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def load_observed_units(data_dir) -> pd.DataFrame:
    sales = pd.read_parquet(f"{data_dir}/daily_sales.parquet").dropna()
    sales = sales[np.isfinite(sales.units)].assign(
        sale_day=lambda pdf: pdf.sale_date.dt.normalize()
    )
    return sales.sort_values("row_no").drop_duplicates(["product", "sale_day"])


def split_purchases(data_dir, *keys) -> tuple[pd.DataFrame, pd.DataFrame]:
    purchases = pd.read_parquet(f"{data_dir}/shop_transactions.parquet").dropna(
        subset=["ts", *keys]
    )
    days = purchases.ts.dt.normalize()
    is_history = days <= days.max() - pd.Timedelta(days=90)
    return purchases[is_history], purchases[~is_history]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_baseline_matches_iterative_sigma_clipping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for product, units in load_observed_units(data_dir).groupby("product").units:
        inliers = units
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
        stddev = float(inliers.std()) if len(inliers) > 1 else None
        expected.append(
            (product, len(units), len(inliers), float(inliers.mean()), stddev)
        )
    assert_same_rows(daily_units_baseline(spark, data_dir), expected)


def test_baseline_removes_outliers_until_convergence(spark):
    units = [0.1] * 30 + [10.0**power for power in range(40)]
    rows = [
        (day, datetime(2025, 1, 1) + timedelta(day), "A", value)
        for day, value in enumerate(units)
    ]
    assert tuples(compute_baseline_units(make_df(spark, "daily_sales", rows))) == [
        ("A", 70, 30, 0.1, 0.0)
    ]


def test_forecasts_outperform_weekday_mean_baseline(spark, sample_dir):
    result = local(forecast.daily_units_forecast(spark, sample_dir))
    observed = load_observed_units(sample_dir)
    history = observed[
        observed.sale_day <= observed.sale_day.max() - pd.Timedelta(days=28)
    ]
    assert len(result) == 28 * history["product"].nunique()

    test = result.dropna()
    weekday_means = history.groupby(
        ["product", history.sale_day.dt.weekday]
    ).units.mean()
    product_means = history.groupby("product").units.mean()
    baseline = [
        weekday_means.get(key, product_means[key[0]])
        for key in zip(test["product"], test.sale_day.dt.weekday)
    ]
    assert (test.forecast_units - test.actual_units).abs().mean() < (
        baseline - test.actual_units
    ).abs().mean()


def test_forecasts_are_finite_and_have_no_holdout_leakage(spark, awkward_dir):
    sales = read_table(spark, awkward_dir, "daily_sales")
    perturbed = sales.withColumn(
        "units", expr("IF(sale_date >= DATE '2021-11-07', units * 3 + 1, units)")
    )
    forecasts = tuples(forecast.backtest(sales).drop("actual_units"))
    assert forecasts and all(math.isfinite(units) for *_, units in forecasts)
    assert_same_rows(forecast.backtest(perturbed).drop("actual_units"), forecasts)


def test_profit_predictions_are_comparable_to_sub_category_margin_baseline(
    spark, sample_dir
):
    orders = pd.read_parquet(f"{sample_dir}/retail_orders.parquet").drop(
        columns="profit"
    )
    result = local(profit.retail_profit_model(spark, sample_dir)).merge(
        orders, on="row_no"
    )
    assert len(result) == np.isfinite(orders.sales_amount).sum()
    in_last_month = result.order_date.dt.to_period(
        "M"
    ) == orders.order_date.max().to_period("M")
    assert (
        result.usage
        == np.select([result.profit.isna(), in_last_month], ["fill", "test"], "train")
    ).all()

    train = result[result.usage == "train"]
    test = result[result.usage == "test"]
    totals = train.groupby("sub_category")[["profit", "sales_amount"]].sum()
    overall_margin = train.profit.sum() / train.sales_amount.sum()
    baseline = test.sales_amount * test.sub_category.map(
        totals.profit / totals.sales_amount
    ).fillna(overall_margin)
    assert (test.predicted_profit - test.profit).abs().mean() < 1.05 * (
        baseline - test.profit
    ).abs().mean()


def test_profit_predictions_are_finite_and_depend_only_on_features(spark, awkward_dir):
    orders = pd.read_parquet(f"{awkward_dir}/retail_orders.parquet")
    result = local(profit.retail_profit_model(spark, awkward_dir)).merge(
        orders, on="row_no"
    )
    assert np.isfinite(result.predicted_profit).all()
    by_features = result.groupby(
        ["sales_amount", "sub_category", "region_name"], dropna=False
    )
    assert by_features.predicted_profit.nunique().max() == 1


def test_segment_inertia_is_comparable_to_reference_k_means(spark, sample_dir):
    result = local(segments.customer_segments(spark, sample_dir))
    log_spend = np.log1p(result.revenue_cents.clip(0) / 100)
    features = np.column_stack(
        [result.recency_days, np.log(result.active_days), log_spend]
    )
    points = (features - features.mean(0)) / features.std(0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    inertias = []
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(0, 5, len(points))
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(1)
        inertias.append(compute_squared_distances(labels).min(1).sum())

    predicted = result.segment.to_numpy()
    assert set(predicted) == set(range(5))
    assert (compute_squared_distances(predicted).argmin(1) == predicted).mean() >= 0.95
    assert compute_squared_distances(predicted)[
        np.arange(len(predicted)), predicted
    ].sum() <= 1.1 * min(inertias)


def test_dense_isolated_cluster_is_split_into_segments(spark):
    rows = [
        (customer_id, 0, 1, 0 if customer_id < 600 else 99_400 + customer_id)
        for customer_id in range(1200)
    ]
    rfm_df = make_df(
        spark,
        "customer_id int, recency_days int, active_days int, revenue_cents int",
        rows,
    )
    assert {row.segment for row in segments.segment_customers(rfm_df).collect()} == set(
        range(5)
    )


def test_identical_customers_share_one_segment(spark):
    rfm_df = make_df(
        spark,
        "customer_id int, recency_days int, active_days int, revenue_cents int",
        [(1, 0, 1, -5), (2, 0, 1, 0)],
    )
    assert {row.segment for row in segments.segment_customers(rfm_df).collect()} == {0}


def test_repeat_purchase_model_outperforms_recency_baseline(spark, sample_dir):
    history, holdout = split_purchases(sample_dir, "customer_id")
    result = local(repeat_purchase.repeat_purchase_model(spark, sample_dir)).set_index(
        "customer_id"
    )
    assert set(result.index) == set(history.customer_id)
    assert (result.bought_again == result.index.isin(holdout.customer_id)).all()
    assert result.probability.between(0, 1).all()
    # Comparing the mean rank of repeat buyers is equivalent to comparing ROC AUC.
    last_purchase = history.groupby("customer_id").ts.max()[result.index]
    assert (
        result.probability.rank()[result.bought_again].mean()
        > last_purchase.rank()[result.bought_again].mean()
    )


def test_repeat_purchase_probabilities_have_no_holdout_leakage(spark, sample_dir):
    transactions, customers = read_tables(
        spark, sample_dir, "shop_transactions", "shop_customers"
    )
    holdout_start = split_purchases(sample_dir, "customer_id")[1].ts.min().date()
    perturbed_id = expr(
        f"IF(date(ts) >= DATE '{holdout_start}', customer_id + 1, customer_id)"
    )
    original, perturbed = (
        repeat_purchase.backtest(df, customers).drop("bought_again")
        for df in (transactions, transactions.withColumn("customer_id", perturbed_id))
    )
    assert_same_rows(perturbed, original)


def test_repeat_purchase_returns_probabilities_with_insufficient_history(spark):
    purchases = [(1, 0), (2, 5), (2, 100)]
    rows = [
        {"customer_id": customer_id, "ts": datetime(2025, 1, 1) + timedelta(day)}
        for customer_id, day in purchases
    ]
    result = repeat_purchase.backtest(
        make_df(spark, "shop_transactions", rows), make_df(spark, "shop_customers", [])
    )
    (_, _, inactive_prob), (_, _, recent_prob) = sorted(tuples(result))
    assert 0 < inactive_prob < recent_prob < 1


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    history, holdout = split_purchases(sample_dir, "customer_id", "product_id")
    purchased = history.groupby("customer_id").product_id.agg(set)
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))
    popular = (
        history.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    result = local(
        recommendations.product_recommendations(spark, sample_dir)
    ).sort_values("rank_no")

    assert set(result.customer_id) == set(purchased.index)
    baseline_hits = 0
    for customer, recommended in result.groupby("customer_id"):
        assert (
            recommended.rank_no.tolist() == list(range(1, 11))
            and recommended.score.is_monotonic_decreasing
        )
        assert recommended.product_id.is_unique and purchased[customer].isdisjoint(
            recommended.product_id
        )
        best_sellers = popular[~popular.isin(purchased[customer])][:10]
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in best_sellers
        )
    assert (
        len(holdout_pairs & set(zip(result.customer_id, result.product_id)))
        > 1.5 * baseline_hits
    )


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, as_if_large
):
    history = {1: range(40), 2: range(37), 3: range(0, 30), 4: range(0, 20, 2)}
    rows = [
        (customer, product, datetime(2025, 1, 1).date())
        for customer in history
        for product in history[customer]
    ]
    result = local(
        recommendations.recommend(
            make_df(spark, "customer_id bigint, product_id bigint, day date", rows * 2)
        )
    )
    recommended = result.groupby("customer_id").product_id.agg(set).to_dict()
    assert len(recommended.pop(4) - set(history[4])) == 10
    assert recommended == {2: set(range(37, 40)), 3: set(range(30, 40))}


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "FIRST_CHANCE", 0.05)
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(1, 61)
    sequences = [
        rng.choice(60, rng.integers(1, 25), False, weights / weights.sum())
        for _ in range(150)
    ]
    adjacency = np.zeros((60, 60))
    purchased = np.zeros((len(sequences), 60))
    for customer, seq in enumerate(sequences):
        purchased[customer, seq] = 1
        for distance in (1, 2):
            np.add.at(adjacency, (seq[:-distance], seq[distance:]), 1)
    adjacency += adjacency.T
    scores = (
        purchased
        @ (adjacency / (adjacency.sum(1, keepdims=True) + recommendations.PRIOR_LINKS))
        + purchased.sum(0) / purchased.sum()
    )
    scores[purchased == 1] = 0

    days = pd.date_range("2025-01-01", periods=25).date
    rows = [
        (customer, int(product), day)
        for customer, seq in enumerate(sequences)
        for product, day in zip(seq, days)
    ]
    result = local(
        recommendations.recommend(
            make_df(spark, "customer_id bigint, product_id bigint, day date", rows), 3
        )
    )
    result = result.sort_values(["customer_id", "rank_no"])
    assert result.score.to_numpy() == pytest.approx(-np.sort(-scores)[:, :3].ravel())
    assert result.score.to_numpy() == pytest.approx(
        scores[result.customer_id, result.product_id]
    )


def test_shared_best_sellers_are_scored_exactly_without_join_explosion(
    spark, monkeypatch
):
    rng, num_products = np.random.default_rng(1), 400
    sequences = [
        np.append(0, 1 + rng.choice(num_products - 1, rng.integers(0, 30), False))
        for _ in range(500)
    ]
    sequences.append(rng.permutation(num_products)[:350])
    adjacency = np.zeros((num_products, num_products))
    purchased = np.zeros((len(sequences), num_products))
    for customer, seq in enumerate(sequences):
        purchased[customer, seq] = 1
        for distance in (1, 2):
            np.add.at(adjacency, (seq[:-distance], seq[distance:]), 1)
    adjacency += adjacency.T
    scores = (
        purchased
        @ (adjacency / (adjacency.sum(1, keepdims=True) + recommendations.PRIOR_LINKS))
        + purchased.sum(0) / purchased.sum()
    )
    scores[purchased == 1] = 0

    join_results = []
    original_join = recommendations.join_dimension

    def join_spy(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(recommendations, "join_dimension", join_spy)
    # With this threshold, only the last customer is too large to fit in a block.
    monkeypatch.setattr(recommendations, "LARGE_CUSTOMER_STEPS", 10_000, raising=False)
    days = pd.date_range("2025-01-01", periods=num_products).date
    rows = [
        (customer, int(product), day)
        for customer, seq in enumerate(sequences)
        for product, day in zip(seq, days)
    ]
    result = local(
        recommendations.recommend(
            make_df(spark, "customer_id bigint, product_id bigint, day date", rows)
        )
    )
    result = result.sort_values(["customer_id", "rank_no"])
    assert result.score.to_numpy() == pytest.approx(-np.sort(-scores)[:, :10].ravel())
    assert result.score.to_numpy() == pytest.approx(
        scores[result.customer_id, result.product_id]
    )
    assert max(df.count() for df in join_results) <= np.count_nonzero(adjacency)


def test_long_purchase_sequence_links_only_products_within_window(spark, as_if_large):
    purchases = spark.range(25_000).selectExpr(
        "1 AS customer_id", "id AS product_id", "DATE '1950-01-01' + int(id) AS day"
    )
    distances = (
        recommendations.compute_transition_probabilities(purchases)
        .groupBy(expr("target - product_id"))
        .count()
    )
    assert_same_rows(distances, [(-2, 24_998), (-1, 24_999), (1, 24_999), (2, 24_998)])


def test_flags_100x_amounts_with_few_false_positives(spark, large_sample_dir):
    prices = (
        pd.read_parquet(f"{large_sample_dir}/shop_products.parquet")
        .set_index("product_id")
        .price
    )
    result = local(anomalies.transaction_anomaly_scores(spark, large_sample_dir))
    price_ratio = result.amount / result.quantity / result.product_id.map(prices)
    outliers = result[price_ratio.between(50, 150)]
    inliers = result[price_ratio.between(0.99, 1.01) & result.quantity.between(1, 5)]
    assert len(outliers) > 5 and outliers.needs_review.mean() > 0.9
    assert (outliers.reason == "price").mean() > 0.9
    assert inliers.needs_review.mean() < 0.001


def test_each_edge_case_transaction_gets_one_finite_score(spark, awkward_dir):
    result = local(anomalies.transaction_anomaly_scores(spark, awkward_dir))
    raw_transactions = pd.read_parquet(f"{awkward_dir}/shop_transactions.parquet")
    assert sorted(result.transaction_id) == sorted(set(raw_transactions.transaction_id))
    assert np.isfinite(result.score).all()


def test_large_histories_are_joined_without_sorting_transactions(spark, as_if_large):
    amounts = np.array([10.0, 11.0, 9.0, 12.0, 1000.0])
    base_row = {"customer_id": 1, "product_id": 2, "quantity": 1, "batch_no": 1}
    rows = [
        base_row | {"transaction_id": str(i), "amount": amount}
        for i, amount in enumerate(amounts)
    ]
    transactions = make_df(
        spark, "shop_transactions", [*rows, rows[0] | {"amount": 77.0, "batch_no": 0}]
    )
    products = make_df(spark, "shop_products", [(2, "toys", 10.0)])
    customers = make_df(spark, "shop_customers", [])
    scored = anomalies.score_anomalies(transactions, products, customers)
    assert "Sort" not in get_physical_plan(scored)

    log_amounts = np.log(amounts)
    weight = len(amounts) - 1 + anomalies.PRIOR_ROWS
    leave_one_out = np.array(
        [np.delete(log_amounts, i) for i in range(len(log_amounts))]
    )
    mean = (leave_one_out.sum(1) + anomalies.PRIOR_ROWS * log_amounts.mean()) / weight
    variance = (
        leave_one_out.var(1) * leave_one_out.shape[1]
        + anomalies.PRIOR_ROWS * log_amounts.var()
    ) / weight
    expected = [
        (str(i), z_score, z_score)
        for i, z_score in enumerate(((log_amounts - mean) / np.sqrt(variance)).tolist())
    ]
    assert_same_rows(
        scored.select("transaction_id", "price_signal", "spend_signal"), expected
    )
