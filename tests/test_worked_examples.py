"""Tests for jobs on small tables with hand-computed results, mostly covering boundary cases."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, make_df, write_tables
from tillworks.catalog import discover_jobs
from tillworks.plans.revenue.pricing import price_by_position

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)


def timestamp_at_offset(days: float | None) -> datetime | None:
    return None if days is None else datetime(2025, 1, 1) + timedelta(days)


def date_at_offset(days: int) -> date:
    return timestamp_at_offset(days).date()


def rows(columns: str, values, **column_factories) -> list[dict]:
    """Build records with timestamps given as days since 2025-01-01; ``column_factories`` map row indices to values."""
    timestamp_columns = (
        "ts",
        "order_date",
        "ship_date",
        "sale_date",
        "signup_date",
        "valid_from",
    )
    return [
        {name: factory(index) for name, factory in column_factories.items()}
        | {
            name: timestamp_at_offset(value) if name in timestamp_columns else value
            for name, value in zip(columns.split(), row, strict=True)
        }
        for index, row in enumerate(values)
    ]


def sales(columns: str, values) -> list[dict]:
    return rows(columns, values, transaction_id="t{}".format, batch_no=lambda _: 1)


def feed(columns: str, values) -> list[tuple]:
    return [
        (
            line_id,
            "a.jsonl",
            timestamp_at_offset(line_id),
            json.dumps(dict(zip(columns.split(), row))),
        )
        for line_id, row in enumerate(values)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_session_closes_when_gap_exceeds_14_days(run):
    feed_rows = feed(
        "customer_id ts amount",
        [(3, "2025-01-30", 4), ("3", "2025-01-15", 2), (3, "2025-01-01", "9")],
    )
    expected = [
        ("3", date_at_offset(0), date_at_offset(14), 2, 200),
        ("3", date_at_offset(29), date_at_offset(29), 1, 400),
    ]
    assert_same_rows(run("stream_customer_sessions", shop_feed=feed_rows), expected)


def test_spend_alert_fires_once_at_exact_threshold(run):
    feed_rows = feed(
        "customer_id amount", [(1, 999.99), (2, 999.99), (1, 0.01), (1, -500), (1, 600)]
    )
    assert_same_rows(
        run("stream_spend_alerts", shop_feed=feed_rows),
        [("1", 2, timestamp_at_offset(2), 100_000, 2)],
    )


def test_journal_skips_duplicates_and_records_reverted_values_as_corrections(run):
    records = [("a", 3, 5), ("a", "3", 5.0), ("a", 3, None), ("a", 3, 5), ("", 1, 1)]
    feed_rows = feed("transaction_id region_id amount", records)
    expected = [
        (0, "sale", 5.0),
        (2, "reversal", -5.0),
        (2, "correction", None),
        (3, "reversal", None),
    ]
    journal_df = run("stream_correction_journal", shop_feed=feed_rows)
    assert_same_rows(
        journal_df.select("line_id", "entry", "amount"),
        [*expected, (3, "correction", 5.0)],
    )


def test_product_is_idle_from_day_90_ignoring_refunds(run):
    transactions = sales(
        "product_id quantity ts", [(1, 1, 0.9), (2, 1, 1), (3, -1, 90.1)]
    )
    result = run(
        "idle_products",
        shop_transactions=transactions,
        shop_products=[(product_id, "Toys", 1.0) for product_id in (1, 2, 3)],
    )
    assert_same_rows(
        result, [(1, "Toys", date_at_offset(0), 90), (3, "Toys", None, None)]
    )


def test_abc_class_changes_when_preceding_share_reaches_80_or_95_percent(run):
    transactions = sales(
        "product_id amount",
        [(2, 40.0), (1, 40.0), (3, 15.0), (4, 5.0), (5, 0.0), (None, 9.0)],
    )
    expected = [
        (1, 4000, 1, 0.4, "A"),
        (2, 4000, 2, 0.8, "A"),
        (3, 1500, 3, 0.95, "B"),
        (4, 500, 4, 1.0, "C"),
    ]
    assert_same_rows(
        run("product_abc_classes", shop_transactions=transactions), expected
    )


def test_amount_on_iqr_fence_is_not_an_outlier(run):
    amounts = [3.99, 4.0, 10.0, 11.0, 11.0, 11.0, 12.0, 18.0, 18.01, math.nan]
    result = run("amount_outliers", shop_transactions=sales("amount", zip(amounts)))
    assert_same_rows(
        result,
        [("t0", 1, None, 399, 400.0, 1800.0), ("t8", 1, None, 1801, 400.0, 1800.0)],
    )


def test_tied_customers_get_same_rfm_scores(run):
    transactions = sales(
        "customer_id ts amount",
        [(1, 0, 1.0), (2, 5, 1.0), (3, 5, 2.0), (4, 8, 1.0), (4, 9, 1.0)],
    )
    expected = [
        (1, 9, 1, 100, 1, 1, 1),
        (2, 4, 1, 100, 2, 1, 1),
        (3, 4, 1, 200, 2, 1, 3),
        (4, 0, 2, 200, 4, 4, 3),
    ]
    assert_same_rows(
        run("customer_rfm_scores", shop_transactions=transactions), expected
    )


def test_p90_lead_time_uses_discrete_percentile(run):
    shipments = [("ten", 0, lead_days) for lead_days in [*range(1, 11), -1, None]] + [
        ("eleven", 0, lead_days) for lead_days in range(1, 12)
    ]
    result = run(
        "shipping_lead_times",
        retail_orders=rows("region_name order_date ship_date", shipments, row_no=int),
    )
    assert_same_rows(
        result,
        [("ten", None, 12, 1, 1, 5.5, 10, 9), ("eleven", None, 11, 0, 0, 6.0, 11, 10)],
    )


def test_shipment_on_due_date_is_not_overdue(run):
    orders = rows(
        "order_date ship_date",
        [(0, 4.9), (0.9, 5), (3, None), (6, None), (10, None)],
        row_no=int,
    )
    expected = [
        (1, None, date_at_offset(4), 1, True),
        (2, None, date_at_offset(7), 3, False),
    ]
    assert_same_rows(run("overdue_shipments", retail_orders=orders), expected)


def test_backlog_age_tracks_oldest_open_order(run):
    orders = rows(
        "order_date ship_date quantity",
        [(0, 2, 5), (1, None, None), (1, 0, 9), (3, 3, 2)],
        row_no=int,
    )
    expected = [
        (date_at_offset(0), 1, 0, 1, 5, 0),
        (date_at_offset(1), 1, 0, 2, 5, 1),
        (date_at_offset(2), 0, 1, 1, 0, 1),
        (date_at_offset(3), 1, 1, 1, 0, 2),
    ]
    assert_same_rows(
        run("open_order_backlog", retail_orders=orders).drop("region_name"), expected
    )


def test_purchase_gap_uses_lower_median(run):
    transactions = sales("customer_id ts", [(1, 0), (1, 0.5), (1, 2), (1, 9), (2, 4)])
    expected = [
        (1, 3, date_at_offset(9), 4.5, 7, 2, date_at_offset(11)),
        (2, 1, date_at_offset(4), None, None, None, None),
    ]
    assert_same_rows(
        run("customer_purchase_gaps", shop_transactions=transactions), expected
    )


def test_customers_churn_in_inactive_month_and_reactivate_later(run):
    transactions = sales("customer_id ts", [(1, 0), (2, 30), (1, 31), (2, 90)])
    expected = [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 1, 0, 1, 0, 1),
        (MARCH, 0, 0, 0, 0, 1),
        (APRIL, 1, 0, 0, 1, 0),
    ]
    assert_same_rows(
        run("monthly_customer_flow", shop_transactions=transactions), expected
    )


def test_cohort_includes_non_buyers_and_ignores_months_before_signup(run):
    customers = rows("customer_id signup_date", [(1, 40), (2, 50), (3, None)])
    transactions = sales(
        "customer_id ts", [(1, 30), (1, 31), (1, 90), (1, 91), (3, 40)]
    )
    result = run(
        "signup_cohort_retention",
        shop_transactions=transactions,
        shop_customers=customers,
    )
    assert_same_rows(result, [(FEBRUARY, 0, 2, 1, 0.5), (FEBRUARY, 2, 2, 1, 0.5)])


def test_customer_summary_and_tier_revenue_exclude_guests(run):
    purchases = [
        (1, 1, 2.0, 3),
        (1, 2, -0.5, None),
        (1, 9, math.nan, 3),
        (1, 9, 1.0, 5),
        (None, 1, 7.0, 1),
    ]
    tables = {
        "shop_transactions": sales("customer_id product_id amount ts", purchases),
        "shop_products": [(1, "books", 1.0), (2, "Toys", 1.0)],
        "shop_customers": [(1, None, "plus"), (2, None, "plus")],
    }
    expected = [
        (1, "plus", 4, 250, 2, date_at_offset(3), date_at_offset(5), "Toys"),
        (2, "plus", 0, 0, 0, None, None, None),
    ]
    assert_same_rows(run("customer_lifetime_summary", **tables), expected)
    assert_same_rows(
        run("loyalty_tier_revenue", **tables), [("plus", None, 4, 1, 250, 250.0)]
    )


def test_refunds_match_only_prior_purchases_in_fifo_order(run, as_if_large):
    quantity_changes = [
        (1, 2, 0),
        (1, 20, 1),
        (1, -12, 1),
        (1, -13, 3),
        (1, 5, 4),
        (1, -1, 9),
        (1, -128, None),
        (None, -2, 9),
    ]
    transactions = [
        row | {"product_id": 7}
        for row in sales("customer_id quantity ts", quantity_changes)
    ]
    matched = [
        ("t2", "t0", 2, 1),
        ("t2", "t1", 10, 0),
        ("t3", "t1", 10, 2),
        ("t5", "t4", 1, 5),
    ]
    unmatched = [("t3", None, 3, None), ("t6", None, 128, None), ("t7", None, 2, None)]
    result = run("refund_purchase_matching", shop_transactions=transactions)
    assert_same_rows(result.drop("customer_id", "product_id"), matched + unmatched)


def test_price_intervals_merge_equal_prices_and_orders_use_as_of_price(run):
    entries = [
        (10, 0),
        (10, 5),
        (None, 9),
        (12, 7.9),
        (11, 7.1),
        (None, 12),
        (99, None),
    ]
    prices = rows("price valid_from", entries, entry_no=int, article_id=lambda _: 1)
    expected = [
        (1, date_at_offset(0), date_at_offset(7), 10),
        (1, date_at_offset(7), date_at_offset(9), 11),
        (1, date_at_offset(9), None, None),
    ]
    assert_same_rows(run("price_history_intervals", trade_prices=prices), expected)
    orders = [
        (buyer_id, 1, 2, timestamp_at_offset(day))
        for buyer_id, day in enumerate([-1, 6.9, 7, 9, None])
    ]
    priced_df = run("orders_priced_as_of", trade_prices=prices, trade_orders=orders)
    assert_same_rows(
        priced_df.select("buyer_id", "total_value"),
        list(enumerate([None, 20, 22, None, None])),
    )


def test_gaps_are_linearly_interpolated_from_first_report_per_day(run):
    reports = rows(
        "sale_date units",
        [(0, 1.0), (0, 9.0), (1, math.nan), (3, 7.0)],
        row_no=int,
        product=lambda _: "A",
    )
    expected = [
        ("A", date_at_offset(0), 1.0, False),
        ("A", date_at_offset(1), 3.0, True),
        ("A", date_at_offset(2), 5.0, True),
        ("A", date_at_offset(3), 7.0, False),
    ]
    assert_same_rows(run("daily_sales_gap_fill", daily_sales=reports), expected)


def test_revenue_is_late_only_if_earlier_batch_contains_later_month(run):
    transactions = sales(
        "batch_no ts amount", [(1, 0, 1.0), (2, 1, 2.0), (2, 31, 4.0), (3, 2, 8.0)]
    )
    expected = [(JANUARY, 2, 300, 1, 800, 3), (FEBRUARY, 1, 400, 0, 0, 2)]
    assert_same_rows(
        run("late_revenue_restatement", shop_transactions=transactions), expected
    )


def test_rolling_windows_span_days_not_rows(run):
    transactions = sales(
        "product_id ts amount",
        [(1, 0, 0.01), (1, 6, 0.02), (1, 7, 0.04), (1, 28, 0.08)],
    )
    expected = [
        (date_at_offset(0), 1, 1, 1, 1),
        (date_at_offset(6), 2, 3, 3, 3),
        (date_at_offset(7), 4, 6, 7, 7),
        (date_at_offset(28), 8, 8, 14, 15),
    ]
    assert_same_rows(
        run("rolling_product_revenue", shop_transactions=transactions).drop(
            "product_id"
        ),
        expected,
    )


def test_tie_at_top_five_cutoff_is_broken_by_smaller_id(run):
    transactions = sales(
        "product_id amount", [(product_id, 1.0) for product_id in (6, 5, 4, 3, 2, 1, 6)]
    )
    result = run("top_products_by_region", shop_transactions=transactions)
    assert_same_rows(
        result.select("rank_no", "product_id"), list(enumerate([6, 1, 2, 3, 4], 1))
    )


def test_audits_count_rule_violations_and_orphan_keys(run):
    columns = (
        "transaction_id batch_no product_id quantity amount ts sale_year sale_month"
    )
    records = [("a", 1, 1, 5, 10.0, 0, 2025, 1), ("b", 1, 1, 6, 12.5, 0, 2024, 1)]
    records += [("a", 2, 8, None, None, None, 1, 1)] + [
        ("c", 2, None, 1, math.inf, 0, 2025, None)
    ] * 2
    transactions = sales(columns, records)
    tables = {
        "shop_transactions": transactions,
        "shop_products": [(1, "Toys", 2.0), (2, "Toys", 2.0)],
    }
    assert_same_rows(
        run("transaction_rule_audit", **tables),
        [(1, 2, 1, 0, 1, 0, 1, 0), (2, 3, 1, 3, 0, 1, 2, 2)],
    )
    key_audit_df = run("orphan_key_audit", **tables).filter("key_column = 'product_id'")
    assert_same_rows(key_audit_df, [("shop_transactions", "product_id", 5, 2, 1, 1, 1)])


def test_drift_compares_with_previous_available_batch(run):
    transactions = sales(
        "batch_no amount region_id",
        [(1, 1.0, 1), (1, 3.0, None), (5, 2.0, 1), (5, math.nan, 1), (5, 2.0, 1)],
    )
    expected = [
        ("amount", 2, 2, 0.5),
        ("quantity", 0, 0, None),
        ("region_id", 3, 2, 0.5),
        ("category", 3, 2, 0.0),
    ]
    assert_same_rows(
        run("delivery_drift", shop_transactions=transactions),
        [(5, name, 1, *metrics) for name, *metrics in expected],
    )


def test_revenue_bridge_reconciles_delivered_to_net_revenue(run):
    transactions = sales(
        "transaction_id batch_no amount",
        [("a", 1, 1.0), ("a", 1, 1.0), ("a", 2, 4.0), ("b", 1, -0.5)],
    )
    assert_same_rows(
        run("category_revenue_bridge", shop_transactions=transactions),
        [(None, 550, 100, 100, 350, 400, -50)],
    )


def test_file_health_classifies_lines_by_first_validation_error(run):
    # The malformed lines are synthetic test data.
    raw_lines = ['{"transaction_id":"a","ts":"2025-01-02"}', '{"ts', '{"amount":"x"}']
    raw_lines += ['{"transaction_id":"b","amount":"1"}', " "]
    feed_rows = [
        (line_id, "a.jsonl", timestamp_at_offset(0), raw_line)
        for line_id, raw_line in enumerate(raw_lines)
    ]
    assert_same_rows(
        run("feed_file_health", shop_feed=feed_rows),
        [("a.jsonl", 4, 1, 1, 1, 1, date_at_offset(1), date_at_offset(1), 0.25)],
    )


def test_orders_differing_only_in_case_or_whitespace_are_deduplicated(run):
    orders = rows(
        "sub_category quantity",
        [("chairs ", 1), ("Chairs", 1), ("Chairs", 2)],
        row_no=int,
    )
    cleaned_df = run("retail_orders_clean", retail_orders=orders).select(
        "row_no", "sub_category", "copies"
    )
    assert_same_rows(cleaned_df, [(0, "Chairs", 2), (2, "Chairs", 1)])


def test_price_lookup_joins_on_position_not_product_id(spark):
    products = make_df(
        spark, "shop_products", [(70, None, 2.5), (-4, None, math.nan), (1, None, 4.0)]
    )
    line_items = make_df(
        spark,
        "product_position bigint, quantity bigint",
        [(0, 1), (2, 3), (3, 1), (None, 1)],
    )
    expected = [
        (0, 1, -4, math.nan, None),
        (2, 3, 70, 2.5, 7.5),
        (3, 1, None, None, None),
        (None, 1, None, None, None),
    ]
    assert_same_rows(price_by_position(line_items, products), expected)
