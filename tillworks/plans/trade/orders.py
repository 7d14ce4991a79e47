"""Wholesale orders joined with their articles and buyers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillworks.functions.columns import alias_columns
from tillworks.functions.draws import gen_uuid
from tillworks.operators.encoding import CompactTable, shrink
from tillworks.operators.joins import join_star, materialize_if_shuffled
from tillworks.operators.ordering import sort_rows, with_row_number
from tillworks.plans.trade.exports import export_articles, export_buyers, export_orders
from tillworks.plans.trade.prices import with_latest_price, with_total_value
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize, create_scratch_dir
from tillworks.sources.tables import read_table, read_tables, with_file_position

ORDER_TABLES = ("trade_orders", "trade_articles", "trade_buyers")
LABEL_COLUMNS = ("category", "supplier_name", "territory", "segment")
KEY_ORDER = ("order_date", "buyer_id", "article_id", "quantity")
HIGH_VALUE_THRESHOLD = 100
# Sentinel buyer id for anonymous over-the-counter sales.
COUNTER_BUYER_ID = 0


def denormalize_orders(
    orders: DataFrame, articles: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Join orders to the article and buyer dimensions. Orders with a null or unmatched join key are dropped."""
    return join_star(
        orders, {"article_id": articles, "buyer_id": buyers}, "inner"
    ).select(
        *articles.columns, "buyer_id", "quantity", "order_date", "territory", "segment"
    )


def store_narrowed(
    orders: DataFrame, articles: DataFrame, buyers: DataFrame, output_dir: str
) -> CompactTable:
    """Write denormalized orders with downcast integers and dictionary-encoded labels, plus the dictionaries and sizes."""
    denormalized = materialize_if_shuffled(
        denormalize_orders(orders, articles, buyers), articles, buyers
    )
    return shrink(denormalized, LABEL_COLUMNS).store(f"{output_dir}/narrowed_orders")


def run_order_job(
    orders: DataFrame,
    articles: DataFrame,
    buyers: DataFrame,
    prices: DataFrame,
    output_dir: str,
    threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Export the sources, write the compact denormalized table, and return its orders valued above ``threshold``.

    Orders are valued at the most recently entered price. Counter sales are excluded. Rows are sorted by order date.
    """
    actions = [
        partial(store_narrowed, orders, articles, buyers, output_dir),
        partial(export_orders, orders, output_dir),
        partial(export_articles, articles, output_dir),
        partial(export_buyers, buyers, output_dir),
    ]
    compact_table, *_ = run_concurrently(orders.sparkSession, actions)
    priced_orders = with_total_value(
        with_latest_price(
            compact_table.rows.filter(col("buyer_id") != COUNTER_BUYER_ID), prices
        )
    )
    return sort_rows(
        compact_table.decode(priced_orders.filter(col("total_value") > threshold)),
        ["order_date"],
    )


def aggregate_value_by_supplier(
    orders: DataFrame,
    articles: DataFrame,
    buyers: DataFrame,
    prices: DataFrame,
    threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Aggregate order counts, distinct buyers, units and value by supplier, buyer territory and buyer segment."""
    priced_orders = with_total_value(
        denormalize_orders(
            orders, materialize(with_latest_price(articles, prices)), buyers
        )
    )
    metrics = alias_columns(
        orders=count("*"),
        buyers=count_distinct("buyer_id"),
        high_value_orders=count_if(col("total_value") > threshold),
        units=F.sum("quantity"),
        total_value=F.sum("total_value"),
    )
    return priced_orders.groupBy("supplier_name", "territory", "segment").agg(*metrics)


def with_order_keys(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Add a 1-based ``order_key`` ordered by ``KEY_ORDER``, and an ``order_uuid`` derived from it. Other columns break ties."""
    order_by = [*KEY_ORDER, *orders.drop(*KEY_ORDER).columns]
    keyed = with_row_number(orders, order_by, "order_key")
    return keyed.select(
        "order_key", gen_uuid("order_key", seed).alias("order_uuid"), *orders.columns
    )


def orders_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join articles, orders and buyers into one table sorted by order date."""
    return sort_rows(
        denormalize_orders(*read_tables(spark, data_dir, *ORDER_TABLES)), ["order_date"]
    )


def orders_storage_narrowing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized orders using compact data types, and report each column's size before and after."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES)
    return store_narrowed(
        *tables, output_dir or create_scratch_dir(spark, "orders")
    ).sizes


def high_value_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Export, denormalize, encode and price the orders, and return those above the value threshold."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES, "trade_prices")
    return run_order_job(
        *tables, output_dir or create_scratch_dir(spark, "orders"), threshold
    )


def supplier_segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the priced orders by supplier, buyer territory and buyer segment."""
    return aggregate_value_by_supplier(
        *read_tables(spark, data_dir, *ORDER_TABLES, "trade_prices")
    )


def order_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive integer surrogate keys and deterministic UUID-style ids to the orders."""
    return with_order_keys(
        with_file_position(read_table(spark, data_dir, "trade_orders"))
    ).drop("file_position")
