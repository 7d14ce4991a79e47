"""Approximate amount quantiles and heavy-hitter products, each in a single pass with bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    inline,
    isnotnull,
    percentile_approx,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import finite
from tillworks.operators.joins import join_dimension
from tillworks.sources.tables import read_table, read_tables

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an estimated quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Number of top-k counters. Keeps the error in a product's estimated share of a group below SHARE_ERROR.
TRACKED_PRODUCTS = 6_000
SHARE_ERROR = 0.0005


def estimate_amount_quantiles(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate quantiles of finite amounts per category and overall (the ``is_total`` row)."""
    valid_amounts = transactions.select(
        "product_id", finite("amount").alias("amount")
    ).filter(isnotnull("amount"))
    agg_exprs = alias_columns(
        is_total=grouping("category") == 1,
        amounts=count("*"),
        estimates=percentile_approx(
            "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
        ),
    )
    quantile_cols = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    enriched = join_dimension(
        valid_amounts, products.select("product_id", "category"), "product_id"
    )
    return (
        enriched.rollup("category")
        .agg(*agg_exprs)
        .select("is_total", "category", "amounts", *quantile_cols)
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return estimated row counts for all products with at least ``min_share`` of their region's rows.

    The result may include false positives that are less than ``2 * SHARE_ERROR`` below the threshold.
    """
    if min_share < 3 * SHARE_ERROR:
        raise ValueError(
            f"shares below {3 * SHARE_ERROR} cannot be told from the sketch's error"
        )
    max_candidates = int(1 / (min_share - 2 * SHARE_ERROR)) + 1
    agg_exprs = alias_columns(
        region_rows=count("*"),
        top=expr(f"approx_top_k(product_id, {max_candidates}, {TRACKED_PRODUCTS})"),
    )
    return (
        transactions.filter(isnotnull("product_id"))
        .groupBy("region_id")
        .agg(*agg_exprs)
        .select(
            "region_id",
            "region_rows",
            inline("top").alias("product_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("region_rows") * (min_share - SHARE_ERROR))
        .select("region_id", "product_id", "region_rows", "estimated_rows")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of amounts, per category and overall."""
    return estimate_amount_quantiles(
        *read_tables(spark, data_dir, "shop_transactions", "shop_products")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for a large share of a region's transactions."""
    return find_heavy_hitters(read_table(spark, data_dir, "shop_transactions"))
