"""Price elasticity of demand, estimated from order quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log, regr_intercept, regr_slope, when

from tillworks.functions.columns import alias_columns
from tillworks.operators.joins import join_dimension
from tillworks.plans.trade.prices import with_latest_price
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_tables


def estimate_price_elasticity(
    orders: DataFrame, articles: DataFrame, prices: DataFrame
) -> DataFrame:
    """Fit a least squares regression of ln(quantity) on ln(latest price) to each category's orders.

    Only orders with a positive price and quantity are used. A category with a single price gets null coefficients.
    """
    priced = materialize(
        with_latest_price(articles.select("article_id", "category"), prices).filter(
            "price > 0"
        )
    )
    priced_orders = join_dimension(
        orders.filter("quantity > 0"), priced, "article_id", "inner"
    )
    log_quantity = log("quantity")
    log_price = log("price")
    prices_differ = F.min("price") < F.max("price")
    regression_aggs = alias_columns(
        orders=count("*"),
        elasticity=when(prices_differ, regr_slope(log_quantity, log_price)),
        intercept=when(prices_differ, regr_intercept(log_quantity, log_price)),
    )
    return priced_orders.groupBy("category").agg(*regression_aggs)


def order_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each article category."""
    return estimate_price_elasticity(
        *read_tables(spark, data_dir, "trade_orders", "trade_articles", "trade_prices")
    )
