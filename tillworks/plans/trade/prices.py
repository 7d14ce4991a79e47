"""Latest-price lookups and price history for the wholesale price list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lag, lead, to_date

from tillworks.operators.cleaning import dedup_last, derive_product
from tillworks.operators.lookups import lookup_as_of, lookup_table
from tillworks.sources.tables import read_table, read_tables


def with_latest_price(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each article's most recently entered ``price``, regardless of effective date; null if withdrawn."""
    return lookup_table(df, prices, "article_id", ["price"], "entry_no")


def with_total_value(orders: DataFrame) -> DataFrame:
    """Add ``total_value``: price times quantity."""
    return derive_product(orders, "price", "quantity", "total_value")


def get_daily_prices(prices: DataFrame) -> DataFrame:
    """Return the last ``price`` entered per ``article_id`` and ``day``. Entries with a null ``valid_from`` are ignored."""
    dated = prices.filter(isnotnull("valid_from")).withColumn(
        "day", to_date("valid_from")
    )
    return dedup_last(dated, ["article_id", "day"], "entry_no").select(
        "article_id", "day", "price"
    )


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Build price validity intervals ``[first_day, next_day)`` per article. The last interval has a null ``next_day``."""
    article_window = Window.partitionBy("article_id").orderBy("day")
    has_changed = isnull(lag("day").over(article_window)) | ~equal_null(
        "price", lag("price").over(article_window)
    )
    price_changes = (
        get_daily_prices(prices).withColumn("changed", has_changed).filter("changed")
    )
    return price_changes.select(
        "article_id",
        col("day").alias("first_day"),
        lead("day").over(article_window).alias("next_day"),
        "price",
    )


def with_price_as_of(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``price`` as of each order's date, and the order's ``total_value``."""
    dated = orders.withColumn("day", to_date("order_date"))
    return with_total_value(
        lookup_as_of(dated, get_daily_prices(prices), "article_id", "day").drop("day")
    )


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert price list entries into non-overlapping validity intervals."""
    return build_price_periods(read_table(spark, data_dir, "trade_prices"))


def orders_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each order at the price in effect on its order date."""
    return with_price_as_of(
        *read_tables(spark, data_dir, "trade_orders", "trade_prices")
    )
