"""Source tables of the four sales systems: shop, daily, trade and retail.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. Schemas are explicit, so
opening a table doesn't trigger a Spark job for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.sources.formats import file_stream_options

SCHEMAS = {
    "shop_transactions": (
        "transaction_id string, customer_id bigint, product_id bigint, region_id bigint, quantity tinyint, "
        "amount float, ts timestamp_ntz, sale_year int, sale_month int, batch_no bigint"
    ),
    "shop_feed": "line_id bigint, file_name string, landed_at timestamp_ntz, raw_line string",
    "shop_products": "product_id bigint, category string, price float",
    "shop_customers": "customer_id bigint, signup_date timestamp_ntz, loyalty_tier string",
    "shop_regions": "region_id bigint, region_name string",
    "daily_sales": "row_no bigint, sale_date timestamp_ntz, product string, units double",
    "trade_orders": "buyer_id bigint, article_id bigint, quantity bigint, order_date timestamp_ntz",
    "trade_articles": "article_id bigint, category string, supplier_name string",
    "trade_buyers": "buyer_id bigint, territory string, segment string",
    "trade_prices": "entry_no bigint, article_id bigint, price bigint, valid_from timestamp_ntz",
    "retail_orders": (
        "row_no bigint, order_date timestamp_ntz, ship_date timestamp_ntz, sub_category string, "
        "sales_amount double, profit double, area string, region_name string, quantity bigint"
    ),
    "retail_regions": "region_name string, lat double, lon double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's ``file_position``. As a final sort key, it spreads heavily duplicated rows across tasks."""
    return df.withColumn("file_position", col("_metadata.row_index"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream that picks up both existing and new files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # The braces make the path a glob. A file stream accepts a single file only in that form.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
