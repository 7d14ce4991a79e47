"""Import the source system's raw Parquet files so that all date-based reports can run on them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    regexp_extract,
    when,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import month_end
from tillworks.functions.numeric import finite, zero_if_null
from tillworks.operators.cleaning import project
from tillworks.operators.joins import join_star
from tillworks.session import run_concurrently
from tillworks.sources import filesystem
from tillworks.sources.readers import empty_table, scan_parquet_nanos
from tillworks.sources.tables import SCHEMAS, read_tables
from tillworks.sources.writers import write_parquet

SHOP_TABLES = ("shop_transactions", "shop_products", "shop_customers", "shop_regions")


def import_source_folder(
    spark: SparkSession, source_dir: str, data_dir: str
) -> list[DataFrame]:
    """Load the source transactions, products, customers and regions into the shop tables, and read them back.

    ``source_dir`` contains ``products.parquet``, ``customers.parquet``, ``regions.parquet`` and any number of
    ``transactions*`` files, with nanosecond or microsecond timestamps. It is never modified. ``year`` and
    ``month`` are renamed to ``sale_year`` and ``sale_month``, and ``batch_no`` is parsed from the file name,
    defaulting to 0. A rerun overwrites all four tables.
    """
    filesystem.require_folder(spark, source_dir)

    def read_source_table(name: str) -> DataFrame:
        if name != "shop_transactions":
            return scan_parquet_nanos(
                spark,
                f"{source_dir}/{name.removeprefix('shop_')}.parquet",
                ["signup_date"],
            )
        if not filesystem.has_glob_match(spark, f"{source_dir}/transactions*"):
            return empty_table(spark, SCHEMAS[name])
        batch_no = regexp_extract(
            input_file_name(), r".*/transactions[^/0-9]*([0-9]+)\.parquet", 1
        )
        raw_df = scan_parquet_nanos(spark, f"{source_dir}/transactions*", ["ts"])
        renamed = raw_df.withColumnsRenamed(
            {"year": "sale_year", "month": "sale_month"}
        )
        return renamed.withColumn("batch_no", zero_if_null(batch_no.try_cast("bigint")))

    def import_table(name: str) -> None:
        write_parquet(
            project(read_source_table(name), SCHEMAS[name]),
            f"{data_dir}/{name}.parquet",
        )

    run_concurrently(spark, (partial(import_table, name) for name in SHOP_TABLES))
    return read_tables(spark, data_dir, *SHOP_TABLES)


def monthly_sales_and_signups(
    transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Aggregate transaction count, revenue, new customers and time range by month, region and category.

    New customers are those who signed up in the month of the purchase.
    """
    dimensions = {
        "product_id": products.select("product_id", "category"),
        "customer_id": customers.select(
            "customer_id", month_end("signup_date").alias("signup_month")
        ),
        "region_id": regions,
    }
    metrics = alias_columns(
        transactions=count("*"),
        revenue=F.sum(finite("amount")),
        new_customers=count_distinct(
            when(col("signup_month") == month_end("ts"), col("customer_id"))
        ),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
    )
    group_cols = [month_end("ts").alias("month_end"), "region_name", "category"]
    return join_star(transactions, dimensions).groupBy(*group_cols).agg(*metrics)
