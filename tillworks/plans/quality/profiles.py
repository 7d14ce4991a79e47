"""Column profiles of the fact tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.aggregates import union_with_source
from tillworks.operators.profiling import profile_schema, profile_stats
from tillworks.session import run_concurrently
from tillworks.sources.tables import read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact tables' columns with type, non-null count and logical size."""
    table_names = ("daily_sales", "retail_orders", "shop_transactions")
    profiles = {
        name: profile_schema(read_table(spark, data_dir, name)) for name in table_names
    }
    return union_with_source(profiles, "table_name").drop("minimum", "maximum")


def profile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric and date columns of daily and retail sales, with exact quartiles."""
    table_names = ("daily_sales", "retail_orders")
    tasks = [
        partial(profile_stats, read_table(spark, data_dir, name).drop("row_no"))
        for name in table_names
    ]
    return union_with_source(
        dict(zip(table_names, run_concurrently(spark, tasks))), "table_name"
    )
