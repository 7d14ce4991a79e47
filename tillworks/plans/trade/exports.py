"""CSV and JSON exports of the wholesale tables for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillworks.operators.aggregates import union_with_source
from tillworks.sources.readers import scan_csv, scan_json_arrays
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.writers import write_csv, write_json_array


def export_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write ``orders.csv`` with ``order_date`` cast to a date, and read it back."""
    return _export_csv(
        orders.withColumn("order_date", to_date("order_date")),
        f"{output_dir}/orders.csv",
    )


def export_buyers(buyers: DataFrame, output_dir: str) -> DataFrame:
    """Write ``buyers.csv`` and read it back. Empty strings are read back as null."""
    return _export_csv(buyers, f"{output_dir}/buyers.csv")


def export_articles(articles: DataFrame, output_dir: str) -> DataFrame:
    """Write ``articles.json`` as a directory of JSON array files, and read it back."""
    path = f"{output_dir}/articles.json"
    write_json_array(articles, path)
    return scan_json_arrays(articles.sparkSession, path, articles.schema)


def _export_csv(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return scan_csv(df.sparkSession, path, df.schema)


def export_order_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orders and buyers as CSV, and return the exported rows."""
    output_dir = output_dir or create_scratch_dir(spark, "export")
    orders, buyers = read_tables(spark, data_dir, "trade_orders", "trade_buyers")
    exported = {
        "trade_orders": export_orders(orders, output_dir),
        "trade_buyers": export_buyers(buyers, output_dir),
    }
    return union_with_source(exported, "source_table")


def export_article_json_arrays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the article catalogue as JSON arrays, and return the exported rows."""
    return export_articles(
        read_table(spark, data_dir, "trade_articles"),
        output_dir or create_scratch_dir(spark, "export"),
    )
