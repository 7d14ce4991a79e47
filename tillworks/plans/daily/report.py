"""Cleaning, profiling and reporting for daily unit sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, rint, substring

from tillworks.functions.dates import format_timestamp
from tillworks.functions.numeric import zero_if_null
from tillworks.operators.aggregates import (
    arg_max,
    arg_min,
    daily_mean,
    union_with_source,
)
from tillworks.operators.cleaning import dedup_first, impute_mean, mask_first_n
from tillworks.operators.lookups import lookup_literal
from tillworks.operators.ordering import head_rows
from tillworks.operators.profiling import profile_schema, profile_stats
from tillworks.session import run_concurrently
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.tables import read_table
from tillworks.sources.writers import write_parquet, write_tables

# Unit price by price class. The class is the first character of the product name.
CLASS_PRICES = {"A": 2.5, "B": 6.0, "C": 8.0}
MASKED_ROWS = 15


def with_price(sales: DataFrame) -> DataFrame:
    """Add a ``price`` column based on the product's class, or null if the class is unknown."""
    return sales.withColumn(
        "price", lookup_literal(substring("product", 1, 1), CLASS_PRICES)
    )


def clean(sales: DataFrame, masked_rows: int = MASKED_ROWS) -> DataFrame:
    """Impute missing units with the mean, keep the first record per date and product, and add prices.

    Units in the first ``masked_rows`` rows are masked and imputed like any other missing value. The mean
    is computed before deduplication, so it includes duplicates.
    """
    imputed = impute_mean(mask_first_n(sales, "units", masked_rows, "row_no"), "units")
    return with_price(dedup_first(imputed, ["sale_date", "product"], "row_no"))


def product_totals(cleaned: DataFrame) -> DataFrame:
    """Sum ``units`` per product, using whole hundredths so that floating-point error cannot break ties."""
    total = zero_if_null(F.sum(rint(col("units") * 100))) / 100
    return (
        cleaned.filter(isnotnull("product"))
        .groupBy("product")
        .agg(total.alias("units"))
    )


def run_daily_job(
    sales: DataFrame, output_dir: str, masked_rows: int = MASKED_ROWS
) -> dict[str, DataFrame]:
    """Write the raw data preview and profiles, the cleaned table, and the reports derived from it."""

    def write_profiles() -> dict[str, DataFrame]:
        priced = with_price(sales)
        profiles = {
            "preview": head_rows(priced, 5, ["row_no"]),
            "columns": profile_schema(priced),
            "statistics": profile_stats(priced.drop("row_no")),
        }
        return write_tables(profiles, output_dir)

    def clean_and_report() -> dict[str, DataFrame]:
        cleaned = write_parquet(
            clean(sales, masked_rows), f"{output_dir}/cleaned.parquet"
        )
        reports = {
            "product_totals": product_totals(cleaned),
            "daily_means": daily_mean(cleaned, "sale_date", ["units"]),
        }
        return {"cleaned": cleaned} | write_tables(reports, output_dir)

    profiles, reports = run_concurrently(
        sales.sparkSession, [write_profiles, clean_and_report]
    )
    return profiles | reports


def daily_sales_clean(
    spark: SparkSession, data_dir: str, masked_rows: int = MASKED_ROWS
) -> DataFrame:
    """Build the cleaned daily sales table: impute missing units, deduplicate and add prices."""
    return clean(read_table(spark, data_dir, "daily_sales"), masked_rows)


def daily_sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and clean daily sales, then report product totals, the best and worst product and daily means."""
    tables = run_daily_job(
        read_table(spark, data_dir, "daily_sales"),
        output_dir or create_scratch_dir(spark, "daily"),
    )
    totals = tables["product_totals"]
    sections = {
        "product_total": totals,
        "best_product": arg_max(totals, "product", "units"),
        "worst_product": arg_min(totals, "product", "units"),
        "daily_mean": tables["daily_means"].select(format_timestamp("day"), "units"),
    }
    return union_with_source(
        {name: df.toDF("label", "value") for name, df in sections.items()}, "section"
    )
