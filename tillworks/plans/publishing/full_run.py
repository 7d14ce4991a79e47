"""End-to-end transaction pipeline that builds every report from an export directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.operators.aggregates import union_with_source
from tillworks.operators.cleaning import project
from tillworks.plans.feed.totals import means_by_region, summarize_files, totals_by_file
from tillworks.plans.publishing.exports import lay_out_parquet_folder
from tillworks.plans.publishing.processed_sales import (
    STAR_TABLES,
    processed_sales,
    publish_folder,
)
from tillworks.plans.revenue.categories import rank_categories
from tillworks.session import run_concurrently
from tillworks.sources import filesystem
from tillworks.sources.feed import restore_landing_folder, stream_landing_folder
from tillworks.sources.scratch import checkpoint, create_scratch_dir
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.writers import write_parquet
from tillworks.streaming.regions import RegionTotals


def run_transaction_job(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run the stages in order over ``input_dir/json`` and ``input_dir/parquet``; a failed stage fails the run.

    Each stage writes its table under ``output_dir``, and the tables are returned keyed by name. On a rerun the
    batch stages overwrite their tables, while the stream resumes and reads only new files.
    """
    json_dir = f"{input_dir}/json"
    parquet_dir = f"{input_dir}/parquet"
    for folder in (json_dir, parquet_dir):
        filesystem.require_folder(spark, folder)

    summary = checkpoint(summarize_files(spark, json_dir, by=["region_id"]))
    file_totals = write_parquet(
        totals_by_file(summary), f"{output_dir}/file_totals.parquet"
    )
    region_means = write_parquet(
        means_by_region(summary), f"{output_dir}/region_means.parquet"
    )
    published = publish_folder(spark, parquet_dir, processed_sales(output_dir))
    category_revenue = write_parquet(
        rank_categories(published), f"{output_dir}/category_revenue.parquet"
    )
    region_totals = RegionTotals(spark, f"{output_dir}/region_totals").catch_up(
        stream_landing_folder(spark, json_dir)
    )
    return {
        "file_totals": file_totals,
        "region_means": region_means,
        "processed_sales": published,
        "category_revenue": category_revenue,
        "region_totals": region_totals,
    }


def summarize_run(tables: dict[str, DataFrame]) -> DataFrame:
    """Combine the metrics from :func:`run_transaction_job` into one table of ``section``, ``label`` and ``value``."""
    sections = {
        "file_total": tables["file_totals"]
        .filter(~col("is_total"))
        .select("file_name", "total_amount"),
        "grand_total": tables["file_totals"]
        .filter("is_total")
        .select("file_name", "total_amount"),
        "region_mean": tables["region_means"].select("region_id", "mean_amount"),
        "published_rows": tables["processed_sales"].groupBy("year").count(),
        "category_revenue": tables["category_revenue"].select(
            "category", "total_revenue"
        ),
        "stream_count": tables["region_totals"].select(
            "region_id", "total_transactions"
        ),
        "stream_amount": tables["region_totals"].select("region_id", "total_amount"),
    }
    metrics = {
        name: project(df.toDF("label", "value"), "label string, value double")
        for name, df in sections.items()
    }
    return union_with_source(metrics, "section")


def transactions_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: file totals, region means, publishing, category revenue and the region stream."""
    input_dir = create_scratch_dir(spark, "exchange")
    staging_tasks = [
        partial(
            restore_landing_folder,
            read_table(spark, data_dir, "shop_feed"),
            f"{input_dir}/json",
        ),
        partial(
            lay_out_parquet_folder,
            *read_tables(spark, data_dir, *STAR_TABLES),
            f"{input_dir}/parquet",
        ),
    ]
    run_concurrently(spark, staging_tasks)
    return summarize_run(
        run_transaction_job(
            spark, input_dir, output_dir or create_scratch_dir(spark, "reports")
        )
    )
