"""``processed_sales``: transactions enriched with category and region name, as Parquet partitioned by year."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import finite, safe_ratio
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.joins import join_star
from tillworks.plans.publishing.exports import (
    lay_out_parquet_folder,
    read_parquet_folder,
)
from tillworks.sources import filesystem
from tillworks.sources.partitioned import PartitionedDataset
from tillworks.sources.readers import scan_parquet_prefix
from tillworks.sources.scratch import materialize, create_scratch_dir
from tillworks.sources.tables import read_tables

PROCESSED_SALES_SCHEMA = (
    "transaction_id string, region_name string, category string, amount float, year int"
)
STAR_TABLES = ("shop_transactions", "shop_products", "shop_regions")

_MANIFEST_PREFIX = "deliveries-"


def processed_sales(output_dir: str) -> PartitionedDataset:
    """Return the ``processed_sales`` dataset under ``output_dir``."""
    return PartitionedDataset(
        f"{output_dir}/processed_sales", PROCESSED_SALES_SCHEMA, "year"
    )


def enrich(
    transactions: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    keep: Sequence[str] = (),
    latest_only: bool = False,
) -> DataFrame:
    """Join the dimensions and select the published columns plus ``keep``. Unmatched keys get null attributes.

    The year comes from the source's ``year`` or ``sale_year`` column. With ``latest_only``,
    transactions are deduplicated by ID, keeping the row from the latest batch.
    """
    dimensions = {
        "product_id": products.select("product_id", "category"),
        "region_id": regions.select("region_id", "region_name"),
    }
    fact = (
        dedup_last(transactions, "transaction_id", "batch_no")
        if latest_only
        else transactions
    )
    enriched = join_star(
        fact.withColumnRenamed("sale_year", "year"), dimensions, count_on=transactions
    )
    return enriched.select(
        "transaction_id", "region_name", "category", "amount", "year", *keep
    )


def publish_folder(
    spark: SparkSession, parquet_dir: str, dataset: PartitionedDataset
) -> DataFrame:
    """Overwrite the dataset with all transactions in a shared Parquet directory, and read it back."""
    dataset.overwrite(enrich(*read_parquet_folder(spark, parquet_dir)))
    return dataset.read(spark)


def read_loaded_batches(spark: SparkSession, dataset: PartitionedDataset) -> DataFrame:
    """Return the ``batch_no`` values recorded in the dataset's manifests."""
    filesystem.make_folder(spark, dataset.receipts)
    return scan_parquet_prefix(
        spark, dataset.receipts, _MANIFEST_PREFIX, "batch_no bigint"
    )


def new_manifest_name() -> str:
    """Generate a unique name for a batch manifest."""
    return f"{_MANIFEST_PREFIX}{uuid.uuid4().hex}"


def record_batches(dataset: PartitionedDataset, transactions: DataFrame) -> None:
    """Record the transactions' batch numbers in a manifest so that later loads skip those batches."""
    transactions.select("batch_no").distinct().write.parquet(
        f"{dataset.receipts}/{new_manifest_name()}"
    )


def publish(
    dataset: PartitionedDataset,
    transactions: DataFrame,
    products: DataFrame,
    regions: DataFrame,
) -> None:
    """Overwrite the dataset with the enriched transactions and replace its record of loaded batches."""
    dataset.overwrite(enrich(transactions, products, regions))
    record_batches(dataset, transactions)


def merge_changes(dataset: PartitionedDataset, changes: DataFrame) -> list[int | None]:
    """Upsert ``changes`` by ``transaction_id`` and return the year partitions that were rewritten.

    IDs must be unique in both inputs. Each changed row's old and new partitions are rewritten.
    """
    spark = changes.sparkSession
    dataset.finish_pending(spark)
    changes = materialize(changes)
    changed_ids = changes.select("transaction_id")
    old_years = (
        dataset.read(spark)
        .join(changed_ids, "transaction_id", "left_semi")
        .select("year")
    )
    affected_years = [
        row.year for row in old_years.union(changes.select("year")).distinct().collect()
    ]
    unchanged = dataset.read_partitions(spark, affected_years).join(
        changed_ids, "transaction_id", "left_anti"
    )
    dataset.replace_partitions(unchanged.unionByName(changes), affected_years)
    return affected_years


def build_year_report(published: DataFrame, year: int | None) -> DataFrame:
    """Aggregate one year's revenue by region and category, with each category's share of regional revenue."""
    totals = (
        published.filter(col("year") == year)
        .groupBy("year", "region_name", "category")
        .agg(*alias_columns(transactions=count("*"), revenue=F.sum(finite("amount"))))
    )
    region_revenue = F.sum("revenue").over(Window.partitionBy("region_name"))
    return totals.withColumn("region_share", safe_ratio("revenue", region_revenue))


def split_newest_batch(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the transactions into all earlier batches and the latest batch."""
    max_batch_no = transactions.agg(F.max("batch_no")).first()[0]
    return transactions.filter(col("batch_no") < max_batch_no), transactions.filter(
        col("batch_no") == max_batch_no
    )


def publish_processed_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every transaction with its category and region name, partitioned by year."""
    parquet_dir = create_scratch_dir(spark, "parquet")
    transactions, *dimensions = read_tables(spark, data_dir, *STAR_TABLES)
    lay_out_parquet_folder(transactions, *dimensions, parquet_dir)
    dataset = processed_sales(output_dir or create_scratch_dir(spark, "published"))
    published = publish_folder(spark, parquet_dir, dataset)
    record_batches(dataset, transactions)
    return published


def republish_changed_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the earlier batches, then upsert the latest, rewriting only the affected year partitions."""
    transactions, *dimensions = read_tables(spark, data_dir, *STAR_TABLES)
    earlier, latest = (
        enrich(df, *dimensions, latest_only=True)
        for df in split_newest_batch(transactions)
    )
    dataset = processed_sales(output_dir or create_scratch_dir(spark, "published"))
    dataset.overwrite(earlier)
    merge_changes(dataset, latest)
    record_batches(dataset, transactions)
    return dataset.read(spark)


def published_year_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish all years, then report on one (the latest by default), reading only its partition."""
    dataset = processed_sales(output_dir or create_scratch_dir(spark, "published"))
    publish(dataset, *read_tables(spark, data_dir, *STAR_TABLES))
    if year is None:
        year = max(
            (value for value in dataset.partition_values(spark) if value is not None),
            default=None,
        )
    return build_year_report(dataset.read(spark), year)
