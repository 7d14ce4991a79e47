"""Incremental batch loading and small-file compaction for ``processed_sales``.

Every job writes the same layout: five columns, partitioned by year. Each load appends files with the batch
number in their names, then writes a manifest. A full publish resets the manifests.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import finite, zero_if_null
from tillworks.operators.aggregates import union_all
from tillworks.operators.joins import join_dimension
from tillworks.plans.publishing.processed_sales import (
    PROCESSED_SALES_SCHEMA,
    STAR_TABLES,
    enrich,
    read_loaded_batches,
    new_manifest_name,
    processed_sales,
    publish,
    split_newest_batch,
)
from tillworks.sources.readers import as_struct
from tillworks.sources.scratch import checkpoint, materialize, create_scratch_dir
from tillworks.sources.tables import read_tables

ROWS_PER_FILE = 100_000


class IncrementalSalesDataset:
    """Manages incremental loads and compaction of the published sales dataset in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.dataset = processed_sales(output_dir)

    def read(self) -> DataFrame:
        """Read the published dataset."""
        return self.dataset.read(self.spark)

    def load(
        self, transactions: DataFrame, products: DataFrame, regions: DataFrame
    ) -> int:
        """Complete any interrupted load, append the full batches not yet in a manifest, and return their count."""
        self.dataset.finish_pending(self.spark)
        loaded_batches = read_loaded_batches(self.spark, self.dataset)
        new_batches = materialize(
            transactions.select("batch_no")
            .distinct()
            .join(loaded_batches, "batch_no", "left_anti")
        )
        if batch_count := new_batches.count():
            new_rows = join_dimension(
                transactions, new_batches, "batch_no", "left_semi"
            )
            enriched = enrich(new_rows, products, regions, keep=["batch_no"]).hint(
                "rebalance", "year", "batch_no"
            )
            self.dataset.append(
                enriched, new_manifest_name(), new_batches, split_by="batch_no"
            )
        return batch_count

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[int | None]:
        """Compact year partitions, where needed, into the fewest files of at most ``rows_per_file`` rows.

        Returns the rewritten years. Manifests are preserved, so loaded batches are not reprocessed.
        """
        dataset = replace(self.dataset, rows_per_file=rows_per_file)
        dataset.finish_pending(self.spark)
        years = self._years_to_compact(rows_per_file)
        if years:
            original = dataset.read_partitions(self.spark, years)
            dataset.replace_partitions(
                original,
                years,
                check=lambda staged: _require_same_rows(original, staged),
            )
        return years

    def _years_to_compact(self, rows_per_file: int) -> list[int | None]:
        file_row_counts = self.read().groupBy("year", "_metadata.file_path").count()
        needs_compaction = (count("*") > ceil(F.sum("count") / rows_per_file)) | (
            F.max("count") > rows_per_file
        )
        return [
            row.year
            for row in file_row_counts.groupBy("year")
            .agg(needs_compaction.alias("untidy"))
            .filter("untidy")
            .collect()
        ]


def _require_same_rows(original: DataFrame, rewritten: DataFrame) -> None:
    """Raise if any year's row count or checksum (sum of row hashes) differs between the two DataFrames."""
    row_hash = xxhash64(*as_struct(PROCESSED_SALES_SCHEMA).names).cast("decimal(20, 0)")
    signed = union_all(
        [original.withColumn("sign", lit(1)), rewritten.withColumn("sign", lit(-1))]
    )
    diffs = signed.groupBy("year").agg(
        *alias_columns(rows=F.sum("sign"), hashes=F.sum(col("sign") * row_hash))
    )
    mismatched_years = [
        row.year for row in diffs.filter("rows != 0 OR hashes != 0").collect()
    ]
    if mismatched_years:
        raise RuntimeError(
            f"the rewritten rows of years {mismatched_years} differ from the published ones"
        )


def processed_sales_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish earlier batches, load the latest twice to simulate a retry, and report row counts before and after."""
    transactions, *dimensions = read_tables(spark, data_dir, *STAR_TABLES)
    earlier_batches, latest_batch = split_newest_batch(transactions)
    sales = IncrementalSalesDataset(
        spark, output_dir or create_scratch_dir(spark, "published")
    )
    group_cols = ["year", "region_name", "category"]

    publish(sales.dataset, earlier_batches, *dimensions)
    counts_before = checkpoint(
        sales.read().groupBy(*group_cols).agg(count("*").alias("rows_before"))
    )
    sales.load(latest_batch, *dimensions)
    sales.load(latest_batch, *dimensions)

    agg_exprs = alias_columns(
        rows_before=zero_if_null(F.sum("rows_before")),
        rows_after=count_if(isnull("rows_before")),
        revenue=F.sum(finite("amount")),
    )
    return union_all([counts_before, sales.read()]).groupBy(*group_cols).agg(*agg_exprs)


def compact_published_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Publish separate files per batch, compact them, and report file count, row count and revenue per year."""
    sales = IncrementalSalesDataset(
        spark, output_dir or create_scratch_dir(spark, "published")
    )
    sales.load(*read_tables(spark, data_dir, *STAR_TABLES))
    sales.compact(rows_per_file)
    agg_exprs = alias_columns(
        files=count_distinct("_metadata.file_path"),
        row_count=count("*"),
        revenue=F.sum(finite("amount")),
    )
    return sales.read().groupBy("year").agg(*agg_exprs)
