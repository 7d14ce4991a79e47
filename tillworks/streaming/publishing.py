"""Streaming jobs that write feed records to tables with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.columns import alias_columns
from tillworks.plans.publishing.processed_sales import enrich
from tillworks.sources import feed, filesystem
from tillworks.sources.partitioned import PartitionedDataset
from tillworks.sources.tables import read_table, read_tables
from tillworks.streaming.batch_tables import BatchLog
from tillworks.streaming.job import (
    StreamJob,
    cached,
    foreach_batch,
    get_state_store_settings,
)

_SALE_FIELDS = feed.text_fields(
    "transaction_id", "region_id", "product_id", "amount", "year"
)


class SalesPublisher(StreamJob):
    """Enriches each record with its category and region name, and appends it to Parquet partitioned by year.

    Writes are idempotent: a batch's files are published with a commit marker, and a replay that finds the
    marker appends nothing. Lines that are not JSON objects go to ``quarantine``.
    """

    def __init__(
        self, products: DataFrame, regions: DataFrame, output_dir: str | None = None
    ):
        super().__init__(products.sparkSession, output_dir)
        # Feed IDs are strings, so cast the join keys to string: "007" must not match product 7.
        self._products = products.withColumn(
            "product_id", col("product_id").cast("string")
        )
        self._regions = regions.withColumn("region_id", col("region_id").cast("string"))
        schema = "transaction_id string, region_name string, category string, amount double, year int"
        self.dataset = PartitionedDataset(
            f"{self.output_dir}/processed_sales", schema, "year"
        )
        filesystem.make_folder(self.spark, self.dataset.path)

    @property
    def quarantine(self) -> BatchLog:
        """The log of non-blank lines that are not JSON objects."""
        return self.log("quarantine", "raw_line string")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines = feed.parse_lines(stream_df.select("raw_line"), _SALE_FIELDS)
        pruned_lines = lines.withColumn(
            "raw_line", when(~col("is_object"), col("raw_line"))
        )
        return foreach_batch(pruned_lines, self._publish)

    def result(self) -> DataFrame:
        return self.dataset.read(self.spark)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.dataset.append(
                enrich(batch_df.filter("is_object"), self._products, self._regions),
                f"stream-{batch_id}",
            )
            self.quarantine.write(batch_df.filter("NOT is_object"), batch_id)


class RedeliveryFilter(StreamJob):
    """Deduplicates records, however late a duplicate arrives. Corrections have different values, so they are kept.

    Uses a streaming aggregation instead of ``dropDuplicates`` because partial aggregation merges duplicates
    before the shuffle, so a heavily duplicated record cannot overload a single task.
    """

    def state_settings(self) -> dict[str, str]:
        return get_state_store_settings(self.spark, large=True)

    @property
    def passed(self) -> BatchLog:
        """The log of deduplicated records."""
        return self.log(
            "records",
            "transaction_id string, region_id string, product_id string, amount double, year int",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fields = {**_SALE_FIELDS, **feed.typed_fields("transaction_id")}
        # In a stream, current_timestamp() is the batch start time, which is checkpointed and reused on replay.
        new_records = (
            feed.parse_records(stream_df, fields)
            .filter(isnotnull("transaction_id"))
            .withColumn("batch_time", current_timestamp())
            .groupBy(*fields)
            .agg(
                *alias_columns(
                    first_seen=F.min("batch_time"), last_seen=F.max("batch_time")
                )
            )
            .filter("first_seen = last_seen")
        )
        return new_records.writeStream.outputMode("update").foreachBatch(
            self.passed.write
        )

    def result(self) -> DataFrame:
        return self.passed.read(self.spark)


def stream_publish_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed's files into a published dataset, and return that dataset."""
    publisher = SalesPublisher(
        *read_tables(spark, data_dir, "shop_products", "shop_regions"), output_dir
    )
    return publisher.catch_up(
        feed.ReplayedFeed(publisher.output_dir).land(
            read_table(spark, data_dir, "shop_feed")
        )
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream and deduplicate the feed, emitting each version of a transaction once."""
    return RedeliveryFilter(spark, output_dir).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )
