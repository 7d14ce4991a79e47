"""Streaming reconciliation of JSON feed records with Parquet transaction rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions import json_values
from tillworks.functions.numeric import exceeds_cents, finite
from tillworks.operators.aggregates import union_all
from tillworks.operators.joins import join_dimension
from tillworks.operators.sampling import repeat_rows
from tillworks.sources import feed
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import StreamJob


def union_feed_and_transactions(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union feed records (with a ``line_id``) and transaction table rows (with a ``batch_no``) into one stream."""
    records = feed.parse_records(
        lines,
        {"transaction_id": json_values.as_string, "amount": json_values.as_number},
    )
    feed_rows = records.filter(isnotnull("transaction_id")).select(
        "transaction_id", "line_id", "amount", "raw_line"
    )
    table_rows = transactions.select(
        "transaction_id", "batch_no", col("amount").cast("double")
    )
    return union_all(
        [
            feed_rows,
            table_rows.withColumn(
                "raw_line", when(exceeds_cents("amount"), to_json(struct("*")))
            ),
        ]
    )


class CopyMatcher(StreamJob):
    """Joins feed records to table rows on ``transaction_id``, appending each match once both sides have arrived.

    Matching rows can arrive arbitrarily far apart, so both sides are retained indefinitely. They are stored in
    a Parquet table rather than in stream-stream join state, which cannot split a skewed key across tasks.
    The input stream comes from :func:`union_feed_and_transactions`.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        base_schema = "transaction_id string, line_id bigint, batch_no bigint, feed_cents bigint, table_cents bigint"
        self.arrived = self.log(
            "arrived", f"{base_schema}, copies bigint", "transaction_id"
        )
        self.pairs = self.log("pairs", f"{base_schema}, amounts_agree boolean")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.each_priced_batch(
            stream_df.withColumn("priced", finite("amount").isNotNull()), self._apply
        )

    def result(self) -> DataFrame:
        return self.pairs.read(self.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        amounts_by_source = batch_df.selectExpr(
            *("transaction_id", "line_id", "batch_no"),
            "IF(priced AND batch_no IS NULL, cents, NULL) AS feed_cents",
            "IF(priced AND line_id IS NULL, cents, NULL) AS table_cents",
        )
        new_records = materialize(
            amounts_by_source.groupBy(*amounts_by_source.columns).agg(
                count("*").alias("copies")
            )
        )
        matches = [_join_on_transaction_id(new_records, new_records)]
        if batch_id:
            stored_records = materialize(self.arrived.lookup(new_records, batch_id))
            matches += [
                _join_on_transaction_id(new_records, stored_records),
                _join_on_transaction_id(stored_records, new_records),
            ]
        pairs = repeat_rows(materialize(union_all(matches)), "copies")
        self.pairs.write(
            pairs.withColumn("amounts_agree", equal_null("feed_cents", "table_cents")),
            batch_id,
        )
        self.arrived.write(new_records, batch_id)


def _join_on_transaction_id(feed_side: DataFrame, table_side: DataFrame) -> DataFrame:
    feed_rows = feed_side.filter(isnotnull("line_id")).select(
        "transaction_id", "line_id", "feed_cents"
    )
    table_rows = table_side.filter(isnotnull("batch_no")).select(
        "transaction_id", "batch_no", "table_cents", "copies"
    )
    return join_dimension(feed_rows, table_rows, "transaction_id", "inner")


def stream_copy_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and the transactions table, joining on ``transaction_id`` and comparing amounts."""
    lines = feed.read_archive(spark, data_dir, streaming=True)
    transactions = stream_table(spark, data_dir, "shop_transactions")
    return CopyMatcher(spark, output_dir).catch_up(
        union_feed_and_transactions(lines, transactions)
    )
