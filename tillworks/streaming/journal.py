"""An append-only accounting journal of the feed, where a correction adds a reversal and a replacement entry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.columns import named_struct
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.ordering import with_preceding_aggregates
from tillworks.sources import feed
from tillworks.streaming.job import StreamJob, cached, foreach_batch

_VALUE_SCHEMA = "region_id string, sale_day date, amount double"


class CorrectionJournal(StreamJob):
    """Journals a transaction's first record as a sale, and every later change as a reversal and a correction.

    Consecutive duplicates produce no entries, and a transaction's entries always sum to its latest amount.
    Batches must arrive in ascending ``line_id`` order; row order within a batch doesn't matter.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.journal = self.log(
            "journal",
            f"line_id bigint, entry string, transaction_id string, {_VALUE_SCHEMA}",
        )
        self.latest = self.keyed_table(
            "latest",
            f"transaction_id string, line_id bigint, {_VALUE_SCHEMA}",
            "transaction_id",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fields = {
            **feed.typed_fields("transaction_id"),
            **feed.text_fields("region_id", "ts", "amount"),
        }
        records = feed.parse_records(stream_df, fields).filter(
            isnotnull("transaction_id")
        )
        columns = ("transaction_id", "line_id", "region_id", "ts AS sale_day", "amount")
        return foreach_batch(records.selectExpr(*columns), self._apply)

    def result(self) -> DataFrame:
        return self.journal.read(self.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.journal.write(
                build_journal_entries(batch_df, self.latest.lookup(batch_df, batch_id)),
                batch_id,
            )
            self.latest.write(
                dedup_last(batch_df, "transaction_id", "line_id"), batch_id
            )


def build_journal_entries(
    new_records: DataFrame, stored_records: DataFrame
) -> DataFrame:
    """Build journal entries for ``new_records``, given each transaction's latest prior record in ``stored_records``."""
    records = new_records.withColumn("is_new", lit(True)).unionByName(
        stored_records.withColumn("is_new", lit(False))
    )
    records = records.select(
        "transaction_id",
        "line_id",
        "is_new",
        struct("region_id", "sale_day", "amount").alias("now"),
    )
    records = records.withColumn("record", struct("line_id", "now"))
    changes = with_preceding_aggregates(
        records, ["line_id"], {"previous": (F.max, "record")}, by=["transaction_id"]
    )
    changes = changes.withColumn("before", col("previous.now"))

    def build_entry(entry_type: str, struct_col: str, sign: int = 1) -> Column:
        fields = {name: col(struct_col)[name] for name in ("region_id", "sale_day")}
        return named_struct(
            entry=lit(entry_type), **fields, amount=col(struct_col)["amount"] * sign
        )

    correction_entries = array(
        build_entry("reversal", "before", -1), build_entry("correction", "now")
    )
    entries = when(isnull("before"), array(build_entry("sale", "now"))).otherwise(
        correction_entries
    )
    return changes.filter("is_new AND NOT now <=> before").select(
        "line_id", "transaction_id", inline(entries)
    )


def stream_correction_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into an append-only journal in which each correction reverses the entry it replaces."""
    return CorrectionJournal(spark, output_dir).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )
