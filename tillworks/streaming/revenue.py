"""Streaming revenue metrics from the feed. Amounts are integer cents, so totals don't depend on batch boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import days_between
from tillworks.operators.aggregates import group_sum, union_all
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import top_k_rows
from tillworks.sources import feed
from tillworks.sources.scratch import materialize
from tillworks.streaming.job import StreamJob, cached

_METRIC_COLUMNS = ["transactions", "revenue_cents"]
_METRIC_SCHEMA = "transactions bigint, revenue_cents bigint"
_PRODUCT_KEY = ["region_id", "product_id"]


def _build_metric_aggregations() -> list[Column]:
    return alias_columns(transactions=F.count("*"), revenue_cents=F.sum("cents"))


class CorrectedRevenue(StreamJob):
    """Maintains each transaction's latest record by ``line_id``, and region totals over those records.

    Totals are updated incrementally: each batch subtracts the stored values of its transactions and adds
    the latest ones, so the totals are never recomputed from the whole table.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        record_schema = "transaction_id string, line_id bigint, region_id string, revenue_cents bigint"
        self.transactions = self.keyed_table(
            "transactions", record_schema, "transaction_id"
        )
        self.totals = self.latest_table(
            "region_totals", f"region_id string, {_METRIC_SCHEMA}"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fields = {
            **feed.typed_fields("transaction_id"),
            **feed.text_fields("region_id", "amount"),
        }
        records = feed.parse_records(stream_df, fields).filter(
            isnotnull("transaction_id")
        )
        return self.each_priced_batch(
            records.select("line_id", "raw_line", *fields), self._apply
        )

    def result(self) -> DataFrame:
        return self.totals.read(self.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumnRenamed("cents", "revenue_cents")
        with (
            cached(dedup_last(batch_df, "transaction_id", "line_id")) as new_records,
            cached(self.transactions.lookup(new_records, batch_id)) as stored_records,
            cached(
                dedup_last(
                    new_records.unionByName(stored_records), "transaction_id", "line_id"
                )
            ) as latest_records,
        ):
            self.transactions.write(latest_records, batch_id)
            metric_dfs = [
                self.totals.read(batch_df.sparkSession, batch_id - 1),
                stored_records.selectExpr(
                    "region_id", "-1 AS transactions", "-revenue_cents AS revenue_cents"
                ),
                latest_records.selectExpr(
                    "region_id", "1 AS transactions", "revenue_cents"
                ),
            ]
            totals = group_sum(union_all(metric_dfs), ["region_id"], _METRIC_COLUMNS)
            self.totals.write(totals.filter("transactions > 0"), batch_id)


class SlidingRevenue(StreamJob):
    """Aggregates revenue per region over sale-date windows that slide by one day.

    Lateness is evaluated per record, against its own ``landed_at``; a watermark would make the result
    depend on batch boundaries. Each batch is pre-aggregated by day and region, and only those aggregates
    are expanded into their windows and added to the stored totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        window_days: int = 7,
        max_delay_days: int = 30,
    ):
        super().__init__(spark, output_dir)
        self.window_days = window_days
        self.max_delay_days = max_delay_days
        self.windows = self.latest_table(
            "windows", f"window_start date, region_id string, {_METRIC_SCHEMA}"
        )
        self.set_aside = self.log(
            "set_aside",
            "line_id bigint, landed_at timestamp_ntz, raw_line string, reason string",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_too_late = days_between("landed_at", "ts") > self.max_delay_days
        records = (
            feed.parse_records(
                stream_df,
                {**feed.typed_fields("ts"), **feed.text_fields("region_id", "amount")},
            )
            .withColumn(
                "reason", when(isnull("ts"), "undated").when(is_too_late, "too_late")
            )
            .withColumn("unused_line", when(isnotnull("reason"), col("raw_line")))
        )
        return self.each_priced_batch(records, self._apply)

    def result(self) -> DataFrame:
        return self.windows.read(self.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_records = batch_df.filter(isnotnull("reason")).withColumnRenamed(
            "unused_line", "raw_line"
        )
        self.set_aside.write(rejected_records, batch_id)
        window_deltas = (
            batch_df.filter(isnull("reason"))
            .groupBy("ts", "region_id")
            .agg(*_build_metric_aggregations())
            .withColumn(
                "window_start",
                to_date(window("ts", f"{self.window_days} days", "1 day").start),
            )
        )
        combined_metrics = union_all(
            [self.windows.read(batch_df.sparkSession, batch_id - 1), window_deltas]
        )
        self.windows.write(
            group_sum(combined_metrics, ["window_start", "region_id"], _METRIC_COLUMNS),
            batch_id,
        )


class TopProducts(StreamJob):
    """Maintains the top ``count`` products by revenue in each region, refreshed after each batch.

    Each batch ranks only the previous top products and those it updated. All others ranked below the previous
    cutoff, so a region's stored totals are fully re-ranked only if refunds lower that cutoff.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, count: int = 5
    ):
        super().__init__(spark, output_dir)
        self.count = count
        product_metric_schema = f"product_id string, {_METRIC_SCHEMA}"
        self.totals = self.keyed_table(
            "totals", f"region_id string, {product_metric_schema}", *_PRODUCT_KEY
        )
        self.lists = self.latest_table(
            "lists", f"region_id string, rank_no bigint, {product_metric_schema}"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fields = feed.text_fields(*_PRODUCT_KEY, "amount")
        records = feed.parse_records(stream_df, fields).filter(isnotnull("product_id"))
        return self.each_priced_batch(records.select("raw_line", *fields), self._apply)

    def result(self) -> DataFrame:
        return self.lists.read(self.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_rankings = self.lists.read(spark, batch_id - 1)
        metric_dfs = [
            batch_df.groupBy(*_PRODUCT_KEY).agg(*_build_metric_aggregations()),
            self.totals.lookup(batch_df, batch_id),
        ]
        updated_totals = materialize(
            group_sum(union_all(metric_dfs), _PRODUCT_KEY, _METRIC_COLUMNS)
        )
        self.totals.write(updated_totals, batch_id)

        unchanged_totals = join_dimension(
            previous_rankings.drop("rank_no"),
            updated_totals,
            _PRODUCT_KEY,
            "left_anti",
            match_nulls=True,
        )
        new_rankings = materialize(
            self._leaders(unchanged_totals.unionByName(updated_totals))
        )
        cutoffs = join_dimension(
            self._list_ends(previous_rankings, "old"),
            self._list_ends(new_rankings, "new"),
            "region_id",
            match_nulls=True,
        )
        if not (
            regions_to_rerank := cutoffs.filter("new > old").select("region_id")
        ).isEmpty():
            regions_to_rerank = materialize(regions_to_rerank)
            totals = join_dimension(
                self.totals.read(spark, batch_id),
                regions_to_rerank,
                "region_id",
                "inner",
                match_nulls=True,
            )
            unaffected_rankings = join_dimension(
                new_rankings,
                regions_to_rerank,
                "region_id",
                "left_anti",
                match_nulls=True,
            )
            new_rankings = unaffected_rankings.unionByName(self._leaders(totals))
        self.lists.write(new_rankings, batch_id)

    def _leaders(self, totals: DataFrame) -> DataFrame:
        return top_k_rows(
            totals, [desc("revenue_cents"), "product_id"], self.count, by=["region_id"]
        )

    def _list_ends(self, rankings: DataFrame, output_col: str) -> DataFrame:
        """Return the sort key at rank ``count`` for each region that has one. A greater key ranks lower."""
        cutoff_key = struct(
            (-col("revenue_cents")).alias("behind"), "product_id"
        ).alias(output_col)
        return rankings.filter(col("rank_no") == self.count).select(
            "region_id", cutoff_key
        )


def stream_corrected_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into region totals in which a correction replaces the earlier value."""
    return CorrectedRevenue(spark, output_dir).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into seven-day sliding revenue windows, quarantining records over 30 days late."""
    return SlidingRevenue(spark, output_dir).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Stream the feed into a live ranking of each region's top products by revenue."""
    return TopProducts(spark, output_dir, count).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )
