"""Streaming jobs with per-customer state.

State is kept in a table that each micro-batch joins against. A per-key stateful callback would cause
skew, because it receives all of a high-volume customer's records in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import days_between
from tillworks.operators.cleaning import dedup_first
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import with_running_total
from tillworks.sources import feed
from tillworks.sources.scratch import materialize
from tillworks.streaming.job import StreamJob, cached

ALERT_THRESHOLD_CENTS = 100_000


class CustomerSessions(StreamJob):
    """Sessionizes each customer's purchases, splitting at gaps of more than ``gap_days`` between sale dates.

    Sessions are never finalized: an arbitrarily late record can extend one or merge two. Each batch
    upserts only the sessions of the customers it contains.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, gap_days: int = 14
    ):
        super().__init__(spark, output_dir)
        self.gap_days = gap_days
        schema = "customer_id string, first_day date, last_day date, transactions bigint, revenue_cents bigint"
        self.sessions = self.keyed_table("sessions", schema, "customer_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fields = feed.text_fields("customer_id", "ts", "amount")
        purchases = feed.parse_records(stream_df, fields).dropna(
            subset=["customer_id", "ts"]
        )
        return self.each_priced_batch(
            purchases.select("raw_line", *fields), self._apply
        )

    def result(self) -> DataFrame:
        return self.sessions.read(self.spark)

    def _apply(self, purchases: DataFrame, batch_id: int) -> None:
        daily_totals = purchases.groupBy(
            "customer_id", *alias_columns(first_day=col("ts"), last_day=col("ts"))
        ).agg(*alias_columns(transactions=count("*"), revenue_cents=F.sum("cents")))
        with cached(daily_totals):
            intervals = daily_totals.unionByName(
                self.sessions.lookup(daily_totals, batch_id)
            )
            self.sessions.write(merge_intervals(intervals, self.gap_days), batch_id)


def merge_intervals(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's date intervals that overlap or are at most ``gap_days`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
    prev_max_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregations = alias_columns(
        first_day=F.min("first_day"),
        last_day=F.max("last_day"),
        transactions=F.sum("transactions"),
        revenue_cents=F.sum("revenue_cents"),
    )
    return (
        intervals.withColumn(
            "opens", days_between("first_day", prev_max_end) > gap_days
        )
        .withColumn("session_no", count_if("opens").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


class SpendAlerts(StreamJob):
    """Emits one alert per customer, for the first record at which their cumulative spend reaches a threshold.

    Batches must arrive in ascending ``line_id`` order; row order within a batch doesn't matter.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        threshold_cents: int = ALERT_THRESHOLD_CENTS,
    ):
        super().__init__(spark, output_dir)
        self.threshold_cents = threshold_cents
        totals_ddl = "spend_cents bigint, transactions bigint"
        self.alerts = self.log(
            "alerts",
            f"customer_id string, line_id bigint, landed_at timestamp_ntz, {totals_ddl}",
        )
        self.accounts = self.keyed_table(
            "accounts",
            f"customer_id string, {totals_ddl}, alerted boolean",
            "customer_id",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fields = feed.text_fields("customer_id", "amount")
        purchases = feed.parse_records(stream_df, fields).filter(
            isnotnull("customer_id")
        )
        return self.each_priced_batch(
            purchases.select("line_id", "landed_at", "raw_line", *fields), self._apply
        )

    def result(self) -> DataFrame:
        return self.alerts.read(self.spark)

    def _apply(self, purchases: DataFrame, batch_id: int) -> None:
        aggregations = alias_columns(
            new_cents=F.sum("cents"),
            new_rows=count("*"),
            most_added=F.sum(greatest("cents", lit(0))),
        )
        with cached(
            purchases.groupBy("customer_id").agg(*aggregations)
        ) as batch_totals:
            previous_state = self.accounts.lookup(batch_totals, batch_id)
            default_state = {"spend_cents": 0, "transactions": 0, "alerted": False}
            with cached(
                batch_totals.join(previous_state, "customer_id", "left").fillna(
                    default_state
                )
            ) as accounts:
                new_alerts = materialize(self._first_crossings(purchases, accounts))
                self.alerts.write(new_alerts, batch_id)
                updated = accounts.join(
                    new_alerts.select("customer_id", "line_id"), "customer_id", "left"
                ).selectExpr(
                    "customer_id",
                    "spend_cents + new_cents AS spend_cents",
                    "transactions + new_rows AS transactions",
                    "alerted OR line_id IS NOT NULL AS alerted",
                )
                self.accounts.write(updated, batch_id)

    def _first_crossings(self, purchases: DataFrame, accounts: DataFrame) -> DataFrame:
        """Find each customer's first threshold crossing, sorting only purchases of those who could cross in this batch."""
        eligible_accounts = accounts.filter(
            f"NOT alerted AND spend_cents + most_added >= {self.threshold_cents}"
        )
        previous_totals = eligible_accounts.select(
            "customer_id", "spend_cents", "transactions"
        )
        candidates = join_dimension(purchases, previous_totals, "customer_id", "inner")
        running_totals = with_running_total(
            candidates, ["line_id"], "cents", by=["customer_id"]
        ).selectExpr(
            "customer_id",
            "line_id",
            "landed_at",
            "spend_cents + running_total AS spend_cents",
            "transactions + running_rows AS transactions",
        )
        return dedup_first(
            running_totals.filter(col("spend_cents") >= self.threshold_cents),
            "customer_id",
            "line_id",
        )


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return each customer's purchase sessions."""
    return CustomerSessions(spark, output_dir).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )


def stream_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold_cents: int = ALERT_THRESHOLD_CENTS,
) -> DataFrame:
    """Stream the feed, alerting once for each customer whose cumulative spend reaches a threshold."""
    return SpendAlerts(spark, output_dir, threshold_cents).catch_up(
        feed.read_archive(spark, data_dir, streaming=True)
    )
