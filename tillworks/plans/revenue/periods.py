"""Revenue by day and by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    isnotnull,
    struct,
    to_date,
    weekday,
    when,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import date_parts, month_end
from tillworks.functions.numeric import cents, finite
from tillworks.operators.aggregates import fill_calendar
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_table


def build_daily_calendar(transactions: DataFrame) -> DataFrame:
    """Return one row per day from the first sale to the last, with date parts, transaction count and revenue."""
    totals = transactions.groupBy(to_date("ts").alias("sale_day")).agg(
        *alias_columns(transactions=count("*"), revenue=F.sum(finite("amount")))
    )
    date_cols = alias_columns(
        **date_parts("sale_day"),
        weekday=weekday("sale_day") + 1,
        month_end=month_end("sale_day"),
    )
    return fill_calendar(totals, "sale_day", "day").select(
        "sale_day", *date_cols, "transactions", "revenue"
    )


def summarize_late_revenue(transactions: DataFrame) -> DataFrame:
    """Return monthly row counts and revenue in cents, split into on-time and late-arriving data.

    A row is late if an earlier batch already contained a sale from a later month.
    """
    batch_totals = checkpoint(
        transactions.filter(isnotnull("ts"))
        .groupBy(month_end("ts").alias("month_end"), "batch_no")
        .agg(*alias_columns(rows=count("*"), cents=F.sum(cents("amount"))))
    )
    # The array has one element per calendar month: the first batch containing that month.
    first_batches = (
        batch_totals.groupBy("month_end")
        .agg(F.min("batch_no").alias("batch_no"))
        .agg(collect_list(struct("*")))
    )
    late_condition = exists(
        "openings",
        lambda batch: (batch.month_end > col("month_end"))
        & (batch.batch_no < col("batch_no")),
    )
    metrics = [
        F.sum(when(col("late") == is_late, col(metric)).otherwise(0)).alias(
            f"{prefix}_{metric}"
        )
        for prefix, is_late in (("on_time", False), ("late", True))
        for metric in ("rows", "cents")
    ]
    flagged = batch_totals.withColumn("openings", first_batches.scalar()).withColumn(
        "late", late_condition
    )
    return flagged.groupBy("month_end").agg(
        *metrics, F.max("batch_no").alias("last_batch_no")
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free calendar of the trading period with each day's sales."""
    return build_daily_calendar(read_table(spark, data_dir, "shop_transactions"))


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue came from late-arriving data."""
    return summarize_late_revenue(read_table(spark, data_dir, "shop_transactions"))
