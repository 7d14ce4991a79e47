"""Customer retention, purchase intervals and growth accounting.

Purchases are first deduplicated by day or month, so each customer's window partition is bounded
by the date range regardless of transaction volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnotnull,
    isnull,
    lag,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import days_between, month_end, month_index
from tillworks.functions.numeric import zero_if_null
from tillworks.operators.aggregates import fill_calendar
from tillworks.plans.customers.value import filter_dated_purchases
from tillworks.sources.tables import read_table, read_tables


def get_purchase_days(transactions: DataFrame) -> DataFrame:
    """Return the distinct (``customer_id``, ``day``) pairs with a purchase."""
    return filter_dated_purchases(transactions).select("customer_id", "day").distinct()


def get_active_months(transactions: DataFrame) -> DataFrame:
    """Return the distinct (``customer_id``, ``month_end``) pairs with a purchase."""
    return (
        filter_dated_purchases(transactions)
        .select("customer_id", month_end("day").alias("month_end"))
        .distinct()
    )


def compute_cohort_retention(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute active customers and retention per monthly signup cohort, from the signup month onward."""
    cohorts = customers.filter(isnotnull("signup_date")).select(
        "customer_id", month_end("signup_date").alias("cohort_month_end")
    )
    cohort_sizes = cohorts.groupBy("cohort_month_end").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        get_active_months(transactions)
        .join(cohorts, "customer_id")
        .withColumn(
            "months_since", month_index("month_end") - month_index("cohort_month_end")
        )
        .filter("months_since >= 0")
        .groupBy("cohort_month_end", "months_since")
        .agg(count("*").alias("active_customers"))
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month_end").select(
        "cohort_month_end", "months_since", "cohort_size", "active_customers", retention
    )


def compute_purchase_intervals(transactions: DataFrame) -> DataFrame:
    """Compute each customer's mean, max and lower median gap between purchase days, and next expected purchase date."""
    gap = days_between(
        "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    agg_exprs = alias_columns(
        active_days=count("*"),
        last_day=F.max("day"),
        mean_gap=avg("gap"),
        max_gap=F.max("gap"),
        median_gap=expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int"),
    )
    gap_stats = (
        get_purchase_days(transactions)
        .withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )
    return gap_stats.withColumn("next_due_day", date_add("last_day", "median_gap"))


def compute_growth_accounting(transactions: DataFrame) -> DataFrame:
    """Count new, retained and returning customers per month, plus those who lapsed since the previous month."""
    month = month_index("month_end")
    months_since_active = month - lag(month).over(
        Window.partitionBy("customer_id").orderBy("month_end")
    )
    count_exprs = alias_columns(
        active_customers=count("*"),
        new_customers=count_if(isnull("away")),
        retained_customers=count_if(col("away") == 1),
        returning_customers=count_if(col("away") > 1),
    )
    totals = (
        get_active_months(transactions)
        .withColumn("away", months_since_active)
        .groupBy("month_end")
        .agg(*count_exprs)
    )
    monthly_counts = fill_calendar(totals, "month_end", "month")
    previous_month = monthly_counts.select(
        *alias_columns(
            month_end=month_end(date_add("month_end", 1)),
            active_before=col("active_customers"),
        )
    )
    lapsed = zero_if_null("active_before") - col("retained_customers")
    return (
        monthly_counts.join(previous_month, "month_end", "left")
        .withColumn("lapsed_customers", lapsed)
        .drop("active_before")
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly retention rate of each signup cohort."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "shop_customers", "shop_transactions")
    )


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's purchase intervals in days and next expected purchase date."""
    return compute_purchase_intervals(read_table(spark, data_dir, "shop_transactions"))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, returning and lapsed customers."""
    return compute_growth_accounting(read_table(spark, data_dir, "shop_transactions"))
