"""Shipping lead times for retail orders, measured in calendar days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, to_date, when

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import add_days, days_between
from tillworks.functions.numeric import zero_if_null
from tillworks.sources.tables import read_table

ALLOWED_DAYS = 4


def compute_lead_times(orders: DataFrame) -> DataFrame:
    """Compute the mean, maximum and 90th-percentile lead time in days, per region and sub-category.

    Orders with a missing date or a negative lead time are counted but excluded from the statistics. The
    percentile is computed from a histogram with one row per distinct lead time.
    """
    group_cols = ["region_name", "sub_category"]
    lead_days = col("lead")
    order_count = col("count")
    valid_count = when(lead_days >= 0, order_count)
    window = Window.partitionBy(*group_cols)
    histogram = (
        orders.groupBy(
            *group_cols, days_between("ship_date", "order_date").alias("lead")
        )
        .count()
        .withColumn(
            "covers_90",
            F.sum(valid_count).over(window.orderBy("lead")) * 10
            >= F.sum(valid_count).over(window) * 9,
        )
    )
    metrics = alias_columns(
        orders=F.sum(order_count),
        undated=zero_if_null(F.sum(when(lead_days.isNull(), order_count))),
        shipped_early=zero_if_null(F.sum(when(lead_days < 0, order_count))),
        mean_days=F.sum(valid_count * lead_days) / F.sum(valid_count),
        max_days=F.max(when(lead_days >= 0, lead_days)),
        p90_days=F.min(when(col("covers_90"), lead_days)),
    )
    return histogram.groupBy(*group_cols).agg(*metrics)


def find_overdue_orders(
    orders: DataFrame, allowed_days: int = ALLOWED_DAYS
) -> DataFrame:
    """Return orders that shipped after their due date, or are unshipped and past due as of the latest order date."""
    as_of_date = orders.agg(F.max("order_date")).scalar()
    due_date = to_date(add_days("order_date", lit(allowed_days)))
    status_cols = alias_columns(
        due_date=due_date,
        days_overdue=days_between(coalesce("ship_date", as_of_date), due_date),
        shipped=isnotnull("ship_date"),
    )
    return orders.select("row_no", "region_name", *status_cols).filter(
        "days_overdue > 0"
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from order to shipment per region and sub-category."""
    return compute_lead_times(read_table(spark, data_dir, "retail_orders"))


def overdue_shipments(
    spark: SparkSession, data_dir: str, allowed_days: int = ALLOWED_DAYS
) -> DataFrame:
    """List the orders that shipped late or remain unshipped past their due date."""
    return find_overdue_orders(
        read_table(spark, data_dir, "retail_orders"), allowed_days
    )
