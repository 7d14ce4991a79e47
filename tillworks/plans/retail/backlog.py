"""Daily backlog of unshipped retail orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, when

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import zero_if_null
from tillworks.operators.aggregates import fill_calendar, union_all
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_table

# Epoch for day ordinals, chosen so that every date maps to a positive number.
_DAY_ZERO = "DATE '0000-12-31'"
_NEVER_SHIPPED = 2**31 - 1


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute placed, shipped and open orders and the oldest open order's age, per region and day.

    The output covers the range of order dates. An order is open from its order date through the day before it
    ships. Orders with no order date, or with a ship date before it, are excluded. Running totals of daily deltas
    avoid exploding each order into one row per day.
    """
    order_dates = orders.selectExpr(
        "region_name",
        "date(order_date) AS ordered",
        "date(ship_date) AS sent",
        "quantity",
    )
    order_totals = checkpoint(
        order_dates.filter("ordered <= coalesce(sent, ordered)")
        .groupBy("region_name", "ordered", "sent")
        .agg(*alias_columns(orders=count("*"), units=zero_if_null(F.sum("quantity"))))
    )
    deltas = union_all(
        [
            order_totals.selectExpr(
                "region_name", "ordered AS backlog_day", "orders AS placed", "units"
            ),
            order_totals.selectExpr(
                "region_name",
                "sent AS backlog_day",
                "orders AS shipped",
                "-units AS units",
            ),
            _find_oldest_open_changes(order_totals),
        ]
    )
    period_deltas = deltas.filter(
        col("backlog_day") <= order_totals.agg(F.max("ordered")).scalar()
    )
    running_window = Window.partitionBy("region_name").orderBy("backlog_day")
    open_orders = F.sum(col("placed") - col("shipped")).over(running_window)
    oldest_age = expr(f"datediff(backlog_day, {_DAY_ZERO})") - F.max("oldest").over(
        running_window
    )
    metrics = alias_columns(
        open_orders=open_orders,
        open_units=F.sum("units").over(running_window),
        oldest_days=when(open_orders > 0, oldest_age.cast("int")),
    )
    daily_deltas = fill_calendar(
        period_deltas, "backlog_day", "day", by=["region_name"]
    )
    return daily_deltas.select(
        "region_name", "backlog_day", "placed", "shipped", *metrics
    )


def _find_oldest_open_changes(order_totals: DataFrame) -> DataFrame:
    """Find the days on which an order date becomes the ``oldest`` open one, once all earlier orders have shipped."""
    last_ship_day = F.max(
        expr(f"coalesce(datediff(sent, {_DAY_ZERO}), {_NEVER_SHIPPED})")
    ).alias("cleared")
    days = order_totals.groupBy(
        "region_name", expr(f"datediff(ordered, {_DAY_ZERO}) AS oldest")
    ).agg(last_ship_day)
    preceding = (
        Window.partitionBy("region_name")
        .orderBy("oldest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = days.withColumn(
        "since", greatest("oldest", F.max("cleared").over(preceding))
    ).filter("since < cleared")
    return changes.selectExpr(
        "region_name", f"date_add({_DAY_ZERO}, since) AS backlog_day", "oldest"
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each region's daily backlog of unshipped orders, with the age of its oldest open order."""
    return compute_daily_backlog(read_table(spark, data_dir, "retail_orders"))
