"""Consolidated sales ledger across the four source systems, each with its own cleaning rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date, year

from tillworks.functions.columns import ColumnLike, alias_columns
from tillworks.functions.dates import month_end
from tillworks.functions.numeric import finite
from tillworks.operators.aggregates import union_with_source
from tillworks.operators.cleaning import dedup_first, dedup_last
from tillworks.plans.daily.report import with_price
from tillworks.plans.trade.prices import with_latest_price
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.tables import read_tables
from tillworks.sources.writers import write_partitioned

LEDGER_TABLES = (
    "shop_transactions",
    "daily_sales",
    "trade_orders",
    "trade_prices",
    "retail_orders",
)


def build_ledger_lines(
    transactions: DataFrame,
    daily_sales: DataFrame,
    orders: DataFrame,
    prices: DataFrame,
    retail_orders: DataFrame,
) -> DataFrame:
    """Return ``source_system``, ``day``, ``units`` and ``revenue`` per sale. Missing and non-finite values are null.

    Shop transactions are deduplicated to their latest version, and daily reports to the first row per date and product.
    Wholesale orders are valued at the most recently entered price.
    """

    def build_ledger_columns(day: str, units: str, revenue: ColumnLike) -> list[Column]:
        return alias_columns(
            day=to_date(day), units=finite(units), revenue=finite(revenue)
        )

    reports = with_price(dedup_first(daily_sales, ["sale_date", "product"], "row_no"))
    priced_orders = with_latest_price(orders, prices)
    lines_by_source = {
        "shop": dedup_last(transactions, "transaction_id", "batch_no").select(
            build_ledger_columns("ts", "quantity", "amount")
        ),
        "daily": reports.select(
            build_ledger_columns("sale_date", "units", col("units") * col("price"))
        ),
        "trade": priced_orders.select(
            build_ledger_columns(
                "order_date", "quantity", finite("quantity") * col("price")
            )
        ),
        "retail": retail_orders.select(
            build_ledger_columns("order_date", "quantity", "sales_amount")
        ),
    }
    return union_with_source(lines_by_source, "source_system")


def summarize_ledger_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, null-revenue counts, units and revenue by source and month. Undated lines have a null month."""
    metrics = alias_columns(
        line_count=count("*"),
        unvalued_lines=count_if(isnull("revenue")),
        units=F.sum("units"),
        revenue=F.sum("revenue"),
    )
    return lines.groupBy("source_system", month_end("day").alias("month_end")).agg(
        *metrics
    )


def consolidated_sales_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales from all four systems to one ledger partitioned by year, and return monthly totals per system."""
    lines = build_ledger_lines(
        *read_tables(spark, data_dir, *LEDGER_TABLES)
    ).withColumn("year", year("day"))
    path = f"{output_dir or create_scratch_dir(spark, 'ledger')}/sales_ledger"
    return summarize_ledger_by_month(write_partitioned(lines, path, ["year"]))
