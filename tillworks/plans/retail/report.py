"""The retail report: totals by month, sub-category and region."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id, isnotnull, lit

from tillworks.functions.dates import format_timestamp, month_end
from tillworks.functions.numeric import finite, safe_ratio
from tillworks.operators.aggregates import (
    group_sum,
    monthly_sum,
    rank_groups,
    union_with_source,
)
from tillworks.operators.encoding import shrink
from tillworks.operators.joins import join_dimension
from tillworks.operators.lookups import lookup_strict
from tillworks.operators.ordering import top_k_rows
from tillworks.plans.retail.labels import ENCODED_COLUMNS, with_category
from tillworks.session import run_concurrently
from tillworks.sources.scratch import checkpoint, create_scratch_dir
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.writers import write_tables

METRIC_COLUMNS = ["sales_amount", "profit", "quantity"]
HIERARCHY = ["area", "region_name", "sub_category"]


def get_earliest_orders(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` orders by date (nulls last), with their ``rank_no``."""
    other_cols = [name for name in orders.columns if name != "row_no"]
    return top_k_rows(orders, ["order_date", "row_no"], count).select(
        "row_no", "rank_no", *other_cols
    )


def retail_totals(
    orders: DataFrame, regions: DataFrame, strict: bool = False
) -> dict[str, DataFrame]:
    """Build the ``months``, ``sub_categories`` and ``regions`` reports in a single pass over the orders.

    An order with no match in the region dimension is excluded from the ``regions`` report only. In ``strict``
    mode, an unmatched region raises ``UnmatchedKeyError`` instead.
    """
    with_month = orders.withColumn("order_month", month_end("order_date"))
    totals = checkpoint(
        group_sum(
            with_month, ["order_month", "sub_category", "region_name"], METRIC_COLUMNS
        ).fillna(0, METRIC_COLUMNS)
    )
    per_region = group_sum(totals, ["region_name"], METRIC_COLUMNS)
    if strict:
        with_coordinates = lookup_strict(per_region, regions, "region_name")
    else:
        with_coordinates = join_dimension(per_region, regions, "region_name", "inner")
    per_sub_category = group_sum(
        totals.filter(isnotnull("sub_category")), ["sub_category"], ["quantity"]
    )
    return {
        "months": monthly_sum(totals, "order_month", ["profit", "quantity"]),
        "sub_categories": rank_groups(per_sub_category, "sub_category", "quantity"),
        "regions": with_coordinates,
    }


def run_retail_job(
    orders: DataFrame, regions: DataFrame, output_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Write the three reports, a preview, the table's size after label encoding, and the rejected orders."""
    tasks = [
        partial(retail_totals, orders, regions, strict),
        partial(shrink, with_category(orders), ENCODED_COLUMNS, narrow_integers=False),
    ]
    reports, encoded = run_concurrently(orders.sparkSession, tasks)
    extra_tables = {
        "preview": get_earliest_orders(orders),
        "sizes": encoded.sizes,
        "rejects": join_dimension(orders, regions, "region_name", "left_anti"),
    }
    return write_tables(reports | extra_tables, output_dir)


def compute_margin_rollup(orders: DataFrame) -> DataFrame:
    """Roll up order count, sales, profit and margin over ``HIERARCHY``; ``depth`` 0 is the grand total.

    Only orders with a finite sales amount and profit are included, so that the margin's numerator and
    denominator cover the same orders.
    """
    valid_orders = orders.filter(
        finite("sales_amount").isNotNull() & finite("profit").isNotNull()
    )
    metric_cols = ["orders", "sales_amount", "profit"]
    leaf_totals = group_sum(
        valid_orders.withColumn("orders", lit(1)), HIERARCHY, metric_cols
    )
    depth = (len(HIERARCHY) - bit_count(grouping_id())).alias("depth")
    rollup_df = leaf_totals.rollup(*HIERARCHY).agg(
        depth, *(F.sum(name).alias(name) for name in metric_cols)
    )
    return rollup_df.select(
        "depth",
        *HIERARCHY,
        *metric_cols,
        safe_ratio("profit", "sales_amount").alias("margin")
    )


def earliest_retail_orders(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Preview the earliest retail orders."""
    return get_earliest_orders(read_table(spark, data_dir, "retail_orders"), count)


def retail_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report monthly totals, sub-categories ranked by quantity, and totals per region with coordinates."""
    orders, regions = read_tables(spark, data_dir, "retail_orders", "retail_regions")
    tables = run_retail_job(
        orders, regions, output_dir or create_scratch_dir(spark, "retail"), strict
    )
    sections = {
        "month": tables["months"].withColumn("label", format_timestamp("month_end")),
        "sub_category": tables["sub_categories"].withColumnRenamed(
            "sub_category", "label"
        ),
        "region": tables["regions"].withColumnRenamed("region_name", "label"),
    }
    return union_with_source(sections, "section").select(
        "section", "label", "rank_no", *METRIC_COLUMNS, "lat", "lon"
    )


def retail_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, profit and margin by area, region and sub-category, with subtotals."""
    return compute_margin_rollup(read_table(spark, data_dir, "retail_orders"))
