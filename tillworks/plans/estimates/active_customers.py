"""Approximate distinct customer counts by period and region, in a single pass without shuffling customer IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import month_end
from tillworks.operators.aggregates import fill_calendar
from tillworks.operators.lookups import lookup_literal
from tillworks.plans.customers.value import filter_dated_purchases
from tillworks.sources.scratch import checkpoint, create_scratch_dir
from tillworks.sources.tables import read_table
from tillworks.sources.writers import write_parquet

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14
ROLLING_SPANS = (1, 7, 30)

_GRAIN_BY_GROUPING_ID = {0: "region_month", 1: "region", 2: "month", 3: "all"}


def build_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL ``sketch`` of customer IDs (at most 16 KB) per region and month."""
    return (
        filter_dated_purchases(transactions)
        .groupBy("region_id", month_end("day").alias("month_end"))
        .agg(
            *alias_columns(
                transactions=count("*"),
                sketch=hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2),
            )
        )
    )


def merge_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``customers`` per region and month, per region, per month and overall."""
    sketch = hll_union_agg("sketch")
    agg_exprs = alias_columns(
        grain=lookup_literal(grouping_id().cast("int"), _GRAIN_BY_GROUPING_ID),
        transactions=F.sum("transactions"),
        # An unmerged sketch's estimate depends on row order. The self-union makes it order-independent.
        customers=hll_sketch_estimate(hll_union(sketch, sketch)),
    )
    merged = sketches.cube("region_id", "month_end").agg(*agg_exprs)
    return merged.select("grain", "region_id", "month_end", "transactions", "customers")


def estimate_rolling_customers(transactions: DataFrame) -> DataFrame:
    """Count daily transactions and estimate distinct customers over trailing 1-, 7- and 30-day windows.

    One sketch is built per day and merged into every window that includes that day.
    """
    daily_sketches = checkpoint(
        filter_dated_purchases(transactions)
        .groupBy("day")
        .agg(
            *alias_columns(
                transactions=count("*"),
                sketch=hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2),
            )
        )
    )
    age = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(age < window_days, col("sketch")), True)
        ).alias(f"customers_{window_days}d")
        for window_days in ROLLING_SPANS
    ]
    rolling_counts = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ROLLING_SPANS) - 1)))
        )
        .withColumn("sale_day", date_add("day", age))
        .filter(col("sale_day") <= daily_sketches.agg(F.max("day")).scalar())
        # Co-locate each day's sketches (at most 30) to avoid shuffling partially merged sketches.
        .repartition("sale_day")
        .groupBy("sale_day")
        .agg(
            F.sum(when(age == 0, col("transactions"))).alias("transactions"), *estimates
        )
    )
    return fill_calendar(rolling_counts, "sale_day", "day")


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per region and month, then merge them to estimate distinct buyers."""
    path = f"{output_dir or create_scratch_dir(spark, 'summaries')}/customer_summaries.parquet"
    return merge_customer_sketches(
        write_parquet(
            build_customer_sketches(read_table(spark, data_dir, "shop_transactions")),
            path,
        )
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for every day."""
    return estimate_rolling_customers(read_table(spark, data_dir, "shop_transactions"))
