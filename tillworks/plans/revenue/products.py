"""Product-level revenue and activity. Amounts are in integer cents to keep rankings deterministic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    to_date,
    unix_date,
    when,
)

from tillworks.functions.columns import ColumnLike, alias_columns
from tillworks.functions.dates import days_between
from tillworks.functions.numeric import cents
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import top_k_rows, with_running_total
from tillworks.plans.revenue.categories import with_product_category
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_table, read_tables

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def aggregate_product_revenue(transactions: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Compute ``revenue_cents`` by product and any additional ``keys``. Rows with a null ``product_id`` are excluded."""
    with_product = transactions.filter(isnotnull("product_id"))
    return with_product.groupBy("product_id", *keys).agg(
        F.sum(cents("amount")).alias("revenue_cents")
    )


def compute_rolling_revenue(transactions: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, rolling 28-day and cumulative revenue per product, for days with sales."""
    daily_revenue = aggregate_product_revenue(
        transactions.filter(isnotnull("ts")), to_date("ts").alias("sale_day")
    )
    product_window = Window.partitionBy("product_id").orderBy("day_no")

    def sum_revenue_from(start_offset: int) -> Column:
        return F.sum("revenue_cents").over(
            product_window.rangeBetween(start_offset, Window.currentRow)
        )

    totals = alias_columns(
        day_cents=col("revenue_cents"),
        cents_7d=sum_revenue_from(-6),
        cents_28d=sum_revenue_from(-27),
        cents_to_date=sum_revenue_from(Window.unboundedPreceding),
    )
    return daily_revenue.withColumn("day_no", unix_date("sale_day")).select(
        "product_id", "sale_day", *totals
    )


def find_best_sellers(
    transactions: DataFrame, products: DataFrame, regions: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by revenue per region and year, breaking ties by lowest product id."""
    totals = aggregate_product_revenue(
        transactions, "region_id", col("sale_year").alias("year")
    )
    top_products = top_k_rows(
        totals, [desc("revenue_cents"), "product_id"], count, by=["region_id", "year"]
    )
    enriched = join_dimension(
        with_product_category(top_products, products), regions, "region_id"
    )
    return enriched.select(
        "region_id",
        "year",
        "rank_no",
        "region_name",
        "product_id",
        "category",
        "revenue_cents",
    )


def assign_abc_classes(transactions: DataFrame) -> DataFrame:
    """Compute the rank, cumulative revenue share and ABC class of each product with positive revenue."""
    positive_totals = aggregate_product_revenue(transactions).filter(
        col("revenue_cents") > 0
    )
    ranked = with_running_total(
        positive_totals, [desc("revenue_cents"), "product_id"], "revenue_cents"
    )
    # Use decimals to keep the comparison exact when the preceding revenue falls on a threshold.
    preceding = (col("running_total") - col("revenue_cents")).cast("decimal(20, 0)")
    total = col("group_total").cast("decimal(20, 0)")
    metrics = alias_columns(
        rank_no=col("running_rows"),
        cumulative_share=col("running_total") / col("group_total"),
        abc_class=coalesce(
            *(
                when(preceding * 100 < total * threshold, name)
                for name, threshold in ABC_THRESHOLDS.items()
            )
        ),
    )
    return ranked.select("product_id", "revenue_cents", *metrics)


def find_unsold_products(
    products: DataFrame, transactions: DataFrame, min_idle_days: int = 90
) -> DataFrame:
    """Return catalogue products never sold, or unsold for at least ``min_idle_days`` as of the latest transaction date.

    Refunds do not count as sales.
    """
    day = to_date("ts")
    last_day_aggs = alias_columns(
        last_day=F.max(day), last_sale_day=F.max(when(col("quantity") > 0, day))
    )
    activity = checkpoint(transactions.groupBy("product_id").agg(*last_day_aggs))
    as_of_date = activity.agg(F.max("last_day")).scalar()
    return (
        products.join(activity, "product_id", "left")
        .select(
            "product_id",
            "category",
            "last_sale_day",
            days_between(as_of_date, "last_sale_day").alias("idle_days"),
        )
        .filter(isnull("last_sale_day") | (col("idle_days") >= min_idle_days))
    )


def rolling_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily revenue with trailing 7-day, 28-day and all-time totals."""
    return compute_rolling_revenue(read_table(spark, data_dir, "shop_transactions"))


def top_products_by_region(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the best-selling products of each region and year."""
    return find_best_sellers(
        *read_tables(
            spark, data_dir, "shop_transactions", "shop_products", "shop_regions"
        ),
        count
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return assign_abc_classes(read_table(spark, data_dir, "shop_transactions"))


def idle_products(
    spark: SparkSession, data_dir: str, min_idle_days: int = 90
) -> DataFrame:
    """List the products that never sold or have stopped selling."""
    return find_unsold_products(
        *read_tables(spark, data_dir, "shop_products", "shop_transactions"),
        min_idle_days
    )
