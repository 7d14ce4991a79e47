"""Revenue by product category.

Transactions are pre-aggregated by product before joining the product table, so best-sellers do not
skew the join. Null, unmatched and uncategorized products are grouped under a null category.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, lag, year

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import month_end
from tillworks.functions.numeric import cents, finite, safe_ratio
from tillworks.operators.aggregates import fill_calendar, group_sum, rank_groups
from tillworks.operators.joins import join_dimension
from tillworks.sources.tables import read_tables


def with_product_category(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` to rows already aggregated by ``product_id``, so the join key is not skewed."""
    return product_totals.join(
        products.select("product_id", "category"), "product_id", "left"
    )


def rank_categories(sales: DataFrame) -> DataFrame:
    """Sum ``amount`` by ``category`` and return each category's ``total_revenue`` and ``rank_no``."""
    totals = group_sum(sales, ["category"], ["amount"]).withColumnRenamed(
        "amount", "total_revenue"
    )
    return rank_groups(totals, "category", "total_revenue")


def cube(transactions: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Build a cube of sales metrics by region, category and year; ``all_*`` flags mark the subtotals.

    The eight grouping sets are computed from the finest-grain aggregates rather than the raw transactions.
    """
    amount = finite("amount")
    metrics = {
        "transactions": count("*"),
        "units": F.sum("quantity"),
        "revenue": F.sum(amount),
        "amounts": count(amount),
    }
    per_product = transactions.groupBy(
        "product_id", "region_id", col("sale_year").alias("year")
    ).agg(*alias_columns(**metrics))
    base_totals = group_sum(
        with_product_category(per_product, products),
        ["region_id", "category", "year"],
        list(metrics),
    )
    flags = {
        "all_regions": "region_name",
        "all_categories": "category",
        "all_years": "year",
    }
    return (
        join_dimension(base_totals, regions, "region_id")
        .cube(*flags.values())
        .agg(
            *(
                (grouping(dimension) == 1).alias(flag)
                for flag, dimension in flags.items()
            ),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("mean_amount", safe_ratio("revenue", "amounts"))
        .select(
            *flags, *flags.values(), "transactions", "units", "revenue", "mean_amount"
        )
    )


def compute_monthly_growth(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year ratios."""
    per_product = (
        transactions.filter(isnotnull("ts"))
        .groupBy("product_id", month_end("ts").alias("month_end"))
        .agg(F.sum(cents("amount")).alias("revenue_cents"))
    )
    per_category = group_sum(
        with_product_category(per_product, products),
        ["category", "month_end"],
        ["revenue_cents"],
    )
    category_window = Window.partitionBy("category").orderBy("month_end")
    ytd_window = Window.partitionBy("category", year("month_end")).orderBy("month_end")
    return fill_calendar(
        per_category, "month_end", "month", by=["category"]
    ).withColumns(
        {
            "year_to_date_cents": F.sum("revenue_cents").over(ytd_window),
            "month_ratio": safe_ratio(
                "revenue_cents", lag("revenue_cents", 1).over(category_window)
            ),
            "year_ratio": safe_ratio(
                "revenue_cents", lag("revenue_cents", 12).over(category_window)
            ),
        }
    )


def build_revenue_bridge(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile the revenue of all delivered rows to that of the current transactions, in cents per category.

    Net revenue is delivered revenue minus duplicates within a batch and rows superseded by a later
    batch. It also equals sales plus (negative) refunds.
    """
    version_aggs = alias_columns(
        product_id=F.max("product_id"), cents=F.max(cents("amount")), copies=count("*")
    )
    is_current = col("batch_no") == F.max("batch_no").over(
        Window.partitionBy("transaction_id")
    )
    versions = (
        transactions.groupBy("transaction_id", "batch_no")
        .agg(*version_aggs)
        .withColumn("is_current", is_current)
    )
    metrics = {
        "delivered_cents": "cents * copies",
        "repeated_cents": "cents * (copies - 1)",
        "superseded_cents": "IF(is_current, 0, cents)",
        "net_cents": "IF(is_current, cents, 0)",
        "sales_cents": "IF(is_current, greatest(cents, 0), 0)",
        "refund_cents": "IF(is_current, least(cents, 0), 0)",
    }
    per_product = versions.groupBy("product_id").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in metrics.items())
    )
    return group_sum(
        with_product_category(per_product, products), ["category"], list(metrics)
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by total revenue."""
    transactions, products = read_tables(
        spark, data_dir, "shop_transactions", "shop_products"
    )
    return rank_categories(
        with_product_category(
            group_sum(transactions, ["product_id"], ["amount"]), products
        )
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by region, category and year, with all subtotals."""
    return cube(
        *read_tables(
            spark, data_dir, "shop_transactions", "shop_products", "shop_regions"
        )
    )


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue growth per category."""
    return compute_monthly_growth(
        *read_tables(spark, data_dir, "shop_transactions", "shop_products")
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates and corrections inflate each category's delivered revenue."""
    return build_revenue_bridge(
        *read_tables(spark, data_dir, "shop_transactions", "shop_products")
    )
