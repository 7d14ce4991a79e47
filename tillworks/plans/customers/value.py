"""Customer lifetime value, loyalty tier revenue and RFM scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import days_between
from tillworks.functions.numeric import cents
from tillworks.operators.joins import join_dimension
from tillworks.operators.quantiles import exact_quantiles
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_table, read_tables

_QUINTILES = {"p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8}


def filter_dated_purchases(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null customer and timestamp, and add a ``day`` date column."""
    return transactions.filter("customer_id IS NOT NULL AND ts IS NOT NULL").withColumn(
        "day", to_date("ts")
    )


def summarize_customer_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, revenue, active day count, and first and last active day per customer."""
    day = to_date("ts")
    agg_exprs = alias_columns(
        transactions=count("*"),
        revenue_cents=F.sum(cents("amount")),
        active_days=count_distinct(day),
        first_day=F.min(day),
        last_day=F.max(day),
    )
    return (
        transactions.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )


def summarize_customer_lifetime(
    customers: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return activity and most frequently purchased category for all ``customers``, including non-buyers."""
    categories = products.filter(isnotnull("category")).select("product_id", "category")
    top_categories = (
        join_dimension(
            transactions.filter(isnotnull("customer_id")),
            categories,
            "product_id",
            "inner",
        )
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            min_by("category", struct(-col("count"), "category")).alias(
                "favourite_category"
            )
        )
    )
    return (
        customers.select("customer_id", "loyalty_tier")
        .join(summarize_customer_activity(transactions), "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .fillna(0, ["transactions", "revenue_cents", "active_days"])
    )


def aggregate_tier_revenue(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate transactions, buyers and revenue by loyalty tier and year, excluding guests and unknown customers."""
    per_buyer = transactions.groupBy("customer_id", col("sale_year").alias("year")).agg(
        *alias_columns(transactions=count("*"), revenue_cents=F.sum(cents("amount")))
    )
    return (
        per_buyer.join(customers, "customer_id")
        .groupBy("loyalty_tier", "year")
        .agg(
            *alias_columns(
                transactions=F.sum("transactions"),
                buyers=count("*"),
                revenue_cents=F.sum("revenue_cents"),
            )
        )
        .withColumn("cents_per_buyer", col("revenue_cents") / col("buyers"))
    )


def compute_rfm_metrics(transactions: DataFrame) -> DataFrame:
    """Compute recency (days since last purchase), frequency (active days) and revenue per buyer."""
    activity = checkpoint(
        summarize_customer_activity(filter_dated_purchases(transactions)).drop(
            "transactions", "first_day"
        )
    )
    recency = days_between(activity.agg(F.max("last_day")).scalar(), "last_day")
    return activity.select(
        "customer_id", recency.alias("recency_days"), "active_days", "revenue_cents"
    )


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Add a quintile score from 1 (worst) to 5 (best) for each metric from :func:`compute_rfm_metrics`.

    The score is 1 plus the number of exact quintile thresholds exceeded, which avoids a global ranking.
    """
    metrics = compute_rfm_metrics(transactions)
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("active_days"),
        "spend_score": col("revenue_cents"),
    }
    unpivoted = metrics.select(*alias_columns(**score_inputs)).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    quintiles = exact_quantiles(
        unpivoted, "merit", _QUINTILES, by=["score"], interpolate=False
    )
    thresholds = {score_name: values for score_name, *values in quintiles.collect()}
    return metrics.withColumns(
        {
            score_name: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score_name, ())
                ),
                lit(1),
            )
            for score_name, metric in score_inputs.items()
        }
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases and favourite category for every customer in the customer table."""
    return summarize_customer_lifetime(
        *read_tables(
            spark, data_dir, "shop_customers", "shop_transactions", "shop_products"
        )
    )


def loyalty_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loyalty tiers by buyers and revenue in each year."""
    return aggregate_tier_revenue(
        *read_tables(spark, data_dir, "shop_transactions", "shop_customers")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and spend."""
    return compute_rfm_scores(read_table(spark, data_dir, "shop_transactions"))
