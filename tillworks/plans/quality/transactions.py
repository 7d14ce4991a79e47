"""Validation, deduplication and outlier detection for ingested transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    month,
    year,
)

from tillworks.functions.numeric import cents_or_null, finite, zero_if_null
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.joins import join_dimension, materialize_if_shuffled
from tillworks.operators.quantiles import exact_quantiles
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_table, read_tables

QUANTITY_RANGE = (1, 5)
AMOUNT_TOLERANCE = 0.01


def get_latest_versions(transactions: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, with its occurrence count and first batch number."""
    return dedup_last(
        transactions,
        "transaction_id",
        "batch_no",
        deliveries=count("*"),
        first_batch_no=F.min("batch_no"),
    )


def audit_rules(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Count violations of each source system rule, and rows with a duplicate ID, per batch."""
    quantity = col("quantity")
    amount = finite("amount")
    period_matches_ts = equal_null("sale_year", year("ts")) & equal_null(
        "sale_month", month("ts")
    )
    rules = {
        "bad_quantity": quantity.isNull() | ~quantity.between(*QUANTITY_RANGE),
        "missing_amount": amount.isNull(),
        "wrong_amount": F.abs(amount - quantity * finite("price")) > AMOUNT_TOLERANCE,
        "missing_date": isnull("ts"),
        "wrong_period": isnotnull("ts") & ~period_matches_ts,
    }
    violation_counts = (
        join_dimension(
            transactions, products.select("product_id", "price"), "product_id"
        )
        .groupBy("batch_no")
        .agg(
            count("*").alias("row_count"),
            *(count_if(violated).alias(name) for name, violated in rules.items())
        )
    )
    first_batches = transactions.groupBy("transaction_id").agg(
        F.min("batch_no").alias("batch_no")
    )
    new_id_counts = first_batches.groupBy("batch_no").agg(count("*").alias("new_ids"))
    audit = violation_counts.join(new_id_counts, "batch_no", "left")
    return audit.withColumn(
        "repeated_ids", col("row_count") - zero_if_null("new_ids")
    ).drop("new_ids")


def find_outliers(
    transactions: DataFrame, products: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return transactions with amounts more than ``iqr_multiplier`` IQRs outside their category's exact quartiles."""
    valid_df = transactions.withColumn("amount_cents", cents_or_null("amount")).filter(
        isnotnull("amount_cents")
    )
    categories = products.select("product_id", "category")
    enriched = join_dimension(valid_df, categories, "product_id")
    amounts = materialize_if_shuffled(
        enriched.select("transaction_id", "batch_no", "category", "amount_cents"),
        categories,
    )
    quartiles = exact_quantiles(
        amounts, "amount_cents", {"q1": 0.25, "q3": 0.75}, by=["category"]
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier
    bounds = quartiles.select(
        "category",
        (col("q1") - margin).alias("low_fence"),
        (col("q3") + margin).alias("high_fence"),
    )
    with_bounds = join_dimension(
        amounts, materialize(bounds), "category", "inner", match_nulls=True
    )
    return with_bounds.filter("amount_cents NOT BETWEEN low_fence AND high_fence")


def transactions_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions across batches, keeping the latest version of each."""
    return get_latest_versions(read_table(spark, data_dir, "shop_transactions"))


def transaction_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch's quantities, amounts, date parts and IDs."""
    return audit_rules(
        *read_tables(spark, data_dir, "shop_transactions", "shop_products")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose amount is an outlier for their category."""
    return find_outliers(
        *read_tables(spark, data_dir, "shop_transactions", "shop_products")
    )
