"""Referential integrity checks between fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import zero_if_null
from tillworks.operators.aggregates import union_all
from tillworks.sources.tables import read_tables

# (fact table, foreign key column, referenced dimension table)
FOREIGN_KEYS = (
    ("shop_transactions", "product_id", "shop_products"),
    ("shop_transactions", "customer_id", "shop_customers"),
    ("shop_transactions", "region_id", "shop_regions"),
    ("trade_orders", "article_id", "trade_articles"),
    ("trade_orders", "buyer_id", "trade_buyers"),
    ("retail_orders", "region_name", "retail_regions"),
)


def audit_foreign_key(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return one row counting fact rows with a null or orphan key, and unreferenced dimension keys."""
    key_counts = fact.groupBy(key).agg(count("*").alias("rows"))
    all_keys = key_counts.join(
        dimension.select(key, lit(True).alias("listed")), key, "full"
    )
    row_count = col("rows")
    is_orphan = isnotnull(key) & isnull("listed")
    return all_keys.agg(
        *alias_columns(
            key_column=lit(key),
            fact_rows=zero_if_null(F.sum(row_count)),
            null_rows=zero_if_null(F.sum(when(isnull(key), row_count))),
            orphan_rows=zero_if_null(F.sum(when(is_orphan, row_count))),
            orphan_keys=count_if(is_orphan),
            unused_keys=count_if(isnull(row_count)),
        )
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched fact rows and unreferenced dimension rows for each foreign key."""
    return union_all(
        audit_foreign_key(*read_tables(spark, data_dir, fact, dimension), key).select(
            lit(fact).alias("fact_table"), "*"
        )
        for fact, key, dimension in FOREIGN_KEYS
    )
