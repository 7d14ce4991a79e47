"""Product pair affinity and frequent itemset mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillworks.operators.baskets import Baskets
from tillworks.operators.joins import join_star
from tillworks.plans.customers.value import filter_dated_purchases
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_table


def build_baskets(transactions: DataFrame) -> Baskets:
    """Build one basket of distinct purchased products per customer and calendar day."""
    return Baskets.from_rows(
        filter_dated_purchases(transactions), ["customer_id", "day"], "product_id"
    )


def compute_pair_affinity(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Compute basket counts, confidence in both directions and lift for pairs in at least ``min_baskets`` baskets."""
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    item_counts = materialize(baskets.item_counts())
    dimensions = {
        f"product_{side}": item_counts.toDF(f"product_{side}", f"baskets_{side}")
        for side in "ab"
    }
    pair_count = col("baskets_both")
    return join_star(materialize(pairs), dimensions, "inner").withColumns(
        {
            "confidence_a": pair_count / col("baskets_a"),
            "confidence_b": pair_count / col("baskets_b"),
            "lift": pair_count
            * float(baskets.count)
            / (col("baskets_a").cast("double") * col("baskets_b")),
        }
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, min_size: int = 3, max_size: int = 4
) -> DataFrame:
    """Return the itemsets of the given sizes that occur in at least ``min_baskets`` baskets, with their support."""
    itemsets = baskets.frequent_sets(min_baskets, max_size).filter(
        size("items") >= min_size
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.count).alias("support"),
    )


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find the pairs of products that are bought together, with confidence and lift."""
    return compute_pair_affinity(
        build_baskets(read_table(spark, data_dir, "shop_transactions")), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find the frequent itemsets of three or four products."""
    return find_frequent_itemsets(
        build_baskets(read_table(spark, data_dir, "shop_transactions")), min_baskets
    )
