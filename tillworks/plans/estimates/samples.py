"""Weighted stratified sampling of transactions for charts and local analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.joins import join_dimension
from tillworks.operators.sampling import stratified_sample
from tillworks.sources.tables import read_tables

STRATA = ["region_id", "category"]
SAMPLED_COLUMNS = ["transaction_id", "batch_no", "amount", "ts"]


def sample_transactions(
    transactions: DataFrame, products: DataFrame, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Sample ``1 / one_in`` of every (region, category) stratum, however small. Weights sum to the input row count."""
    enriched = join_dimension(
        transactions, products.select("product_id", "category"), "product_id"
    )
    sample = stratified_sample(
        enriched.select(*STRATA, *SAMPLED_COLUMNS), STRATA, one_in, seed
    )
    return sample.select(*STRATA, "stratum_rows", "weight", *SAMPLED_COLUMNS)


def stratified_transaction_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a reproducible, weighted sample that covers every region and category."""
    return sample_transactions(
        *read_tables(spark, data_dir, "shop_transactions", "shop_products"),
        one_in,
        seed
    )
