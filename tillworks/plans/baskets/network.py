"""Analysis of the co-purchase graph, where an edge connects two products that share a basket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillworks.functions.columns import alias_columns
from tillworks.operators.baskets import Baskets
from tillworks.operators.graph import connected_components, page_rank
from tillworks.plans.baskets.affinity import compute_pair_affinity, build_baskets
from tillworks.sources.tables import read_table


def compute_centrality(baskets: Baskets) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank ``score`` of each product with an edge."""
    edges = baskets.small_pair_counts().toDF("source", "target", "weight")
    large_lines = baskets.large_lines
    cliques = (
        None
        if large_lines is None
        else large_lines.select("basket", "item").toDF("clique", "node")
    )
    scores = page_rank(edges, cliques).toDF("product_id", "score")
    return (
        baskets.partner_counts()
        .toDF("product_id", "neighbours")
        .join(scores, "product_id")
    )


def find_product_families(
    baskets: Baskets, min_baskets: int = 3, inverse_min_jaccard: int = 20
) -> DataFrame:
    """Assign each purchased product to a family: its connected component over strong edges.

    An edge is strong if at least ``min_baskets`` baskets contain both products and their Jaccard similarity
    is at least ``1 / inverse_min_jaccard``. A family is identified by its smallest product id.
    """
    union_count = col("baskets_a") + col("baskets_b") - col("baskets_both")
    edges = compute_pair_affinity(baskets, min_baskets).filter(
        col("baskets_both") * inverse_min_jaccard >= union_count
    )
    components = connected_components(
        edges.select("product_a", "product_b").toDF("source", "target")
    )
    products = (
        baskets.item_counts()
        .withColumnRenamed("item", "node")
        .join(components, "node", "left")
    )
    return products.select(
        *alias_columns(
            product_id=col("node"),
            family_id=coalesce("component", "node"),
            family_size=coalesce("size", lit(1)),
        )
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return compute_centrality(
        build_baskets(read_table(spark, data_dir, "shop_transactions"))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by strong co-purchase edges."""
    return find_product_families(
        build_baskets(read_table(spark, data_dir, "shop_transactions"))
    )
