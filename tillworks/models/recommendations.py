"""Personalized product recommendations based on purchase sequences.

The model is a one-step random walk from a product the customer owns to a product bought shortly before or
after it. A product's score is its transition probability summed over the customer's products, plus a
popularity prior. Linking only neighbouring purchases in each customer's timeline keeps the model size
linear in the number of purchases, even for very large customers.

Best-sellers are linked to nearly every product, so expanding every transition for every customer would cost
roughly O(customers * products). Transitions are therefore expanded in descending order of probability, stopping
once a customer's top-k can no longer change. Final scores still include all transitions. Scores are aggregated
in blocks of customers; only customers too large for a block are expanded to rows and distributed across tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import zero_if_null
from tillworks.models.holdout import get_cutoff_date
from tillworks.models.step_blocks import select_candidates_by_block
from tillworks.operators.aggregates import union_all
from tillworks.operators.graph import symmetrize_edges
from tillworks.operators.joins import join_dimension, materialize_if_shuffled
from tillworks.operators.ordering import top_k_rows, with_row_number, with_running_total
from tillworks.plans.customers.value import filter_dated_purchases
from tillworks.sources.scratch import checkpoint, materialize
from tillworks.sources.tables import read_table

# Number of subsequent purchases that each purchase is linked to.
LINKED_PURCHASES = 2
# Smoothing term that down-weights transitions from products with few links.
PRIOR_LINKS = 5
# Weight of the popularity prior, equivalent to this many owned products.
POPULARITY_WEIGHT = 1.0

# These four affect performance only. The first iteration expands up to 1 / FIRST_CHANCE transitions per product.
FIRST_CHANCE = 1 / 256
DEPTH_GROWTH_FACTOR = 16
CANDIDATES_PER_RECOMMENDATION = 3
LARGE_CUSTOMER_STEPS = 2_000_000


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` products among those in ``history`` that they don't own.

    ``history`` must have non-null ``customer_id``, ``product_id`` and ``day``. Results are exact despite pruning.
    """
    owned = materialize(
        history.groupBy("customer_id", "product_id").agg(F.min("day").alias("day"))
    )
    popularity = materialize(_rank_by_popularity(owned))
    targets = popularity.selectExpr("product_id AS target", "place", "popularity")
    transitions = materialize(
        join_dimension(
            materialize(compute_transition_probabilities(owned)), targets, "target"
        )
    )

    results = []
    depth = round(1 / FIRST_CHANCE)
    max_candidates = CANDIDATES_PER_RECOMMENDATION * count
    while True:
        ranked = materialize(
            _rank_candidates(
                owned, transitions, popularity, depth, max_candidates, count
            )
        )
        results.append(ranked.filter("settled"))
        pending_customers = materialize(
            ranked.filter("NOT settled AND rank_no = 1").select("customer_id")
        )
        if pending_customers.isEmpty():
            break
        owned = materialize(
            join_dimension(owned, pending_customers, "customer_id", "left_semi")
        )
        sources = materialize(owned.select("product_id").distinct())
        transitions = materialize(
            join_dimension(transitions, sources, "product_id", "left_semi")
        )
        # A larger candidate set resolves near-ties without expanding all of a best-seller's transitions.
        depth = depth * DEPTH_GROWTH_FACTOR
        max_candidates = max_candidates * DEPTH_GROWTH_FACTOR
    return union_all(results).select("customer_id", "rank_no", "product_id", "score")


def compute_transition_probabilities(owned: DataFrame) -> DataFrame:
    """Compute the transition probability (``chance``) from ``product_id`` to ``target``.

    Same-day purchases are ordered by hash.
    """
    order_by = ["day", xxhash64("customer_id", "product_id")]
    timelines = materialize(
        with_row_number(owned, order_by, "position", by=["customer_id"])
    )
    lookahead = explode(
        sequence(col("position") + 1, col("position") + LINKED_PURCHASES)
    ).alias("position")
    edges = timelines.select(
        "customer_id", col("product_id").alias("source"), lookahead
    ).join(
        timelines.selectExpr("customer_id", "product_id AS target", "position"),
        ["customer_id", "position"],
    )
    edge_counts = materialize(
        symmetrize_edges(edges).groupBy("source", "target").count()
    )
    totals = materialize(
        edge_counts.groupBy("source").agg(F.sum("count").alias("total"))
    )
    return join_dimension(edge_counts, totals, "source").selectExpr(
        "source AS product_id", "target", f"count / (total + {PRIOR_LINKS}) AS chance"
    )


def _rank_candidates(
    owned: DataFrame,
    transitions: DataFrame,
    popularity: DataFrame,
    depth: int,
    max_candidates: int,
    count: int,
) -> DataFrame:
    """Generate candidates from high-probability transitions, rank them by exact score, and flag final rankings.

    A customer's ``slack`` is an upper bound on what pruned transitions can add to any score. A ranking is final
    (``settled``) if no non-candidate could enter the top ``count`` even with that slack. Having fewer than
    ``max_candidates`` candidates means that no other product can qualify.
    """
    cutoffs = materialize(_compute_pruning_cutoffs(transitions, depth))
    bounds = materialize(cutoffs.select("product_id", "leftover").dropna())
    with_bounds = materialize_if_shuffled(
        join_dimension(transitions, bounds, "product_id"), bounds
    )
    retained = with_bounds.filter("leftover IS NULL OR chance > leftover")
    pruned = with_bounds.filter("chance <= leftover")
    products = materialize(
        popularity.select("product_id", "place").join(cutoffs, "product_id", "left")
    )
    owned_with_cutoffs = materialize(
        join_dimension(
            owned.select("customer_id", "product_id"), products, "product_id"
        )
    )
    candidates = materialize(
        _generate_candidates(
            owned_with_cutoffs, retained, popularity, max_candidates, count
        )
    )
    sources = owned_with_cutoffs.select("customer_id", "product_id", "leftover").filter(
        isnotnull("leftover")
    )

    candidate_lists = materialize(
        candidates.groupBy("customer_id").agg(
            collect_list("product_id").alias("targets")
        )
    )
    pairs = join_dimension(sources, candidate_lists, "customer_id", "inner").withColumn(
        "target", explode("targets")
    )
    pruned_matches = pairs.select("customer_id", "product_id", "target").join(
        pruned, ["product_id", "target"]
    )
    residual_scores = pruned_matches.selectExpr(
        "customer_id", "target AS product_id", "chance AS addition"
    )
    aggs = alias_columns(
        so_far=F.max("so_far"), score=F.max("so_far") + zero_if_null(F.sum("addition"))
    )
    scored = (
        union_all([candidates, residual_scores])
        .groupBy("customer_id", "product_id")
        .agg(*aggs)
    )
    slack = sources.groupBy("customer_id").agg(F.sum("leftover").alias("slack"))

    customer_window = Window.partitionBy("customer_id")
    rank_no = (
        row_number()
        .over(customer_window.orderBy(desc("score"), "product_id"))
        .cast("bigint")
    )
    kth_score = F.min(when(col("rank_no") <= count, col("score"))).over(customer_window)
    above_bound = kth_score > F.min("so_far").over(customer_window) + col("slack")
    return (
        scored.join(slack, "customer_id", "left")
        .withColumn("rank_no", rank_no)
        .withColumn(
            "settled",
            isnull("slack")
            | (F.count("*").over(customer_window) < max_candidates)
            | above_bound,
        )
        .filter(col("rank_no") <= count)
    )


def _compute_pruning_cutoffs(transitions: DataFrame, depth: int) -> DataFrame:
    """Compute per-product cutoffs that retain at most ``depth`` transitions.

    ``followed`` is the number of transitions retained, and ``leftover`` is the highest pruned probability.
    """
    # Grouping keeps the window small: a product has few distinct probabilities, however many transitions it has.
    histogram = transitions.groupBy("product_id", "chance").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("product_id").orderBy(desc("chance"))
    )
    aggs = alias_columns(
        followed=expr("sum(if(likely, count, 0))"),
        leftover=expr("max(if(likely, NULL, chance))"),
    )
    return (
        histogram.withColumn("likely", cumulative_count <= depth)
        .groupBy("product_id")
        .agg(*aggs)
    )


def _generate_candidates(
    owned_with_cutoffs: DataFrame,
    transitions: DataFrame,
    popularity: DataFrame,
    max_candidates: int,
    count: int,
) -> DataFrame:
    """Generate up to ``max_candidates`` candidates per customer, in blocks or, for the largest customers, as rows."""
    cost = zero_if_null(F.sum("followed")) + F.count("*") + max_candidates
    customer_costs = materialize(
        owned_with_cutoffs.groupBy("customer_id").agg(cost.alias("work"))
    )
    is_large = col("work") > LARGE_CUSTOMER_STEPS
    large_customers = materialize(customer_costs.filter(is_large).select("customer_id"))
    regular_cost, any_large = customer_costs.agg(
        F.sum(when(~is_large, col("work"))), F.max(is_large)
    ).first()

    priors = popularity.select(
        "place", (col("popularity") * POPULARITY_WEIGHT).alias("prior")
    )
    regular_owned = (
        join_dimension(owned_with_cutoffs, large_customers, "customer_id", "left_anti")
        if any_large
        else owned_with_cutoffs
    )
    block_candidates = materialize(
        select_candidates_by_block(
            regular_owned, transitions, priors, regular_cost or 0, count, max_candidates
        )
    )
    candidate_dfs = [
        join_dimension(
            block_candidates, popularity.select("place", "product_id"), "place"
        ).drop("place")
    ]
    if any_large:
        owned = join_dimension(
            owned_with_cutoffs.select("customer_id", "product_id"),
            large_customers,
            "customer_id",
            "left_semi",
        )
        candidate_dfs.append(
            _select_top_candidates(
                materialize(owned), transitions, popularity, max_candidates
            )
        )
    return union_all(candidate_dfs)


def _select_top_candidates(
    owned: DataFrame, transitions: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unowned products by partial score (``so_far``) over ``transitions``.

    Products that no transition reaches are scored on popularity alone, so only the most popular can qualify.
    """
    expanded = join_dimension(owned, transitions, "product_id", "inner")
    score_inputs = [
        expanded.selectExpr(
            "customer_id", "target AS product_id", "chance", "popularity"
        ),
        _popular_candidates(owned, popularity, count),
        owned.selectExpr("customer_id", "product_id", "true AS owned"),
    ]
    score = zero_if_null(F.sum("chance")) + F.max("popularity") * POPULARITY_WEIGHT
    scored = (
        union_all(score_inputs)
        .groupBy("customer_id", "product_id")
        .agg(*alias_columns(so_far=score, owned=F.max("owned")))
    )
    top_k = top_k_rows(
        scored.filter(isnull("owned")),
        [desc("so_far"), "product_id"],
        count,
        by=["customer_id"],
    )
    return top_k.select("customer_id", "product_id", "so_far")


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    buyer_counts = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = with_running_total(buyer_counts, [desc("buyers"), "product_id"], "buyers")
    return ranked.selectExpr(
        "product_id", "running_rows AS place", "buyers / group_total AS popularity"
    )


def _popular_candidates(
    owned: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each customer's ``count`` most popular unowned products.

    Takes the top ``count`` popularity ranks, plus one more for each product the customer owns.
    Ranks are exploded in blocks so that a large customer's entire range is never held in a single row.
    """
    max_ranks = owned.groupBy("customer_id").agg((F.count("*") + count).alias("reach"))
    blocks = checkpoint(
        max_ranks.selectExpr("*", "explode(sequence(1, reach, 1000)) AS first")
    )
    ranks = blocks.repartition("customer_id", "first").selectExpr(
        "customer_id", "explode(sequence(first, least(first + 999, reach))) AS place"
    )
    return join_dimension(ranks, popularity, "place", "inner").drop("place")


def product_recommendations(
    spark: SparkSession, data_dir: str, count: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Recommend products that each customer has not bought, holding out the most recent days as the test set."""
    purchases = filter_dated_purchases(
        read_table(spark, data_dir, "shop_transactions")
    ).filter(isnotnull("product_id"))
    return recommend(
        purchases.filter(
            col("day") <= get_cutoff_date(purchases, "day", held_out_days)
        ),
        count,
    )
