"""Score recommendation candidates by summing transition probabilities, one block of customers at a time.

Customers are hash-partitioned into blocks with a bounded workload. Each block receives a product's transition list
once, as arrays, regardless of how many of its customers bought that product. Only each customer's top candidates
are emitted as rows. Products are identified by popularity rank (``place``), a compact key that implies popularity.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import zero_if_null

TRANSITIONS_PER_BLOCK = 20_000_000

_ROUNDING_TOLERANCE = 1e-12


def select_candidates_by_block(
    purchases: DataFrame,
    transitions: DataFrame,
    priors: DataFrame,
    num_transitions: int,
    k: int,
    limit: int,
) -> DataFrame:
    """Return up to ``limit`` top unpurchased products per customer as ``customer_id``, ``place`` and ``so_far``.

    ``so_far`` is the partial score. ``purchases`` has ``customer_id``, ``product_id``, ``place`` and ``leftover``,
    an upper bound on the product's remaining score contribution. ``transitions`` has ``product_id``, the target's
    ``place`` and the transition probability (``chance``). ``priors`` maps every ``place`` to its ``prior``, the base
    score before any transitions. Products that cannot reach the top ``k`` are pruned.
    """
    # Products with the same buyer count share a tier, so n purchases produce fewer than sqrt(2n) tiers.
    tiers = (
        priors.groupBy("prior")
        .agg(F.max("place").alias("last"))
        .toArrow()
        .sort_by("last")
    )
    tier_ends = tiers["last"].to_numpy()
    tier_priors = tiers["prior"].to_numpy()

    def select_top(
        owned: np.ndarray, bound: float, adjacency: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        most_popular = np.arange(
            1, min(len(owned) + limit, tier_ends[-1]) + 1, dtype=owned.dtype
        )
        entries = [
            (owned, np.full(len(owned), -np.inf)),
            (most_popular, np.zeros(len(most_popular))),
        ]
        entries += [
            adjacency[source] for source in owned.tolist() if source in adjacency
        ]
        targets, probabilities = map(np.concatenate, zip(*entries))
        ranks, inverse_indices = np.unique(targets, return_inverse=True)
        scores = (
            np.bincount(inverse_indices, probabilities)
            + tier_priors[tier_ends.searchsorted(ranks)]
        )
        kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        candidate_indices = np.flatnonzero(
            scores + bound > kth_score * (1 - _ROUNDING_TOLERANCE)
        )
        top_indices = candidate_indices[
            np.argsort(-scores[candidate_indices], kind="stable")[:limit]
        ]
        return ranks[top_indices], scores[top_indices]

    def score_block(baskets: pa.Table, edges: pa.Table) -> pa.Table:
        adjacency = dict(
            zip(
                edges["origin"].to_pylist(),
                zip(unpack(edges["place"]), unpack(edges["chance"])),
            )
        )
        bounds = baskets["slack"].to_pylist()
        ranks, scores = zip(
            *(
                select_top(owned, bound, adjacency)
                for owned, bound in zip(unpack(baskets["own"]), bounds)
            )
        )
        customer_ids = baskets["customer_id"].take(
            np.repeat(np.arange(len(ranks)), list(map(len, ranks)))
        )
        return pa.table(
            {
                "customer_id": customer_ids,
                "place": np.concatenate(ranks),
                "so_far": np.concatenate(scores),
            }
        )

    def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
        chunks = (
            (chunk.values.to_numpy(), chunk.offsets.to_numpy().tolist())
            for chunk in column.chunks
            if len(chunk)
        )
        return [
            values[start:stop]
            for values, offsets in chunks
            for start, stop in pairwise(offsets)
        ]

    num_blocks = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_transitions / TRANSITIONS_PER_BLOCK),
    )
    block_id = pmod(xxhash64("customer_id"), lit(num_blocks)).cast("int")
    rank = col("place").cast("int")
    agg_exprs = alias_columns(
        own=sort_array(collect_list(rank)), slack=zero_if_null(F.sum("leftover"))
    )
    partitioned = purchases.withColumn("block", block_id).repartitionById(
        num_blocks, "block"
    )
    baskets = partitioned.groupBy("block", "customer_id").agg(*agg_exprs)
    # Sorting by probability creates long runs of equal values, which compress well in the shuffle.
    sorted_transitions = sort_array(collect_list(struct("chance", rank.alias("place"))))
    transition_lists = transitions.groupBy("product_id").agg(
        sorted_transitions.alias("steps")
    )
    block_products = purchases.select(
        "product_id", *alias_columns(block=block_id, origin=rank)
    ).distinct()
    edges = block_products.join(transition_lists, "product_id").select(
        "block", "origin", "steps.place", "steps.chance"
    )
    cogrouped = baskets.groupBy("block").cogroup(
        edges.repartitionById(num_blocks, "block").groupBy("block")
    )
    customer_id_type = purchases.schema["customer_id"].dataType.simpleString()
    return cogrouped.applyInArrow(
        score_block, f"customer_id {customer_id_type}, place int, so_far double"
    )
