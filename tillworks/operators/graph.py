"""Connected components and PageRank of undirected graphs, implemented as iterative DataFrame joins.

An edge table has the columns ``source`` and ``target``, and lists each edge in one direction.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.functions.columns import alias_columns, named_struct
from tillworks.operators.aggregates import union_all
from tillworks.operators.joins import (
    SALT,
    get_broadcast_threshold,
    replicate_per_salt,
    find_hot_keys,
    join_dimension,
    join_star,
    with_salt,
)
from tillworks.sources.scratch import (
    IterationState,
    checkpoint,
    checkpoint_for_joins,
    materialize,
)

_BYTES_PER_VALUE = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node id) and component ``size`` for every node with an edge.

    Uses randomized contraction: each iteration merges every node into the lowest-hash node among
    itself and its neighbours. The graph shrinks by a constant factor per iteration, so even a long
    chain converges in a logarithmic number of iterations.
    """
    state = IterationState()
    active_edges = state.advance(symmetrize_edges(edges.select("source", "target")))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not active_edges.isEmpty():
        leaders = materialize(_choose_leaders(active_edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        relabeled = join_star(
            active_edges,
            {key: leaders.toDF(key, f"new_{key}") for key in ("source", "target")},
        )
        contracted = (
            relabeled.select("new_source", "new_target")
            .toDF("source", "target")
            .filter("source != target")
        )
        active_edges = state.advance(contracted.distinct())

    roots = leader_mappings.pop().toDF("node", "root")
    for leaders in reversed(leader_mappings):
        joined = join_dimension(leaders, roots.toDF("leader", "root"), "leader")
        roots = joined.select("node", coalesce("root", "leader").alias("root"))
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        *alias_columns(component=F.min("node"), size=count("*"))
    )
    return join_dimension(roots, components, "root").drop("root")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        named_struct(hash=xxhash64(lit(seed), key), node=col(key))
        for key in ("source", "target")
    ]
    return (
        edges.groupBy("source")
        .agg(F.min(least(*candidates))["node"])
        .toDF("node", "leader")
    )


def page_rank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Return each ``node`` and its weighted PageRank ``score``, accurate to the relative ``tolerance``.

    ``edges`` must have a positive ``weight``. ``cliques`` has the columns ``clique`` and ``node``, and
    represents an implicit edge of weight 1 between every two members of a clique.

    The graph is undirected, so its spectrum is real and Chebyshev acceleration applies: the error
    decays by a factor of 0.56 per iteration instead of 0.85.
    """
    graph = _WeightedGraph(edges, cliques)
    if not graph.node_count:
        return graph.nodes.toDF("node", "score")

    teleport = (1 - damping) / graph.node_count
    initial_score = col("strength") * (damping / graph.total_strength) + teleport
    # ``score`` is one power iteration from ``current``. The next ``current`` extrapolates past it by the
    # factor ``boost``, which is a column so that every iteration reuses the same generated code.
    state = graph.nodes.withColumns(
        {"current": initial_score, "previous": initial_score, "boost": lit(1.0)}
    )
    state_aggs = [
        F.max(name).alias(name) for name in ("strength", "current", "previous", "boost")
    ]
    score = (F.sum("received") * damping + teleport).alias("score")
    update_exprs = (
        "previous + boost * (score - previous) AS current",
        "current AS previous",
        f"1 / (1 - {damping**2}D * IF(boost = 1, 2, boost) / 4) AS boost",
    )
    iterations = 1
    while iterations:
        for _ in range(iterations):
            contributions = graph.spread(
                state.selectExpr("node", "current / strength AS value")
            )
            aggregated = (
                union_all([state, contributions])
                .groupBy("node")
                .agg(*state_aggs, score)
            )
            state = checkpoint(
                aggregated.selectExpr("node", "strength", "score", *update_exprs)
            )
        iterations = _estimate_iterations(
            state.agg(_error_bound(teleport, damping)).first()[0], tolerance, damping
        )
    return state.select("node", "score")


class _EdgeTable:
    """A materialized table of ``source``, ``target`` and ``weight``, prepared for repeated message passing.

    The edges stay in place between iterations. The values are broadcast if they fit the threshold;
    otherwise the edges are salted, partitioned and sorted once, and only the values are shuffled.
    """

    def __init__(self, table: DataFrame, value_count: int):
        self._table, self._hot = table, None
        if value_count * _BYTES_PER_VALUE > get_broadcast_threshold(table.sparkSession):
            self._hot = find_hot_keys(table, "source")
            self._table = checkpoint_for_joins(
                with_salt(table, ["source"], self._hot), ["source", SALT]
            )

    def send(self, values: DataFrame) -> DataFrame:
        """Propagate at most ``value_count`` (source, value) rows along the edges, as ``node`` and ``received``."""
        values = values.toDF("source", "value")
        if self._hot is None:
            joined = self._table.join(broadcast(values), "source")
        else:
            salted_values = replicate_per_salt(
                values, self._table.select("source").schema, self._hot
            )
            joined = self._table.join(salted_values, ["source", SALT])
        return joined.selectExpr("target AS node", "weight * value AS received")


class _WeightedGraph:
    """Edges and cliques prepared for message passing. ``nodes`` has each node's weighted degree as ``strength``."""

    def __init__(self, edges: DataFrame, cliques: DataFrame | None):
        adjacency = symmetrize_edges(edges.select("source", "target", "weight"))
        clique_weights = []
        self._through_cliques: tuple[_EdgeTable, _EdgeTable] | None = None
        if cliques is not None:
            # Each member receives its clique's total, so a negative self-loop cancels its own contribution.
            loops = (
                cliques.groupBy("node")
                .count()
                .selectExpr("node AS source", "node AS target", "-count AS weight")
            )
            adjacency = adjacency.unionByName(loops)
            sizes = materialize(cliques.groupBy("clique").count())
            clique_weights = [
                join_dimension(cliques, sizes, "clique").selectExpr(
                    "node AS source", "count AS weight"
                )
            ]

        adjacency = checkpoint(adjacency)
        strengths = (
            union_all([adjacency, *clique_weights])
            .groupBy("source")
            .agg(F.sum("weight").cast("double"))
        )
        self.nodes = checkpoint(
            strengths.toDF("node", "strength").filter("strength > 0")
        )
        self.node_count, self.total_strength = self.nodes.agg(
            count("*"), F.sum("strength")
        ).first()
        self._direct = _EdgeTable(adjacency, self.node_count)
        if cliques is not None:
            self._through_cliques = (
                _EdgeTable(
                    cliques.selectExpr(
                        "node AS source", "clique AS target", "1 AS weight"
                    ),
                    self.node_count,
                ),
                _EdgeTable(
                    cliques.selectExpr(
                        "clique AS source", "node AS target", "1 AS weight"
                    ),
                    sizes.count(),
                ),
            )

    def spread(self, values: DataFrame) -> DataFrame:
        """Return (``node``, ``received``) contributions that total the weighted values of each node's neighbours."""
        contributions = self._direct.send(values)
        if self._through_cliques:
            gather, scatter = self._through_cliques
            contributions = contributions.union(
                scatter.send(gather.send(values).groupBy("node").sum("received"))
            )
        return contributions


def _estimate_iterations(error: float, tolerance: float, damping: float) -> int:
    if error <= tolerance:
        return 0
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    return math.ceil(math.log(tolerance / error, convergence_rate))


def _error_bound(teleport: float, damping: float) -> Column:
    """Return an upper bound on every score's relative error, based on the last iteration's residuals.

    Residuals within ``e * teleport`` bound the relative error by ``e``. Residuals within ``e * strength``
    bound the absolute error by ``e * strength / (1 - damping)``, which is tighter around hubs.
    """
    residual = F.abs(col("score") - col("previous"))
    strength_ratio = col("strength") / greatest("score", lit(teleport))
    return least(
        F.max(residual) / teleport,
        F.max(residual / col("strength")) * F.max(strength_ratio) / (1 - damping),
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    reversed_edge = named_struct(source=col("target"), target=col("source"))
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge)), *other_cols
    )
