"""Connected components using union-find within each partition, followed by a merge across partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillworks.operators.graph import connected_components
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids of an edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    left = endpoints[: len(sources)]
    right = endpoints[len(sources) :]
    parent = np.arange(len(nodes))
    while len(left):
        # Union step: attach each root to its smallest adjacent root, then apply path compression.
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` to ``root``, the smallest id in its component.

    ``edges`` has two columns of node ids. Each task runs union-find on about ``LINKS_PER_TASK`` edges. Trees from
    different tasks that share a node are then merged by distributed contraction, on a graph of only their roots.
    """

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            nodes, roots = find_roots(
                table["source"].to_numpy(), table["target"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    endpoints = edges.toDF("one", "other")
    edges = materialize(
        endpoints.selectExpr(
            "least(one, other) AS source", "greatest(one, other) AS target"
        )
    )
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    # Range partitioning colocates the edges of a high-degree node where they fit, and splits them otherwise.
    partitioned = (
        edges.repartitionByRange(num_partitions, "source", "target")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(find_local_roots, "node bigint, root bigint")
    )
    if num_partitions == 1:
        return local_roots

    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    root_edges = (
        join_dimension(local_roots, min_roots, "node")
        .filter("root != lowest")
        .select("root", "lowest")
        .distinct()
    )
    components = connected_components(root_edges.toDF("source", "target")).selectExpr(
        "node AS lowest", "component"
    )
    node_components = join_dimension(min_roots, materialize(components), "lowest")
    return materialize(
        node_components.select("node", coalesce("component", "lowest").alias("root"))
    )
