"""Exact Jaccard similarity join between groups of sets, without enumerating candidate pairs.

Two groups match if any member of one is similar to any member of the other. Prefix filtering (Xiao, Wang,
Lin and Yu, 2008) prunes sets that share only common passages and partitions the rest into neighbourhoods.
Each neighbourhood is then searched in bounded-size tiles (pairs of blocks) using an inverted index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.frames import join_skewed
from tillworks.llm.union_find import find_connected_components
from tillworks.llm.words import lengths_to_offsets, spans
from tillworks.sources.scratch import materialize

SHINGLES_PER_BLOCK = 200_000
# Fixed cost added to each set's shingle count, so that blocks of tiny sets are also bounded.
_SET_OVERHEAD = 50


def link_similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return enough (``source``, ``target``) edges to connect all groups with members at least ``percent`` similar.

    ``sets`` must be materialized, with a unique ``node``, its ``group`` and a non-empty array of distinct ``shingles``.
    """
    members = _assign_blocks(sets, _find_neighbourhoods(sets, percent)).join(
        sets.select("node", "shingles"), "node"
    )
    # Blocks of the largest group need no comparison with each other. Self-pairs are skipped because
    # the sets within a fringe block are already compared in that block's other tiles.
    block_limit = when(col("block") < col("fringe_blocks"), col("blocks")).otherwise(
        col("fringe_blocks")
    )
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), block_limit - 1))
    ).filter("other != block")
    tiles = replicated.select(
        "root",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "group",
        "shingles",
    ).groupBy("root", "low", "high")
    return tiles.applyInArrow(
        lambda tile: link_tile(tile, percent), "source bigint, target bigint"
    )


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Merge the groups in a tile that contain similar sets, returning one edge per merged group."""
    shingle_lists = tile["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    _, tokens, token_counts = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    postings = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(tokens)]
    posting_offsets = lengths_to_offsets(token_counts)

    group_ids, group_indices, group_sizes = np.unique(
        tile["group"].to_numpy(), return_inverse=True, return_counts=True
    )
    roots = np.arange(len(group_ids))
    # Every edge has an endpoint outside the largest group, so that group does not need to be probed.
    for probe in np.flatnonzero(group_indices != group_sizes.argmax()):
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        overlap = np.bincount(
            postings[spans(posting_offsets[probe_tokens], token_counts[probe_tokens])],
            minlength=len(sizes),
        )
        matched_roots = roots[
            group_indices[100 * overlap >= percent * (sizes + sizes[probe] - overlap)]
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
            if not roots.any():
                break
    is_merged = roots != np.arange(len(group_ids))
    return pa.table(
        {"source": group_ids[roots[is_merged]], "target": group_ids[is_merged]}
    )


def _find_neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node`` and ``root`` such that similar sets from different groups share a root. Most sets are pruned.

    Shingles confined to one group sort first, followed by the rest in ascending frequency. At threshold ``t``, similar
    sets must share a shingle in the first ``1 - t`` of both and in the first ``(1 - t) / (1 + t)`` of the smaller.
    """
    shingles = sets.select(
        "node",
        "group",
        size("shingles").cast("bigint").alias("size"),
        explode("shingles"),
    )
    shingles = shingles.withColumnRenamed("col", "shingle")
    is_cross_group = (F.min("group") < F.max("group")).alias("is_mixed")
    cross_group_counts = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("uses"), is_cross_group)
        .filter("is_mixed")
        .drop("is_mixed")
    )

    # Rank by descending frequency so that only cross-group shingles are needed.
    reverse_rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("uses"), "shingle"))
        .cast("bigint")
    )
    ranked = join_skewed(shingles, cross_group_counts, "shingle").withColumn(
        "from_end", reverse_rank
    )
    prefixes = materialize(
        ranked.filter(100 * col("from_end") >= percent * col("size"))
    )

    in_short_prefix = bool_or(
        (100 + percent) * col("from_end") >= 2 * percent * col("size")
    ).alias("is_early")
    pivots = prefixes.groupBy("shingle").agg(
        F.min("node").alias("host"), is_cross_group, in_short_prefix
    )
    edges = join_skewed(
        prefixes,
        pivots.filter("is_mixed AND is_early").select("shingle", "host"),
        "shingle",
    )
    return find_connected_components(edges.select("node", "host").distinct())


def _assign_blocks(sets: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Hash each set to a ``block``. A neighbourhood's first ``fringe_blocks`` blocks hold all but its largest group."""
    cost = (size("shingles") + _SET_OVERHEAD).alias("volume")
    members = materialize(
        sets.select("node", "group", cost).join(neighbourhoods, "node")
    )
    groups = members.groupBy("root", "group").agg(F.sum("volume").alias("volume"))
    layouts = groups.groupBy("root").agg(
        max_by("group", struct("volume", "group")).alias("core"),
        ceil(F.max("volume") / SHINGLES_PER_BLOCK).alias("core_blocks"),
        ceil((F.sum("volume") - F.max("volume")) / SHINGLES_PER_BLOCK).alias(
            "fringe_blocks"
        ),
    )
    node_hash = xxhash64("node")
    fringe_blocks = col("fringe_blocks")
    core_blocks = col("core_blocks")
    block = when(
        col("group") == col("core"), fringe_blocks + pmod(node_hash, core_blocks)
    ).otherwise(pmod(node_hash, fringe_blocks))
    return join_skewed(members, layouts, "root").withColumns(
        {"block": block, "blocks": fringe_blocks + core_blocks}
    )
