"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

1. Compute each document's shingle set digest and signature band keys in a single pass.
2. Deduplicate identical shingle sets, using the smallest document id as the representative.
3. Pick one pivot per LSH bucket. Verify each document against the pivots it collides with most often,
   so a group of any size costs only a few comparisons per member.
4. Run an exact join on buckets that still span multiple groups, without capping buckets or enumerating pairs.

Shingles are compared by 64-bit hash. A match is missed only if the two signatures share no band. With the
defaults, that probability is 1 in 750,000 at a similarity of exactly 0.75, and 1 in 400 million at 0.8.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from tillworks.functions.columns import alias_columns
from tillworks.llm.frames import join_skewed
from tillworks.llm.id_filter import split_by_bloom_filter
from tillworks.llm.set_join import link_similar_groups
from tillworks.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from tillworks.llm.union_find import find_connected_components
from tillworks.llm.words import make_text_udf
from tillworks.sources.scratch import (
    materialize,
    create_owned_scratch_dir,
    scratch_scope,
)

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 75
SIGNATURE_SIZE = 251
BAND_ROWS = 5
PIVOTS_PER_DOCUMENT = 2


def find_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    width: int = SHINGLE_WIDTH,
    signature_size: int = SIGNATURE_SIZE,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row. Other columns are ignored.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    Each connected component is labelled with its smallest id, and that document is kept. Null or blank texts never
    match. Rows sharing an id count as one document with the links of all its texts. Rows with a null id are not
    compared and are kept with a null component. A lower ``percent`` requires fewer ``band_rows``.
    """
    output_dir = create_owned_scratch_dir(docs.sparkSession, "near-duplicates")
    with scratch_scope():
        summaries = materialize(
            _summarize_documents(docs, width, signature_size, band_rows)
        )
        roots = find_connected_components(
            _build_duplicate_edges(docs, summaries, percent, width)
        ).toDF("doc_id", "root")
        component = coalesce("root", "doc_id")
        labels = alias_columns(
            component_id=component, kept=component.eqNullSafe(col("doc_id"))
        )
        return materialize(
            summaries.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", *labels
            ),
            output_dir,
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, preserving all columns regardless of name.

    If several rows share a kept id, the one whose text sorts last is retained. All rows with a null id are retained.
    """
    id_counts = (
        find_near_duplicates(docs, **options)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    candidates, unique_rows = split_by_bloom_filter(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids
    )
    deduplicated = unique_rows.union(
        candidates.join(duplicate_ids, "doc_id", "left_anti")
    )
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        versions = candidates.join(repeated_ids, "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            versions.agg(max_by("row", struct("row.text")))
        )
    return deduplicated.select("row.*")


def _summarize_documents(
    docs: DataFrame, width: int, signature_size: int, band_rows: int
) -> DataFrame:
    def summarize(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        keys = compute_band_keys(compute_signatures(sets, signature_size), band_rows)
        bands = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [sets.sizes, sets.digests(), bands], ["n_shingles", "digest", "bands"]
        )

    summary = make_text_udf(
        summarize, "n_shingles bigint, digest binary, bands array<bigint>"
    )("text")
    return docs.select(col("doc_id").cast("bigint"), summary.alias("summary")).select(
        "doc_id", "summary.*"
    )


def _build_duplicate_edges(
    docs: DataFrame, summaries: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return enough id pairs to connect all exact and near duplicates, at most a few per document."""
    eligible = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sets = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
    )
    # One doc_id may have several texts, so give each set a surrogate key and materialize to keep it stable.
    unique_sets = materialize(
        unique_sets.withColumn("node", monotonically_increasing_id())
    )

    collisions = _count_pivot_collisions(unique_sets)
    sets = _shingle_candidates(
        docs, unique_sets.join(collisions.select("node").distinct(), "node"), width
    )
    groups = find_connected_components(_verify_pivots(collisions, sets, percent))
    cross_group_edges = link_similar_groups(
        _get_unresolved_sets(collisions, groups, sets), percent
    )

    ids = unique_sets.select("node", "doc_id")
    near_matches = (
        groups.union(cross_group_edges)
        .join(ids, "node")
        .join(ids.toDF("root", "other"), "root")
    )
    exact_matches = eligible.join(
        unique_sets.selectExpr("digest", "doc_id AS other"), "digest"
    )
    return (
        near_matches.select("doc_id", "other")
        .union(exact_matches.select("doc_id", "other"))
        .filter("doc_id != other")
    )


def _count_pivot_collisions(unique_sets: DataFrame) -> DataFrame:
    """Count ``buckets`` per ``node`` and ``pivot``, including self-pairs. A node has at most one row per band."""
    entries = unique_sets.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("members")
    )
    collisions = join_skewed(
        entries, buckets.filter("members > 1").drop("members"), "bucket"
    )
    return materialize(
        collisions.groupBy("node", "pivot").agg(count("*").alias("buckets"))
    )


def _shingle_candidates(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute ``shingles`` for each candidate ``node``, which is cheaper than storing them for every document."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        return pa.StructArray.from_arrays(
            [sets.digests(), sets.as_lists()], ["digest", "shingles"]
        )

    candidates = materialize(candidates.select("doc_id", "node", "digest"))
    prefiltered, _ = split_by_bloom_filter(docs.select("doc_id", "text"), candidates)
    texts = prefiltered.join(candidates, "doc_id")
    # Marked as nondeterministic only so that Spark doesn't run it once for the filter and again for the projection.
    shingle_udf = make_text_udf(
        compute_shingles, "digest binary, shingles array<bigint>"
    ).asNondeterministic()
    shingled = texts.withColumn("set", shingle_udf("text"))
    matched = shingled.filter("set.digest = digest").select("node", "set.shingles")
    return materialize(matched.dropDuplicates(["node"]))


def _verify_pivots(collisions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pivot_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("buckets"), "pivot")
    )
    ranked = collisions.filter("node != pivot").withColumn("choice", pivot_rank)
    pairs = ranked.filter(col("choice") <= PIVOTS_PER_DOCUMENT).join(sets, "node")
    pairs = pairs.join(sets.toDF("pivot", "others"), "pivot")
    overlap = size(array_intersect("shingles", "others")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("others")
    return pairs.filter((100 + percent) * overlap >= percent * total_size).select(
        "node", "pivot"
    )


def _get_unresolved_sets(
    collisions: DataFrame, groups: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the sets, with their ``group``, that collide with a pivot whose buckets still span multiple groups."""
    labelled = collisions.join(groups, "node", "left").select(
        "node", "pivot", coalesce("root", "node").alias("group")
    )
    unresolved = (
        labelled.groupBy("pivot")
        .agg((F.min("group") < F.max("group")).alias("is_mixed"))
        .filter("is_mixed")
    )
    nodes = (
        join_skewed(labelled, unresolved, "pivot")
        .groupBy("node")
        .agg(F.min("group").alias("group"))
    )
    return materialize(nodes.join(sets, "node"))
