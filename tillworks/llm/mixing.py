"""Mix data sources according to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at ``max_epochs`` times
its size. Excess from capped sources is redistributed to the others by weight until no source exceeds its cap.
A source at 1.3 epochs contributes every document once, plus a seeded sample covering 30% of its words.
Documents are never split, so long documents are sampled first and short ones fill the remaining budget.

The plan has one row per source and is built from a narrow table of sizes. It is applied by joining on the source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    regexp_count,
    struct,
    try_element_at,
    when,
)

from tillworks.functions.draws import uniform_draw
from tillworks.functions.numeric import finite, zero_if_null, safe_ratio
from tillworks.llm.frames import text_or_empty
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import with_row_number, with_running_total
from tillworks.sources.scratch import materialize

# A sampling group is large if it exceeds this fraction of its source's words, so a source has fewer than 200 of them.
LARGE_GROUP_FRACTION = 1 / 200


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    size = regexp_count(text_or_empty("text"), lit(r"\S+")).cast("bigint")
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    numbered = with_row_number(
        sizes.select("source").distinct(), ["source"], "position", start=0
    )
    weight = lit([float(value) for value in cycle])[
        (col("position") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Allocate a budget of ``budget_share`` times the total word count across sources.

    ``sizes`` is the output of :func:`compute_document_sizes`.

    Returns one row per source with ``source_size``, ``target`` (in words) and ``epochs``, plus the ``seed``,
    ``long_choices`` and ``cutoff`` used to sample the final partial epoch. The sampled word count deviates from
    the target by at most half a short document, or half a long one if there are too few short ones to compensate.

    A null source is treated as a regular source. Sources without a positive ``weight`` get no allocation, and
    multiple weights for a source are summed. If the budget exceeds the caps, every weighted source gets its cap.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    clamped_weights = weights.select(
        "source", greatest(finite("weight"), lit(0.0)).alias("weight")
    )
    by_source = (
        sizes.select("source", "size")
        .unionByName(clamped_weights, allowMissingColumns=True)
        .groupBy("source")
    )
    sources = by_source.agg(
        F.sum("size").alias("source_size"),
        zero_if_null(F.sum("weight")).alias("weight"),
    )
    sources = materialize(sources.filter("source_size IS NOT NULL"))

    cap = col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(sources, cap, budget_share)
    target = when(
        col("weight") > 0, least(cap, col("weight") * words_per_weight)
    ).otherwise(0.0)
    epochs = zero_if_null(safe_ratio(target, "source_size"))
    plan = sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
    plan = plan.withColumn("seed", lit(seed))
    groups = materialize(_build_sampling_groups(sizes, plan))
    is_large = col("size") > LARGE_GROUP_FRACTION * col("source_size")
    selections = materialize(_select_large_groups(groups.filter(is_large)))
    for sampling_params in (
        selections.drop("long_words"),
        _compute_sampling_cutoffs(
            groups.filter(~is_large), selections.drop("long_choices")
        ),
    ):
        plan = join_dimension(plan, sampling_params, "source", match_nulls=True)
    return materialize(plan)


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with its ``copies`` and its source's ``source_size`` and ``target``.

    Within a source, rows with the same ``doc_id`` (including null) share a random draw and get the same copy count.
    Rows whose source is missing from the plan get zero copies.
    """
    keyed = docs.select(struct("*").alias("document"), "doc_id", "source")
    joined = join_dimension(keyed, plan, "source", match_nulls=True)
    in_partial_epoch = coalesce(
        try_element_at("long_choices", _draw()), _draw() <= col("cutoff")
    )
    copies = zero_if_null(floor("epochs")) + zero_if_null(in_partial_epoch.cast("int"))
    return joined.select(
        "document", "source_size", "target", copies.cast("int").alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row as planned, preserving all columns regardless of name."""
    repeated = with_copies(docs, plan).select(
        explode(array_repeat(lit(0), "copies")), "document"
    )
    return repeated.select("document.*")


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Solve for the words per unit weight given to uncapped sources. Each iteration clamps sources at their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zero_if_null(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (budget_share * total_words - capped_words) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _build_sampling_groups(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Sum ``size`` by source and random ``draw`` for sources that end on a ``fraction`` of an epoch."""
    partial_epochs = plan.selectExpr(
        "source", "seed", "source_size", "epochs % 1 AS fraction"
    ).filter("fraction > 0")
    joined = join_dimension(sizes, partial_epochs, "source", "inner", match_nulls=True)
    return joined.groupBy(
        "source", "source_size", "fraction", _draw().alias("draw")
    ).agg(F.sum("size").alias("size"))


def _select_large_groups(groups: DataFrame) -> DataFrame:
    """Select the large groups for each source's partial epoch and sum their sizes as ``long_words``."""
    source_window = Window.partitionBy("source")
    size = col("size")
    midpoint = F.sum(size).over(source_window.orderBy("draw")) - size / 2
    flagged = groups.withColumn(
        "taken", midpoint <= col("fraction") * F.sum(size).over(source_window)
    )
    return flagged.groupBy("source").agg(
        map_from_entries(collect_list(struct("draw", "taken"))).alias("long_choices"),
        F.sum(when(col("taken"), size)).alias("long_words"),
    )


def _compute_sampling_cutoffs(groups: DataFrame, large_totals: DataFrame) -> DataFrame:
    """Compute each source's draw cutoff at which small groups fill the partial epoch.

    Large sources are range-partitioned.
    """
    remaining_words = (
        col("fraction") * col("source_size") - zero_if_null("long_words")
    ).alias("wanted")
    candidates = join_dimension(
        groups, large_totals, "source", match_nulls=True
    ).select("source", "draw", "size", remaining_words)
    sampled = with_running_total(candidates, ["draw"], "size", by=["source"]).filter(
        "running_total - size / 2 <= wanted"
    )
    return materialize(sampled.groupBy("source").agg(F.max("draw").alias("cutoff")))


def _draw() -> Column:
    return uniform_draw(0, "mix", "seed", "doc_id")
