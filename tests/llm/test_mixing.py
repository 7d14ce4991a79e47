"""Test water-filling source allocation against hand-computed and brute-force targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    make_edge_case_documents,
    write_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df
from tillworks.llm.jobs import source_mix
from tillworks.llm.mixing import (
    apply_mix,
    compute_document_sizes,
    plan_mix,
    with_copies,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess > 1e-9:
        sources_below_cap = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in sources_below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, sources_below_cap))
            )
        excess = sum(
            max(targets[source] - 2 * size, 0) for source, size in sizes.items()
        )
        targets = {
            source: min(targets[source], 2 * size) for source, size in sizes.items()
        }
    return targets


def assert_mix_meets_targets(spark, data_dir) -> None:
    docs = stored(data_dir, "documents").to_pylist()
    source_by_id = {row["doc_id"]: row["source"] for row in docs}
    source_sizes = Counter()
    doc_sizes = Counter()
    for row in docs:
        for totals, key in ((source_sizes, row["source"]), (doc_sizes, row["doc_id"])):
            totals[key] += len((row["text"] or "").encode().split())
    targets = compute_expected_targets(source_sizes)
    sampled_sizes = Counter()

    rows = source_mix(spark, data_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[source], targets[source])
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(doc_sizes[key] for key in doc_sizes if source_by_id[key] == source)
            / 2
            + 1e-6
        )


def test_job_meets_redistributed_targets(spark, sample_dir):
    assert_mix_meets_targets(spark, sample_dir)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_job_handles_edge_case_rows_and_sources(spark, tmp_path, rows):
    sources = {
        1: "blank",
        2: "blank",
        4: "",
        5: "😀",
        6: "\N{REPLACEMENT CHARACTER}",
        8: "Z",
    }
    docs = [
        {"doc_id": doc_id, "text": text, "source": sources.get(doc_id)}
        for doc_id, text in rows
    ]
    assert_mix_meets_targets(spark, write_corpus(tmp_path, documents=docs))


def test_excess_budget_is_redistributed_and_mix_is_deterministic(spark):
    counts = {"a": 10, "b": 30, None: 160, "unweighted": 100}
    rows = [
        (doc_id, "word", source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    docs = with_conflicting_columns(make_df(spark, SOURCE_DOCS_SCHEMA, rows))
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("a", 6.0),
            ("b", 1.0),
            (None, 1.0),
            (None, 2.0),
            ("absent", 5.0),
            ("b", None),
        ],
    )
    plan = plan_mix(
        compute_document_sizes(docs), weights, budget_share=1.0, max_epochs=2
    )
    assert_same_rows(
        plan.select("source", "target"),
        [("a", 20.0), ("b", 60.0), (None, 220.0), ("unweighted", 0.0)],
    )

    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 20,
        "b": 60,
        None: 220,
    }
    same_seed_plan, other_seed_plan = (
        plan_mix(compute_document_sizes(docs.repartition(5)), weights, 1.0, 2, seed)
        for seed in (0, 1)
    )
    assert Counter(mixed_df.collect()) == Counter(
        apply_mix(docs, same_seed_plan).collect()
    )
    assert Counter(mixed_df.collect()) != Counter(
        apply_mix(docs, other_seed_plan).collect()
    )


@pytest.mark.parametrize("budget_share", [0.3, 1.6])
def test_mix_meets_targets_with_skewed_document_sizes(spark, as_if_large, budget_share):
    sizes_by_source = {f"site {i}": [1500, 700, *[10] * 400] for i in range(8)} | {
        None: [2000, *[10] * 400]
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    sizes_df = make_df(
        spark,
        "doc_id bigint, source string, size bigint",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [(source, 1.0) for source in sizes_by_source]
    )
    mixed_df = with_copies(
        sizes_df, plan_mix(sizes_df, weights, budget_share, max_epochs=2)
    )
    totals = (
        mixed_df.groupBy("document.source", "target")
        .agg(expr("sum(copies * document.size) AS taken"))
        .collect()
    )
    assert (
        len(totals) == len(sizes_by_source)
        and max(abs(row.taken - row.target) for row in totals) <= 5
    )


def test_targets_are_capped_at_max_epochs(spark):
    sizes_df = compute_document_sizes(
        make_df(spark, SOURCE_DOCS_SCHEMA, [(1, "a b", "x"), (2, "c", "y")])
    )
    plan = plan_mix(
        sizes_df,
        make_df(spark, WEIGHTS_SCHEMA, [("x", 1.0), ("y", 9.0)]),
        budget_share=10,
        max_epochs=3,
    )
    assert_same_rows(plan.select("source", "target"), [("x", 6.0), ("y", 3.0)])
