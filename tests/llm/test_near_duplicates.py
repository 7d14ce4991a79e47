"""Test SuperMinHash signatures against their theoretical properties, and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_job_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df
from tillworks.llm import set_join, union_find
from tillworks.llm.jobs import near_duplicate_groups
from tillworks.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillworks.llm.superminhash import (
    HashSets,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_expected_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_near_duplicates(rows) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(candidates, 2)
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    roots = find_expected_roots([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def make_overlapping_signatures(shared: int, own: int, pairs: int) -> list[np.ndarray]:
    elements = np.random.default_rng(0).integers(
        0, 2**64, (pairs, shared + 2 * own), np.uint64
    )
    sides = (elements[:, : shared + own], elements[:, own:])
    return [
        compute_signatures(
            HashSets(side.ravel(), np.arange(pairs + 1) * (shared + own)), 251
        )
        for side in sides
    ]


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for _, text in make_edge_case_documents()] + [
        "a b " * 10,
        "A a a a a a",
        "a b c d",
    ]
    assert build_shingle_sets(pa.array(texts), 5).sizes.tolist() == [
        len(shingles(text)) for text in texts
    ]


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_overlapping_signatures(shared=30, own=15, pairs=1500)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.62 * 0.5 * 0.5 / 251


def test_early_termination_matches_minimum_over_all_elements():
    elements = np.random.default_rng(1).integers(0, 2**64, 300, np.uint64)
    singleton_signatures = compute_signatures(HashSets(elements, np.arange(301)), 31)
    assert np.array_equal(
        compute_signatures(HashSets(elements, np.array([0, 300])), 31)[0],
        singleton_signatures.min(axis=0),
    )


@pytest.mark.parametrize("own", [1, 100])
def test_pairs_at_similarity_threshold_share_lsh_band(own):
    left, right = (
        compute_band_keys(signatures, 5)
        for signatures in make_overlapping_signatures(6 * own, own, pairs=3000)
    )
    assert (left == right).any(axis=1).all()


def test_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(set_join, "SHINGLES_PER_BLOCK", 3000)
    rng = random.Random(3)
    base_words = words("base", 100)
    chain_words = words("chain", 400)

    def make_edited_text(num_edits: int) -> str:
        edit_positions = set(rng.sample(range(0, 100, 6), num_edits))
        return " ".join(
            f"edit{i}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_edited_text(rng.randint(2, 7)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)]
    texts += [
        f"{generate_text('template', 80)} {generate_text(i, 20)}" for i in range(40)
    ]
    texts += [
        generate_text("copied", 30).upper(),
        generate_text("copied", 30).replace(" ", "\n"),
    ] * 20
    rows = (
        list(zip(rng.sample(range(100, 10_000), len(texts)), texts))
        + make_edge_case_documents()
        + [(9, generate_text("second", 30))]
    )
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    assert_same_rows(find_near_duplicates(docs), brute_force_near_duplicates(rows))


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert not all(
        assert_job_matches_sql(spark, near_duplicate_groups, sample_dir)[
            "kept"
        ].to_pylist()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_documents()
    expected = {row for row in rows if row[0] not in (8, 2**63 - 1)} | {
        max(row for row in rows if row[0] == 8)
    }
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 80)
    rng = random.Random(4)
    edges = [
        (rng.randrange(300), rng.choice([7, rng.randrange(300), rng.randrange(300)]))
        for _ in range(230)
    ]
    expected = find_expected_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        union_find.find_connected_components(
            make_df(spark, "a bigint, b bigint", edges)
        ),
        list(expected.items()),
    )
