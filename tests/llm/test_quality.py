"""Test boosted trees against a node-by-node traversal, and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    write_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df
from tillworks.llm.boosted_trees import fit_forest
from tillworks.llm.jobs import quality_scores
from tillworks.llm.quality import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000], trees=60, feature_share=0.75)
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95

    def predict_by_traversal(row) -> float:
        logit = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + np.exp(-logit))

    assert forest.predict(rows[:20]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:20]]
    )


def test_document_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_documents()] + [
        "one one\none one"
    ]
    batch_features = extract_document_features(pa.array(["before", *texts])[1:])
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.vstack([extract_document_features(pa.array([text])) for text in texts]),
    )


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    result = quality_scores(spark, sample_dir).toArrow()
    rows_by_id = {row["doc_id"]: row for row in result.to_pylist()}
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    labels = stored(sample_dir, "labels").to_pylist()
    held_out_labels = [
        label for label in labels if rows_by_id[label["doc_id"]]["held_out"]
    ]
    for class_id in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]]["predicted"] == class_id
                    for row in held_out_labels
                    if row["quality"] == class_id
                ]
            )
            >= 0.9
        )

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    flipped_labels_dir = write_corpus(
        tmp_path, documents=stored(sample_dir, "documents").to_pylist(), labels=labels
    )
    assert_same_rows(quality_scores(spark, flipped_labels_dir), result)


def test_scores_edge_case_rows_and_treats_null_text_as_empty(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(1, 0), (6, 1), (7, 1), (7, 0), (8, None), (None, 1), (99, 0)],
    )
    scores = [
        row.quality_score
        for row in score_quality(docs, fit_quality_model(docs, labels)).collect()
    ]
    assert (
        len(scores) == len(make_edge_case_documents())
        and scores[0] == scores[1]
        and all(0 < score < 1 for score in scores)
    )


def test_score_defaults_to_half_without_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path / "unlabelled", documents=[{"doc_id": None, "text": "a"}]
    )
    assert_same_rows(quality_scores(spark, data_dir), [(None, False, 0.5, 0)])
    assert quality_scores(spark, write_corpus(tmp_path / "empty")).collect() == []
