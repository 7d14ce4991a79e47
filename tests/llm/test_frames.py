"""Tests for the DataFrame helpers shared by the corpus operators."""

import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.support import assert_same_rows, make_df
from tillworks.llm.frames import sample_labelled_docs, sum_arrays


@pytest.mark.parametrize("rows", [100_000, 0])
def test_sum_arrays_handles_more_partitions_than_cores(spark, rows):
    def accumulate_counts(acc, batch):
        keys = batch["id"].to_numpy()
        np.add.at(acc, (keys % 2, keys * keys % 20_001), 1)

    keys = np.arange(rows)
    expected = np.bincount(
        keys % 2 * 20_001 + keys * keys % 20_001, minlength=40_002
    ).reshape(2, -1)
    assert np.array_equal(
        sum_arrays(
            spark.range(0, rows, numPartitions=11), expected.shape, accumulate_counts
        ),
        expected,
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)])
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, doc_id % 2) for doc_id in range(0, 500, 3)] + [(1, None)],
    )
    sample_df = sample_labelled_docs(docs, labels, "toxic", 20)
    assert [
        (row.doc_id % 3, row.label - row.doc_id % 2) for row in sample_df.collect()
    ] == [(0, 0)] * 20
    assert_same_rows(
        sample_labelled_docs(docs.repartition(3), labels.repartition(5), "toxic", 20),
        sample_df,
    )
