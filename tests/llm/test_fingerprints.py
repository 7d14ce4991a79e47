"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, get_physical_plan, tuples
from tillworks.llm import fingerprints


def shingles(tokens: list[str]) -> set:
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def estimates(spark, pairs, k) -> list[tuple]:
    texts_df = make_df(
        spark, "a string, b string", [(" ".join(a), " ".join(b)) for a, b in pairs]
    )
    sketches_df = texts_df.select(
        *(fingerprints.sketch(name, k).alias(name) for name in "ab")
    )
    similarity_cols = [
        fingerprints.estimate_jaccard("a", "b", k),
        fingerprints.estimate_containment("a", "b", k),
    ]
    return tuples(
        sketches_df.select(
            *similarity_cols, fingerprints.distinct_shingles("a", k)
        ).toDF("x", "y", "z")
    )


@pytest.mark.parametrize(("size", "error"), [(100, 1e-9), (6000, 0.12)])
def test_estimates_are_exact_for_small_sets_and_within_tolerance_for_large_sets(
    spark, size, error
):
    base = words("base", size)
    pairs = [
        (base, base[: size * tenths // 10] + words(tenths, size // 2))
        for tenths in (0, 3, 7, 10)
    ]
    for (a, b), (jaccard, containment, cardinality) in zip(
        pairs, estimates(spark, pairs, 256)
    ):
        shingles_a, shingles_b = shingles(a), shingles(b)
        assert jaccard == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=error
        )
        assert containment == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a), abs=error
        )
        assert cardinality == pytest.approx(len(shingles_a), rel=2 * error)


def test_estimates_handle_empty_sets_and_indeterminate_containment(spark):
    pairs = [([], []), ([], ["a"]), (["a"], []), (["a"], words("huge", 20_000))]
    assert estimates(spark, pairs, 4) == [
        (1.0, 1.0, 0.0),
        (0.0, 1.0, 0.0),
        (0.0, 0.0, 1.0),
        (0.0, None, 1.0),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_document_sketch(spark):
    tokens = words("book", 3000)
    chunks = [
        (1, " ".join(tokens[start : start + 1004])) for start in (0, 1000, 1000, 2000)
    ] + [(None, None)]
    merged_df = fingerprints.merge_sketches_by_group(
        fingerprints.with_fingerprints(documents(spark, chunks)), ["doc_id"]
    )
    full_sketch = (
        documents(spark, [(1, " ".join(tokens))])
        .select(fingerprints.sketch("text"))
        .first()[0]
    )
    assert len(full_sketch) == fingerprints.SKETCH_SIZE and full_sketch == sorted(
        set(full_sketch)
    )
    assert dict(tuples(merged_df)) == {1: full_sketch, None: []}


def test_sketches_edge_case_rows_without_shuffle_or_python_udf(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).withColumn("sketch", lit("replaced"))
    result = fingerprints.with_fingerprints(docs)
    rows = result.withColumn("hex", fingerprints.sketch_to_hex("sketch")).collect()
    assert [len(row.sketch) for row in rows] == [
        0,
        0,
        0,
        1,
        3,
        128,
        36,
        36,
        26,
        26,
        26,
        1,
        1,
    ]
    assert rows[3].hex == rows[-1].hex == f"{rows[3].sketch[0]:016x}"
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    assert fingerprints.with_fingerprints(documents(spark, [])).collect() == []
