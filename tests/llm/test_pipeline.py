"""End-to-end pipeline tests on a corpus that exercises every stage. The toxic examples are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import make_edge_case_documents, generate_text, write_corpus
from tillworks.llm.token_files import read_token_files


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    clean = {doc_id: generate_text(doc_id, 60) for doc_id in range(100, 200)}
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} idiot {generate_text(-doc_id, 30)} l0ser loser"
        for doc_id in range(200, 230)
    }
    near_duplicates = {
        doc_id + 200: f"{clean[doc_id]} again" for doc_id in range(100, 110)
    }
    contaminated = {
        doc_id: f"{generate_text(doc_id, 50)} {benchmark_item}"
        for doc_id in range(400, 405)
    }
    rows = [
        *(clean | toxic | near_duplicates | contaminated).items(),
        *make_edge_case_documents(),
    ]
    data_dir = write_corpus(
        tmp_path / "corpus",
        documents=[
            {
                "doc_id": doc_id,
                "text": text,
                "source": "books" if doc_id in clean else None,
            }
            for doc_id, text in rows
        ],
        labels=[(doc_id, None, int(doc_id in toxic)) for doc_id in range(120, 225)],
        benchmark=[(1, benchmark_item, None)],
    )

    index = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    doc_counts = Counter(row.doc_id for row in index)
    assert set(doc_counts) == {
        *clean,
        *(doc_id for doc_id, _ in make_edge_case_documents()),
    } - {2**63 - 1}
    assert {doc_counts[doc_id] for doc_id in clean} == {2} and max(
        doc_counts.values()
    ) == 2
    assert [row.start for row in index[1:]] == [
        row.start + row.n_tokens for row in index[:-1]
    ]
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == len(index)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
