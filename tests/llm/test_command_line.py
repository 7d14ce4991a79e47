"""Tests for running corpus jobs from the command line."""

import pyarrow.parquet as pq

from tests.llm.corpus import write_corpus
from tillworks.llm.__main__ import main


def test_jobs_write_results_and_output_files(spark, tmp_path):
    tables = {
        "documents": [{"doc_id": 1, "text": "a b c d e f"}],
        "pages": [(1, "http://a.test/", "<p>")],
    }
    data_dir = write_corpus(tmp_path / "corpus", **tables)
    main(["document_fingerprints", data_dir, f"{tmp_path}/fingerprints"])
    assert pq.read_table(tmp_path / "fingerprints")[
        "distinct_shingles"
    ].to_pylist() == [2]
    main(["warc_round_trip", data_dir, f"{tmp_path}/records", f"{tmp_path}/archives"])
    assert (
        pq.read_table(tmp_path / "records").num_rows
        == len(list(tmp_path.glob("archives/*.warc.gz")))
        == 1
    )
