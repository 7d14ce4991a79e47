"""Tests for readers, writers and storage directories, cross-checked with non-Spark libraries."""

import csv
import json
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_data import LABELS
from tests.support import assert_same_rows, make_df, tuples
from tillworks.plans.feed.totals import means_by_region, summarize_files, totals_by_file
from tillworks.session import clone_session
from tillworks.sources import readers, scratch, writers
from tillworks.sources.versioned import VersionedTable

SCHEMA = "id bigint, label string, moment timestamp_ntz"
TEXTS = [*LABELS, "quoted,\0zero", "long " * 10_000]
ROWS = [
    (2**62 + i, text, datetime(2021, 9, 5, 0, 30, 0, i)) for i, text in enumerate(TEXTS)
]


@pytest.fixture
def table(spark):
    return make_df(spark, SCHEMA, ROWS)


def test_csv_uses_standard_format_and_round_trips(spark, table, tmp_path):
    writers.write_csv(table, str(tmp_path))
    labels = []
    for file in tmp_path.glob("part-*"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            labels += [
                (int(record["id"]), record["label"])
                for record in csv.DictReader(csv_file)
            ]
    assert_same_rows(labels, [(row_id, label or "") for row_id, label, _ in ROWS])
    expected = [(row_id, label or None, ts) for row_id, label, ts in ROWS]
    assert_same_rows(readers.scan_csv(spark, str(tmp_path), SCHEMA), expected)


def test_json_array_writer_splits_output_into_one_array_per_file(
    spark, table, tmp_path
):
    writers.write_json_array(table, str(tmp_path), bytes_per_file=300)
    arrays = [
        json.loads(file.read_text(encoding="utf-8")) for file in tmp_path.glob("part-*")
    ]
    assert len(arrays) > 2 and sum(map(len, arrays)) == len(ROWS)
    assert all(list(record) == table.columns for array in arrays for record in array)
    assert_same_rows(readers.scan_json_arrays(spark, str(tmp_path), SCHEMA), ROWS)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_json_array_writer_produces_no_blank_files(table, tmp_path, as_if_large, count):
    writers.write_json_array(table.limit(count), str(tmp_path), bytes_per_file=20)
    arrays = [
        json.loads(file.read_text(encoding="utf-8")) for file in tmp_path.glob("part-*")
    ]
    assert arrays and sum(map(len, arrays)) == count


def test_jsonl_preserves_nulls_and_microseconds(spark, table, tmp_path):
    writers.write_jsonl(table, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert all(list(json.loads(line)) == table.columns for line in lines)
    assert_same_rows(readers.scan_jsonl(spark, str(tmp_path), SCHEMA), ROWS)
    assert readers.scan_jsonl(spark, str(tmp_path)).dtypes[0] == ("id", "bigint")


def test_glob_reads_only_matching_files(spark, tmp_path):
    for name, amount in {"a.jsonl": 1, "b.jsonl": 2, "b.jsonl.bak": 4}.items():
        (tmp_path / name).write_text(json.dumps({"amount": amount}))
    assert_same_rows(
        readers.scan_jsonl_glob(spark, str(tmp_path), "*.jsonl"), [(1,), (2,)]
    )
    assert (
        readers.scan_jsonl_glob(spark, str(tmp_path), "*.json", "amount int").collect()
        == []
    )


def test_parquet_prefix_matches_files_and_directories(spark, tmp_path):
    pq.write_table(pa.table({"id": [7]}), tmp_path / "sales_1.parquet")
    pq.write_table(pa.table({"id": [9]}), tmp_path / "products.parquet")
    writers.write_parquet(spark.range(2), str(tmp_path / "sales_2.parquet"))
    assert_same_rows(
        readers.scan_parquet_prefix(spark, str(tmp_path), "sales"), [(0,), (1,), (7,)]
    )


def test_nanosecond_timestamps_are_readable(spark, tmp_path, settings):
    settings({"spark.sql.legacy.parquet.nanosAsLong": "false"})
    timestamps = [
        datetime(2021, 9, 5, 0, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    pq.write_table(
        pa.table({"ts": pa.array(timestamps, pa.timestamp("ns"))}),
        tmp_path / "nanos.parquet",
    )
    assert tuples(readers.scan_parquet_nanos(spark, str(tmp_path), ["ts"])) == [
        (ts,) for ts in timestamps
    ]


def test_overwriting_drops_partitions_without_new_rows(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    df = readers.inline_table(
        spark, [(2020, "a"), (2021, "b"), (None, "c")], "year int, label string"
    )
    assert_same_rows(writers.write_partitioned(df, str(tmp_path), ["year"]), df)
    assert tuples(
        writers.write_partitioned(df.filter("year = 2021"), str(tmp_path), ["year"])
    ) == [(2021, "b")]


def test_file_summary_computes_file_totals_and_region_means(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    (landing_dir / "a 1+1.jsonl").write_bytes(
        b'{"amount":1.5,"region_id":1}\r\n\r\n{"amount":2,"region_id":"1"}'
    )
    (landing_dir / "b.bak").write_text('{"amount":3,"region_id":1}\nnot a record\n')
    (landing_dir / "c.jsonl").write_text("")
    expected = [
        (False, "a 1+1.jsonl", 2, 3.5),
        (False, "b.bak", 2, 3.0),
        (True, None, 4, 6.5),
    ]
    summary = summarize_files(spark, str(landing_dir), by=["region_id"])
    assert_same_rows(totals_by_file(summary), expected)
    assert tuples(means_by_region(summary)) == [("1", 2, 1.75)]


def test_versioned_table_ignores_uncommitted_version(spark, tmp_path):
    versioned_table = VersionedTable(str(tmp_path), "id bigint")
    assert versioned_table.read(spark).collect() == []
    versioned_table.write(spark.range(1), 0)
    (tmp_path / "version=1").mkdir()
    pq.write_table(pa.table({"id": [5]}), tmp_path / "version=1" / "part.parquet")
    assert tuples(versioned_table.read(spark)) == [(0,)]
    assert tuples(versioned_table.read_versions(spark)) == [(0, 0)]


def test_iteration_state_keeps_only_latest_checkpoint_in_configured_dir(
    spark, tmp_path, settings
):
    scratch.get_checkpoint_dir(spark)
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    state = scratch.IterationState()
    result = state.advance(state.advance(spark.range(3)).selectExpr("id + 1 AS id"))
    assert_same_rows(result, [(1,), (2,), (3,)])
    assert len(list(tmp_path.iterdir())) == 1


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cloned_session_inherits_config_and_isolates_overrides(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "7m", "fs.example.endpoint": "here"})
    base_conf = spark.conf.getAll
    overrides = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }
    assert clone_session(spark, overrides).conf.getAll == base_conf | overrides
    assert spark.conf.getAll == base_conf
