"""Streams over several batches, restarts and replays."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_tables,
    tuples,
)
from tillworks.catalog import get_equivalent_sql
from tillworks.sources.feed import stream_landing_folder
from tillworks.sources.filesystem import list_names
from tillworks.sources.scratch import get_checkpoint_dir
from tillworks.sources.tables import read_tables, stream_table
from tillworks.streaming import (
    batch_tables,
    customers,
    journal,
    matching,
    publishing,
    regions,
    revenue,
)
from tillworks.streaming.job import stopping

STREAMS = {
    regions.RegionTotals: regions.stream_region_leaderboard,
    publishing.SalesPublisher: publishing.stream_publish_sales,
    publishing.RedeliveryFilter: publishing.stream_drop_redeliveries,
    revenue.CorrectedRevenue: revenue.stream_corrected_revenue,
    revenue.SlidingRevenue: revenue.stream_sliding_revenue,
    revenue.TopProducts: revenue.stream_top_products,
    customers.CustomerSessions: customers.stream_customer_sessions,
    customers.SpendAlerts: customers.stream_spend_alerts,
    journal.CorrectionJournal: journal.stream_correction_journal,
    matching.CopyMatcher: matching.stream_copy_match,
}


def write_input_batch(
    source_dir: str, target_dir: Path, table: str, third: int
) -> None:
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    size = len(rows) // 3 + 1
    (target_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.slice(third * size, size),
        target_dir / f"{table}.parquet" / f"{third}.parquet",
    )


def fail_after_every_write(patch) -> None:
    """Let each batch store all it has, then fail before the checkpoint records it."""
    register = DataStreamWriter.foreachBatch

    def register_failing(writer, sink):
        def write_and_fail(batch, batch_id):
            sink(batch, batch_id)
            raise RuntimeError("stopped for the test")

        return register(writer, write_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", register_failing)


@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_batches_restarts_and_replays_change_no_result(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(batch_tables, "FAN_IN", 2)
    arriving = tmp_path / "in"
    output = str(tmp_path / "out")

    def run():
        arrivals = stream_table(spark, str(arriving), "shop_feed")
        if kind is matching.CopyMatcher:
            arrivals = matching.union_feed_and_transactions(
                arrivals, stream_table(spark, str(arriving), "shop_transactions")
            )
        dimensions = read_tables(spark, awkward_dir, "shop_products", "shop_regions")
        job = (
            kind(*dimensions, output)
            if kind is publishing.SalesPublisher
            else kind(spark, output)
        )
        job.run_once(arrivals)
        return job

    needs_order = kind in (customers.SpendAlerts, journal.CorrectionJournal)
    for step, third in enumerate([0, 1, 2] if needs_order else [2, 0, 1]):
        write_input_batch(awkward_dir, arriving, "shop_feed", third)
        write_input_batch(awkward_dir, arriving, "shop_transactions", third)
        if step == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ):
                fail_after_every_write(patch)
                run()
        else:
            job = run()

    assert_matches_sql(job.result(), get_equivalent_sql(STREAMS[kind]), awkward_dir)
    assert spark.streams.active == []


def test_a_live_stream_takes_the_oldest_file_first_and_resumes_without_recounting(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, region, written_at in [
        ("a.jsonl", 2, 1_700_002_000),
        ("b.jsonl", 1, 1_700_001_000),
    ]:
        (landing / name).write_text(f'{{"region_id":{region},"amount":1.5}}\n' * region)
        os.utime(landing / name, (written_at, written_at))
    job = regions.RegionTotals(spark, str(tmp_path / "out"))
    with stopping(
        job.start(
            stream_landing_folder(spark, str(landing), files_per_batch=1),
            "100 milliseconds",
        )
    ) as query:
        query.processAllAvailable()
    history = [(0, "1", 1, 1.5, 1), (1, "2", 2, 3.0, 2), (1, "1", 1, 1.5, 2)]
    assert_same_rows(job.history(), history)
    assert [row[0] for row in tuples(job.snapshots.read(spark))] == ["2", "1"]

    job.run_once(stream_landing_folder(spark, str(landing)))
    assert_same_rows(job.history(), history)

    (landing / "written long ago.jsonl").write_text('{"region_id":1}')
    os.utime(landing / "written long ago.jsonl", (1, 1))
    totals = job.catch_up(stream_landing_folder(spark, str(landing)))
    assert_same_rows(totals, [("1", 2, 1.5, 1), ("2", 2, 3.0, 2)])
    assert len(list(landing.iterdir())) == 3 and spark.streams.active == []


def test_a_missing_landing_folder_fails_at_once(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_landing_folder(spark, str(tmp_path / "missing"))


def test_unusable_lines_are_kept_with_their_text(spark, tmp_path):
    # The cut-off line is made up for the test.
    texts = [
        '{"ts":"2022-01-01"}',
        '{"ts":"2021-12-31"}',
        '{"ts":"2022-02-30"}',
        '{"ts":"20',
        " ",
    ]
    lines = make_df(spark, "line_id bigint, raw_line string", enumerate(texts))
    landed = lines.selectExpr("*", "TIMESTAMP_NTZ '2022-01-31 23:00' AS landed_at")
    landed.write.parquet(f"{tmp_path}/shop_feed.parquet")
    arrivals = stream_table(spark, str(tmp_path), "shop_feed")

    sliding = revenue.SlidingRevenue(spark)
    assert sliding.catch_up(arrivals).count() == 7
    set_aside = sliding.set_aside.read(spark).select("raw_line", "reason")
    assert_same_rows(set_aside, [(texts[1], "too_late"), (texts[2], "undated")])

    publisher = publishing.SalesPublisher(
        make_df(spark, "shop_products", []), make_df(spark, "shop_regions", [])
    )
    assert publisher.catch_up(arrivals).count() == 3
    assert tuples(publisher.quarantine.read(spark)) == [(texts[3],)]


def test_starting_a_stream_leaves_the_session_settings_as_they_were(spark, empty_dir):
    before = spark.conf.getAll
    publishing.stream_drop_redeliveries(spark, empty_dir)
    assert spark.conf.getAll == before


def make_feed_rows(records) -> list[tuple]:
    return [
        (line, "a.jsonl", datetime(2025, 1, 1), json.dumps(record))
        for line, record in enumerate(records)
    ]


def test_an_absurd_amount_is_set_aside_and_no_scratch_data_stays(spark, tmp_path):
    lines = make_feed_rows(
        {"customer_id": 1, "amount": amount} for amount in (1e17, 5e16)
    )
    job = customers.SpendAlerts(spark, str(tmp_path / "out"))
    scratch = list_names(spark, get_checkpoint_dir(spark), "*/*")
    alerts = job.catch_up(
        stream_table(spark, write_tables(tmp_path, shop_feed=lines), "shop_feed")
    )
    assert tuples(alerts.select("spend_cents")) == [(5 * 10**18,)]
    assert tuples(job.absurd_amounts.read(spark)) == [(lines[0][-1],)]
    assert set(list_names(spark, get_checkpoint_dir(spark), "*/*")) <= set(scratch)


def test_a_refund_lifts_an_untouched_product_into_the_list(spark, tmp_path):
    job = revenue.TopProducts(spark, str(tmp_path / "out"), count=2)
    for sold in [{1: 9, 2: 8, 3: 7, 4: 1}, {1: -8.5, 4: 1}]:
        lines = make_feed_rows(
            {"product_id": product, "amount": amount}
            for product, amount in sold.items()
        )
        make_df(spark, "shop_feed", lines).write.parquet(
            f"{tmp_path}/shop_feed.parquet", mode="append"
        )
        job.run_once(stream_table(spark, str(tmp_path), "shop_feed"))
    assert_same_rows(job.result(), [(None, 1, "2", 1, 800), (None, 2, "3", 1, 700)])


def test_a_folder_stream_resumes_from_its_output_folder(spark, tmp_path):
    for count in (2, 2, 5):
        data_dir = write_tables(
            tmp_path / str(count),
            shop_feed=make_feed_rows([{"region_id": 1, "amount": 1}] * count),
        )
        totals = regions.stream_region_leaderboard(
            spark, data_dir, str(tmp_path / "out")
        )
        assert tuples(totals) == [("1", count, float(count), 1)]
    assert (
        regions.RegionTotals(spark, str(tmp_path / "out")).snapshots.latest_version(
            spark
        )
        == 1
    )


def test_a_batch_replaces_all_rows_of_its_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "FAN_IN", 3)
    table = batch_tables.KeyedTable(str(tmp_path), "key string, value int", ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1), ("a", 2), (None, 3)], [("a", 4)], [("c", 5)], [("c", 6), ("c", 7)]]
    ):
        table.write(make_df(spark, "key string, value int", rows), batch_id)
    assert_same_rows(table.read(spark, 1), [("a", 4), (None, 3)])
    assert_same_rows(table.read(spark), [("a", 4), (None, 3), ("c", 6), ("c", 7)])
    assert_same_rows(
        table.lookup(make_df(spark, "key string", [(None,), ("c",)]), 3),
        [(None, 3), ("c", 5)],
    )


def test_small_batches_read_little_of_a_large_state_and_reuse_its_folders(
    spark, tmp_path, settings
):
    table = batch_tables.KeyedTable(str(tmp_path), "id bigint, value string", ["id"])
    size = 1_000_000
    table.write(spark.range(size).selectExpr("id", "string(xxhash64(id)) AS value"), 0)
    for batch_id in range(1, 51):
        table.write(
            make_df(spark, table.schema, [(batch_id % 7, str(batch_id))]), batch_id
        )
    assert len(list(tmp_path.iterdir())) <= 15

    settings({"spark.sql.adaptive.enabled": "false"})
    found = table.lookup(spark.range(2), 51)
    assert sorted(map(tuple, found.collect())) == [(0, "49"), (1, "50")]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "Scan parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < size / 10
    )
