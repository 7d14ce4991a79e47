import signal
import threading
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tillworks.catalog import discover_jobs
from tillworks.cli import main
from tillworks.plans.revenue.periods import sales_calendar


def test_date_based_reports_run_on_imported_data(spark, sample_dir, tmp_path):
    source_dir = tmp_path / "source"
    imported_dir = str(tmp_path / "tables")
    source_dir.mkdir()

    def read_with_ns_timestamps(name: str) -> pa.Table:
        table = pq.read_table(f"{sample_dir}/shop_{name}.parquet")
        type_overrides = {pa.timestamp("us"): pa.timestamp("ns")}
        return table.cast(
            pa.schema(
                {
                    field.name: type_overrides.get(field.type, field.type)
                    for field in table.schema
                }
            )
        )

    for name in ("products", "customers", "regions"):
        pq.write_table(read_with_ns_timestamps(name), source_dir / f"{name}.parquet")
    transactions = (
        read_with_ns_timestamps("transactions")
        .drop_columns("batch_no")
        .rename_columns({"sale_year": "year", "sale_month": "month"})
    )
    for batch_no, batch in enumerate([transactions[:1000], transactions[1000:]]):
        pq.write_table(batch, source_dir / f"transactions_batch_{batch_no:04d}.parquet")

    original_conf = spark.conf.getAll
    main(["import", str(source_dir), imported_dir])
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        sales_calendar(spark, imported_dir), sales_calendar(spark, sample_dir)
    )
    assert_same_rows(
        *(
            pq.read_table(f"{data_dir}/shop_customers.parquet")
            for data_dir in (imported_dir, sample_dir)
        )
    )


def test_job_runs_with_options_and_writes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "earliest_retail_orders",
            awkward_dir,
            "count=3",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result")["rank_no"].to_pylist() == [1, 2, 3]


def test_export_is_valid_input_for_transaction_job(
    spark, awkward_dir, tmp_path, capsys
):
    main(
        [
            "run",
            "export_transaction_batches",
            awkward_dir,
            f"output_dir={tmp_path}/exchange",
            "batch_rows=400",
        ]
    )
    main(["transactions", f"{tmp_path}/exchange", f"{tmp_path}/reports"])
    assert "transactions_part_0002.jsonl" in capsys.readouterr().out
    source_row_count = pq.read_metadata(
        f"{awkward_dir}/shop_transactions.parquet"
    ).num_rows
    assert (
        pq.read_table(tmp_path / "reports" / "processed_sales").num_rows
        == source_row_count
    )


def test_watch_shuts_down_gracefully_on_sigint(spark, tmp_path, monkeypatch):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.jsonl").write_text('{"region_id":1,"amount":2.5}')
    snapshot = tmp_path / "live" / "snapshots" / "batch_id=0"
    handlers = {}
    monkeypatch.setattr(signal, "signal", handlers.__setitem__)

    def interrupt_after_first_batch():
        deadline = time.monotonic() + 60
        while not (snapshot / "_SUCCESS").exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        handlers[signal.SIGINT]()

    threading.Thread(target=interrupt_after_first_batch).start()
    main(["watch", str(tmp_path / "landing"), str(tmp_path / "live")])
    assert pq.read_table(snapshot)["total_amount"].to_pylist() == [2.5]
    assert spark.streams.active == []


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_every_job_is_listed(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"{name}(" in listing for name in discover_jobs())


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "data"], ["idle_products", "data", "colour=red"]]
)
def test_unknown_job_or_option_is_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
