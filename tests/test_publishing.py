"""Tests for the idempotency, failure recovery and file layout of jobs that write data."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    write_tables,
    tuples,
)
from tillworks.operators.lookups import UnmatchedKeyError
from tillworks.plans.daily.report import daily_sales_report
from tillworks.plans.feed import loading
from tillworks.plans.publishing import processed_sales
from tillworks.plans.publishing.deliveries import (
    IncrementalSalesDataset,
    processed_sales_incremental,
)
from tillworks.plans.publishing.exports import export_transaction_batches
from tillworks.plans.publishing.full_run import run_transaction_job
from tillworks.plans.retail.report import retail_report
from tillworks.plans.trade.orders import high_value_orders, orders_wide_table
from tillworks.sources import filesystem, partitioned, writers
from tillworks.sources.partitioned import PartitionedDataset
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.versioned import VersionedTable


class SimulatedCrash(Exception):
    """Raised to simulate an unexpected job failure."""


def stop(*_):
    raise SimulatedCrash


def list_data_files(directory) -> set[Path]:
    return {
        file
        for file in Path(directory).rglob("part-*.parquet")
        if "_receipts" not in file.parts
    }


def list_visible_names(directory: Path) -> list[str]:
    return sorted(
        entry.name for entry in directory.iterdir() if entry.name[0] not in "._"
    )


@pytest.fixture
def star(spark):
    years_by_batch = {
        1: [2020] * 5 + [2021, None],
        2: [2020, 2021, 2021],
        3: [2021, 2022],
    }
    rows = [
        {
            "transaction_id": f"{batch}-{index}",
            "product_id": 1,
            "amount": 1.5,
            "sale_year": year,
            "batch_no": batch,
        }
        for batch in years_by_batch
        for index, year in enumerate(years_by_batch[batch])
    ]
    return (
        make_df(spark, "shop_transactions", rows),
        make_df(spark, "shop_products", [(1, "Toys", 1.5)]),
        make_df(spark, "shop_regions", []),
    )


@pytest.fixture
def stop_while_overwriting(monkeypatch):
    """Crash the next partition overwrite after the old rows are deleted but before the new ones are written."""
    original_overwrite = PartitionedDataset._overwrite_partition

    def truncate_and_crash(dataset, staged_df, name):
        original_overwrite(dataset, staged_df.limit(0), name)
        raise SimulatedCrash

    monkeypatch.setattr(PartitionedDataset, "_overwrite_partition", truncate_and_crash)


def test_incremental_load_is_idempotent_and_preserves_existing_files(
    spark, star, tmp_path
):
    transactions, *dimensions = star
    sales = IncrementalSalesDataset(spark, str(tmp_path))
    assert sales.load(transactions.filter("batch_no < 3"), *dimensions) == 2
    files_before = list_data_files(sales.dataset.path)
    assert sales.load(*star) == 1
    files_after = list_data_files(sales.dataset.path)
    assert files_before < files_after and {
        file.parent.name for file in files_after - files_before
    } == {"year=2021", "year=2022"}
    assert sales.load(*star) == 0 and list_data_files(sales.dataset.path) == files_after
    assert_same_rows(sales.read(), processed_sales.enrich(*star))


@pytest.mark.parametrize(
    "last_move", ["year=2021/part-batch_no-2", "_receipts/", "applied"]
)
def test_load_recovers_from_crash_at_any_rename(
    spark, star, tmp_path, monkeypatch, last_move
):
    sales = IncrementalSalesDataset(spark, str(tmp_path))
    original_rename = filesystem.rename
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            filesystem,
            "rename",
            lambda *args: (stop if last_move in args[-1] else original_rename)(*args),
        )
        sales.load(*star)
    sales.load(*star)
    assert_same_rows(sales.read(), processed_sales.enrich(*star))


def test_all_publishing_jobs_share_one_dataset(spark, star, tmp_path):
    transactions, *dimensions = star
    output_dir = str(tmp_path / "published")
    all_dir, earlier_dir = (
        write_tables(
            tmp_path / name,
            **dict(zip(processed_sales.STAR_TABLES, map(tuples, [df, *dimensions]))),
        )
        for name, df in (
            ("all", transactions),
            ("earlier", transactions.filter("batch_no < 3")),
        )
    )

    def assert_published(condition: str) -> None:
        published_df = spark.read.parquet(f"{output_dir}/processed_sales")
        assert (
            published_df.columns
            == pq.read_table(f"{output_dir}/processed_sales").column_names
            and len(published_df.columns) == 5
        )
        assert_same_rows(
            published_df,
            processed_sales.enrich(transactions.filter(condition), *dimensions),
        )

    sales = IncrementalSalesDataset(spark, output_dir)
    processed_sales.publish_processed_sales(spark, earlier_dir, output_dir)
    assert [sales.load(*star), sales.load(*star)] == [1, 0]
    assert_published("true")
    assert 2021 in sales.compact()
    assert_published("true")
    assert (
        processed_sales.published_year_report(spark, earlier_dir, output_dir)
        .first()
        .year
        == 2021
    )
    assert_published("batch_no < 3")
    for _ in range(2):
        row_counts_df = processed_sales_incremental(spark, all_dir, output_dir).agg(
            F.sum("rows_before"), F.sum("rows_after")
        )
        assert tuples(row_counts_df) == [(10, 12)]
        assert_published("true")


def test_compaction_recovers_from_crash(
    spark, star, tmp_path, stop_while_overwriting, monkeypatch
):
    sales = IncrementalSalesDataset(spark, str(tmp_path))
    sales.load(*star)
    with pytest.raises(SimulatedCrash):
        sales.compact(rows_per_file=4)
    monkeypatch.undo()

    assert sales.compact(rows_per_file=4) == []
    for year, expected_row_counts in {2020: [2, 4], 2021: [4], 2022: [1]}.items():
        files = list_data_files(f"{sales.dataset.path}/year={year}")
        assert (
            sorted(pq.read_metadata(file).num_rows for file in files)
            == expected_row_counts
        )
    assert sales.load(*star) == 0
    assert_same_rows(sales.read(), processed_sales.enrich(*star))


def test_compaction_keeps_original_files_if_rewritten_rows_differ(
    spark, star, tmp_path, monkeypatch
):
    sales = IncrementalSalesDataset(spark, str(tmp_path))
    sales.load(*star)
    files_before = list_data_files(sales.dataset.path)
    original_write = partitioned.write_partitioned
    monkeypatch.setattr(
        partitioned,
        "write_partitioned",
        lambda df, *args: original_write(df.replace("Toys", "Tools"), *args),
    )
    with pytest.raises(RuntimeError, match="differ from the published"):
        sales.compact()
    assert files_before <= list_data_files(sales.dataset.path)
    sales.dataset.finish_pending(spark)
    assert_same_rows(sales.read(), processed_sales.enrich(*star))


def test_merge_recovers_from_crash_and_preserves_other_partitions(
    spark, tmp_path, stop_while_overwriting, monkeypatch
):
    def make_sales_df(*rows):
        return make_df(
            spark,
            processed_sales.PROCESSED_SALES_SCHEMA,
            [(transaction_id, None, None, 1.0, year) for transaction_id, year in rows],
        )

    dataset = processed_sales.processed_sales(str(tmp_path))
    dataset.overwrite(
        make_sales_df(("moves", 2019), ("untouched", 2020), ("neighbour", 2021))
    )
    unaffected_files = list_data_files(f"{dataset.path}/year=2020")
    changes_df = make_sales_df(("moves", None), ("new", 2021))
    with pytest.raises(SimulatedCrash):
        processed_sales.merge_changes(dataset, changes_df)
    monkeypatch.undo()

    processed_sales.merge_changes(dataset, changes_df)
    assert_same_rows(
        dataset.read(spark),
        changes_df.union(make_sales_df(("untouched", 2020), ("neighbour", 2021))),
    )
    assert list_data_files(f"{dataset.path}/year=2020") == unaffected_files


def test_year_report_prunes_partitions_and_columns(spark, awkward_dir, tmp_path):
    report_df = processed_sales.published_year_report(
        spark, awkward_dir, str(tmp_path), year=2020
    )
    for file in list_data_files(tmp_path / "processed_sales" / "year=2021"):
        file.write_text("damaged on purpose")
    assert {row.year for row in report_df.collect()} == {2020}
    assert "transaction_id" not in get_physical_plan(report_df)


@pytest.mark.parametrize(
    "few_batches", [32, 1], ids=["renamed at once", "moved by tasks"]
)
def test_export_overwrites_all_previous_batches(
    spark, awkward_dir, tmp_path, monkeypatch, few_batches
):
    monkeypatch.setattr(writers, "FEW_BATCHES", few_batches)
    if few_batches == 1:
        monkeypatch.setattr(filesystem, "rename", stop)
    export_transaction_batches(spark, awkward_dir, str(tmp_path), batch_rows=200)
    summary_df = export_transaction_batches(
        spark, awkward_dir, str(tmp_path), batch_rows=1000
    )

    remainder = read_table(spark, awkward_dir, "shop_transactions").count() - 1000
    row_counts_df = summary_df.groupBy("file_format", "export_batch").sum("row_count")
    assert_same_rows(
        row_counts_df,
        [
            ("parquet", 0, 1000),
            ("parquet", 1, remainder),
            ("jsonl", 0, 1000),
            ("jsonl", 1, remainder),
        ],
    )
    assert list_visible_names(tmp_path / "json") == [
        "transactions_part_0000.jsonl",
        "transactions_part_0001.jsonl",
    ]
    tables = [
        "customers",
        "products",
        "regions",
        "transactions_batch_0000",
        "transactions_batch_0001",
    ]
    assert list_visible_names(tmp_path / "parquet") == [
        f"{name}.parquet" for name in tables
    ]
    lines = [
        line
        for file in (tmp_path / "json").rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    records = [json.loads(line, parse_constant=stop) for line in lines]
    assert {len(record) for record in records} == {9}
    assert {type(record["amount"]) for record in records} == {float, type(None)}
    assert {len(record["ts"] or "") for record in records} == {0, 10}


def test_transaction_job_reads_files_written_by_other_tools(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    (input_dir / "parquet").mkdir(parents=True)
    narrow_type_columns = {
        "product_id": pa.array([1], pa.int32()),
        "amount": pa.array([2.5], pa.float32()),
    }
    time_columns = {
        "ts": pa.array([datetime(2021, 1, 1)], pa.timestamp("ns")),
        "year": pa.array([2021], pa.int32()),
    }
    tables = {
        "transactions_batch_0000": {
            "transaction_id": ["a"],
            "region_id": [4],
            **narrow_type_columns,
            **time_columns,
        },
        "products": {
            "product_id": narrow_type_columns["product_id"],
            "category": ["Toys"],
            "price": narrow_type_columns["amount"],
        },
        "regions": {"region_id": [4], "region_name": ["West"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / "parquet" / f"{name}.parquet")
    with pytest.raises(FileNotFoundError, match="json"):
        run_transaction_job(spark, str(input_dir), output_dir)

    (input_dir / "json").mkdir()
    (input_dir / "json" / "first.jsonl").write_text('{"region_id":4,"amount":2.5}\n')
    results = run_transaction_job(spark, str(input_dir), output_dir)
    assert tuples(results["processed_sales"]) == [("a", "West", "Toys", 2.5, 2021)]
    assert tuples(results["category_revenue"]) == [("Toys", 2.5, 1)]
    assert tuples(results["region_totals"]) == [("4", 1, 2.5, 1)]


def test_feed_load_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = tuples(
        loading.feed_load_validated(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        loading.feed_load_validated(spark, awkward_dir, str(tmp_path)), first_run_rows
    )
    assert set(
        pq.read_table(tmp_path / "validated_feed/table=loaded")["status"].to_pylist()
    ) == {"ok"}
    rejected_ids = [line_id for line_id, status, *_ in first_run_rows if status != "ok"]
    rejected_df = (
        read_table(spark, awkward_dir, "shop_feed")
        .filter(col("line_id").isin(rejected_ids))
        .drop("landed_at")
    )
    assert_same_rows(
        pq.read_table(
            tmp_path / "validated_feed/table=quarantine", columns=rejected_df.columns
        ),
        rejected_df,
    )


def test_feed_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    transactions, feed_df = read_tables(
        spark, awkward_dir, "shop_transactions", "shop_feed"
    )
    table = loading.init_transactions_table(transactions, str(tmp_path))
    initial_rows = tuples(table.read(spark))
    failing_df = feed_df.withColumn(
        "raw_line", expr("raw_line || raise_error('lost ' || file_name)")
    )
    with pytest.raises(Exception, match="lost"):
        loading.merge_feed(table, failing_df)
    assert_same_rows(table.read(spark), initial_rows)

    loading.merge_feed(table, feed_df)
    merged_rows = tuples(table.read(spark))
    loading.merge_feed(table, feed_df)
    assert_same_rows(table.read(spark), merged_rows)


def test_failed_upsert_preserves_previous_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    first_run_rows = tuples(loading.feed_upsert(spark, awkward_dir, str(tmp_path)))
    monkeypatch.setattr(loading, "merge_feed", stop)
    with pytest.raises(SimulatedCrash):
        loading.feed_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        VersionedTable(
            f"{tmp_path}/current_transactions", loading.TRANSACTIONS_SCHEMA
        ).read(spark),
        first_run_rows,
    )


@pytest.mark.parametrize("job", [orders_wide_table, high_value_orders])
def test_orders_are_sorted_by_date_with_nulls_last(spark, awkward_dir, job):
    dates = job(spark, awkward_dir).toArrow()["order_date"].to_pylist()
    assert None in dates and dates == sorted(
        dates, key=lambda value: value or datetime.max
    )


def test_retail_job_quarantines_unmatched_regions_or_raises_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    retail_report(spark, awkward_dir, str(tmp_path))
    tables = ["months", "preview", "regions", "rejects", "sizes", "sub_categories"]
    assert list_visible_names(tmp_path) == [f"{name}.parquet" for name in tables]
    orders, regions = read_tables(spark, awkward_dir, "retail_orders", "retail_regions")
    unmatched_df = orders.join(regions, "region_name", "left_anti").select(
        *orders.columns
    )
    assert_same_rows(pq.read_table(tmp_path / "rejects.parquet"), unmatched_df)
    with pytest.raises(UnmatchedKeyError):
        retail_report(spark, awkward_dir, strict=True)


def test_daily_job_profiles_table_before_cleaning(spark, awkward_dir, tmp_path):
    daily_sales_report(spark, awkward_dir, str(tmp_path))
    (units_profile,) = pq.read_table(
        tmp_path / "columns.parquet", filters=[("column_name", "=", "units")]
    ).to_pylist()
    assert units_profile["non_null"] < units_profile["row_count"] == 200
    assert pq.read_table(tmp_path / "cleaned.parquet")["units"].null_count == 0
    assert pq.read_table(tmp_path / "preview.parquet")["row_no"].to_pylist() == [
        -40,
        -37,
        -34,
        -31,
        -28,
    ]
