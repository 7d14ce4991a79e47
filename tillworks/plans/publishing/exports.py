"""Export transactions to a shared directory for downstream tools.

``parquet/`` contains ``transactions_batch_NNNN.parquet`` and the dimension tables, and ``json/`` contains
the same batches as ``transactions_part_NNNN.jsonl``. Spark writes each of them as a directory of part files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import date_parts, format_timestamp, parse_timestamp
from tillworks.functions.numeric import finite
from tillworks.operators.aggregates import group_sum, union_with_source
from tillworks.operators.cleaning import project
from tillworks.operators.ordering import with_row_number
from tillworks.session import run_concurrently
from tillworks.sources.readers import (
    scan_jsonl,
    scan_jsonl_glob,
    scan_parquet,
    scan_parquet_prefix,
)
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.tables import SCHEMAS, read_table, with_file_position
from tillworks.sources.writers import write_batches, write_jsonl, write_tables

BATCH_ROWS = 100_000
PARQUET_BATCH_NAME = "transactions_batch_{:04d}.parquet"
JSON_BATCH_NAME = "transactions_part_{:04d}.jsonl"
EXPORTED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "region_id",
    "quantity",
    "amount",
    "ts",
)

_LAYOUT_DATASETS = 3


def export_batches(
    transactions: DataFrame,
    dimensions: Mapping[str, DataFrame],
    output_dir: str,
    batch_rows: int = BATCH_ROWS,
) -> None:
    """Overwrite the export directory with the transactions, batched by their 0-based ``position``.

    ``year`` and ``month`` are recomputed from ``ts``. JSON cannot represent non-finite amounts, so they
    are null in the JSON output. Each dimension table is written unchanged under its own name.
    """
    export_df = transactions.select(
        *EXPORTED_COLUMNS,
        *alias_columns(
            **date_parts("ts"), export_batch=expr(f"position div {batch_rows}")
        ),
    )
    json_df = export_df.withColumns(
        {"amount": finite("amount"), "ts": format_timestamp("ts")}
    )

    def write_parquet_folder() -> None:
        write_batches(
            export_df,
            f"{output_dir}/parquet",
            "export_batch",
            PARQUET_BATCH_NAME,
            "parquet",
        )
        write_tables(dimensions, f"{output_dir}/parquet")

    def write_json_folder() -> None:
        write_batches(
            json_df, f"{output_dir}/json", "export_batch", JSON_BATCH_NAME, "json"
        )

    run_concurrently(
        transactions.sparkSession, [write_parquet_folder, write_json_folder]
    )


def describe_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read an export back and total its rows, quantity and amount by format, batch, year and month."""
    base_schema = "year int, month int, quantity tinyint"
    dfs_by_format = {
        "parquet": scan_parquet_prefix(
            spark,
            f"{output_dir}/parquet",
            "transactions",
            f"{base_schema}, amount float",
        ),
        "jsonl": scan_jsonl_glob(
            spark,
            f"{output_dir}/json",
            "transactions*.jsonl",
            f"{base_schema}, amount double",
        ),
    }
    return union_with_source(
        {name: _aggregate_batch_totals(df) for name, df in dfs_by_format.items()},
        "file_format",
    )


def _aggregate_batch_totals(df: DataFrame) -> DataFrame:
    metrics = {
        "row_count": count("*"),
        "total_quantity": F.sum("quantity"),
        "total_amount": F.sum(finite("amount")),
    }
    with_path = df.withColumn("file_path", input_file_name())
    file_totals = with_path.groupBy("file_path", "year", "month").agg(
        *alias_columns(**metrics)
    )
    batch_no = regexp_extract(
        "file_path", r".*/transactions_[a-z]+_([0-9]+)\.", 1
    ).cast("bigint")
    return group_sum(
        file_totals.withColumn("export_batch", batch_no),
        ["export_batch", "year", "month"],
        list(metrics),
    )


def lay_out_parquet_folder(
    transactions: DataFrame, products: DataFrame, regions: DataFrame, folder: str
) -> None:
    """Copy stored tables into the export's ``parquet/`` layout without shuffling or changing their values."""
    renamed = transactions.withColumnsRenamed(
        {"sale_year": "year", "sale_month": "month"}
    )
    with_dataset_no = renamed.withColumn(
        "dataset_no", pmod("batch_no", lit(_LAYOUT_DATASETS))
    )
    write_batches(with_dataset_no, folder, "dataset_no", PARQUET_BATCH_NAME, "parquet")
    write_tables({"products": products, "regions": regions}, folder)


def read_parquet_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read transactions, products and regions from an export's ``parquet/`` directory for publishing.

    IDs may be stored as 32- or 64-bit integers. ``ts`` is not read, so its precision doesn't matter.
    """
    read_schema = "transaction_id string, product_id bigint, region_id bigint, amount float, year int"
    return (
        scan_parquet_prefix(spark, folder, "transactions", read_schema),
        scan_parquet(spark, f"{folder}/products.parquet", SCHEMAS["shop_products"]),
        scan_parquet(spark, f"{folder}/regions.parquet", SCHEMAS["shop_regions"]),
    )


def export_transaction_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Export the transactions in numbered batches as Parquet and JSON Lines, and summarize the output."""
    output_dir = output_dir or create_scratch_dir(spark, "exchange")
    transactions = with_file_position(
        read_table(spark, data_dir, "shop_transactions")
    ).drop("sale_year", "sale_month")
    dimensions = {
        name: read_table(spark, data_dir, f"shop_{name}")
        for name in ("products", "customers", "regions")
    }
    ordered = with_row_number(
        transactions,
        ["batch_no", "transaction_id", "file_position"],
        "position",
        start=0,
    )
    export_batches(ordered, dimensions, output_dir, batch_rows)
    return describe_export(spark, output_dir)


def export_customer_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customers as JSON Lines and read them back using schema inference."""
    path = f"{output_dir or create_scratch_dir(spark, 'export')}/customers.jsonl"
    customers = read_table(spark, data_dir, "shop_customers")
    write_jsonl(customers, path)
    # Schema inference needs at least one record.
    inferred = scan_jsonl(
        spark, path, customers.schema if customers.isEmpty() else None
    )
    return project(
        inferred.withColumn("signup_date", parse_timestamp("signup_date")),
        customers.schema,
    )
