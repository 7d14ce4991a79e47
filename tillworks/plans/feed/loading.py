"""Feed ingestion into typed tables and reconciliation against the Parquet batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import cents_or_null, finite, zero_if_null
from tillworks.operators.cleaning import dedup_last
from tillworks.sources import feed
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.tables import read_table
from tillworks.sources.versioned import VersionedTable
from tillworks.sources.writers import write_partitioned

STATUSES = ("ok", "malformed", "missing_id", "bad_value")
TRANSACTIONS_SCHEMA = (
    "transaction_id string, customer_id bigint, product_id bigint, region_id bigint, quantity tinyint, "
    "amount double, ts timestamp_ntz, outcome string"
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed columns and assign a ``status``: malformed, missing_id, bad_value or ok."""
    status = (
        when(~col("is_object"), "malformed")
        .when(isnull("transaction_id"), "missing_id")
        .when(col("has_unfit_value"), "bad_value")
        .otherwise("ok")
    )
    parsed = feed.parse_lines(lines, feed.TYPED_FIELDS, flag_unfit=True)
    return parsed.select(
        "line_id", status.alias("status"), *feed.TYPED_FIELDS, "file_name", "raw_line"
    )


def load_validated(lines: DataFrame, path: str) -> DataFrame:
    """Write valid lines to ``table=loaded`` and invalid lines to ``table=quarantine``, and return both.

    Only quarantined rows keep their ``file_name`` and ``raw_line``. Both tables come from a single parse
    and commit, which overwrites any previous load, so each line is always in exactly one of them.
    """
    is_rejected = col("status") != "ok"
    routed = validate_lines(lines).withColumns(
        {
            "file_name": when(is_rejected, col("file_name")),
            "raw_line": when(is_rejected, col("raw_line")),
            "table": when(is_rejected, "quarantine").otherwise("loaded"),
        }
    )
    return write_partitioned(routed, path, ["table"])


def summarize_file_quality(lines: DataFrame) -> DataFrame:
    """Count each file's non-blank lines by status, and report the share and sale date range of its valid lines."""
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    day = when(col("status") == "ok", to_date("ts"))
    date_range = alias_columns(first_day=F.min(day), last_day=F.max(day))
    file_stats = (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(count("*").alias("lines"), *status_counts, *date_range)
    )
    return file_stats.withColumn("ok_share", col("ok") / col("lines"))


def get_latest_feed_records(lines: DataFrame, fields: feed.FieldReaders) -> DataFrame:
    """Return the latest record for each transaction in the feed's ``*.jsonl`` files."""
    records = feed.parse_records(
        lines.filter(col("file_name").endswith(feed.FEED_SUFFIX)), fields
    )
    records_with_id = records.filter(isnotnull("transaction_id")).select(
        "line_id", *fields
    )
    return dedup_last(records_with_id, "transaction_id", "line_id").drop("line_id")


def init_transactions_table(transactions: DataFrame, path: str) -> VersionedTable:
    """Initialize the table with the latest row per transaction, unless it already exists."""
    table = VersionedTable(path, TRANSACTIONS_SCHEMA)
    if table.latest_version(transactions.sparkSession) < 0:
        latest = dedup_last(transactions, "transaction_id", "batch_no")
        table.write(
            latest.withColumns({"amount": finite("amount"), "outcome": lit("kept")}), 0
        )
    return table


def merge_feed(table: VersionedTable, lines: DataFrame) -> None:
    """Upsert feed records into the table. Matched rows are fully overwritten, including with nulls.

    The merge writes a new table version, so readers see the previous version until it completes.
    ``outcome`` is relative to the initial table version and does not change when a merge is repeated.
    """
    spark = lines.sparkSession
    version = table.latest_version(spark)
    value_struct = struct(
        *(name for name in feed.TYPED_FIELDS if name != "transaction_id")
    )
    target = table.read(spark, version).select(
        "transaction_id", value_struct.alias("stored"), "outcome"
    )
    updates = get_latest_feed_records(lines, feed.TYPED_FIELDS).select(
        "transaction_id", value_struct.alias("change")
    )
    outcome = (
        when(isnull("stored"), "inserted")
        .when(isnotnull("change") & (col("outcome") == "kept"), "replaced")
        .otherwise(col("outcome"))
    )
    merged = target.join(updates, "transaction_id", "full").withColumn(
        "row", coalesce("change", "stored")
    )
    table.write(
        merged.select("transaction_id", "row.*", outcome.alias("outcome")), version + 1
    )


def reconcile(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare table and feed amounts, returning transaction counts and totals per batch and match status."""
    table_amounts = dedup_last(transactions, "transaction_id", "batch_no").select(
        "transaction_id", "batch_no", cents_or_null("amount").alias("table_cents")
    )
    feed_amounts = get_latest_feed_records(
        lines, feed.typed_fields("transaction_id", "amount")
    ).select(
        "transaction_id",
        *alias_columns(in_feed=lit(True), feed_cents=cents_or_null("amount")),
    )
    status = (
        when(isnull("batch_no"), "feed_only")
        .when(isnull("in_feed"), "table_only")
        .when(equal_null("table_cents", "feed_cents"), "equal")
        .otherwise("different")
    )
    sum_exprs = [
        zero_if_null(F.sum(col_name)).alias(col_name)
        for col_name in ("table_cents", "feed_cents")
    ]
    joined = table_amounts.join(feed_amounts, "transaction_id", "full")
    return joined.groupBy("batch_no", status.alias("status")).agg(
        count("*").alias("transactions"), *sum_exprs
    )


def feed_load_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into a typed table, quarantining lines that fail validation."""
    output_dir = output_dir or create_scratch_dir(spark, "feed")
    validated = load_validated(
        feed.read_archive(spark, data_dir), f"{output_dir}/validated_feed"
    )
    return validated.select("line_id", "status", *feed.TYPED_FIELDS)


def feed_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per feed file so that corrupt files can be re-requested."""
    return summarize_file_quality(feed.read_archive(spark, data_dir))


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the transactions table, initializing it from the Parquet batches on the first run."""
    output_dir = output_dir or create_scratch_dir(spark, "feed")
    table = init_transactions_table(
        read_table(spark, data_dir, "shop_transactions"),
        f"{output_dir}/current_transactions",
    )
    merge_feed(table, feed.read_archive(spark, data_dir))
    return table.read(spark)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON feed against the Parquet transactions."""
    return reconcile(
        read_table(spark, data_dir, "shop_transactions"),
        feed.read_archive(spark, data_dir),
    )
