"""Control totals for the landing directory, used to reconcile against the source system's reported totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import zero_if_null, safe_ratio
from tillworks.operators.aggregates import union_all
from tillworks.sources import feed
from tillworks.sources.readers import inline_table


def summarize_files(
    spark: SparkSession, landing_dir: str, by: Sequence[str] = (), suffix: str = ""
) -> DataFrame:
    """Aggregate ``records``, ``amounts`` and ``total_amount`` per ``file_name`` and ``by`` text fields in one pass.

    Only files whose names end in ``suffix`` are read. Every non-blank line is a record, and only an
    unquoted JSON number counts as an amount. Multi-part files produce separate rows for each part.
    """
    lines = feed.parse_lines(
        feed.read_landing_folder(spark, landing_dir, suffix),
        feed.text_fields("amount", *by),
    )
    agg_exprs = alias_columns(
        records=count("*"), amounts=count("amount"), total_amount=F.sum("amount")
    )
    part_totals = lines.groupBy("file_path", *by).agg(*agg_exprs)
    return part_totals.withColumn(
        "file_name", feed.landed_file_name(spark, landing_dir, "file_path")
    ).drop("file_path")


def totals_by_file(summary: DataFrame) -> DataFrame:
    """Return the record count and total amount per non-empty file, plus a grand total row (``is_total``)."""
    # Add a placeholder row with a null file name so that an empty directory still produces a grand total.
    padded = union_all(
        [summary, inline_table(summary.sparkSession, [(0,)], "records bigint")]
    )
    agg_exprs = alias_columns(
        is_total=grouping("file_name") == 1,
        records=F.sum("records"),
        total_amount=zero_if_null(F.sum("total_amount")),
    )
    totals = (
        padded.rollup("file_name").agg(*agg_exprs).filter("is_total OR records > 0")
    )
    return totals.select("is_total", "file_name", "records", "total_amount")


def means_by_region(summary: DataFrame) -> DataFrame:
    """Compute the count and mean of amounts per ``region_id`` from the ``*.jsonl`` files in a per-region summary."""
    filtered = summary.filter(
        col("file_name").endswith(feed.FEED_SUFFIX) & isnotnull("region_id")
    )
    amount_count = F.sum("amounts")
    agg_exprs = alias_columns(
        amounts=amount_count,
        mean_amount=safe_ratio(F.sum("total_amount"), amount_count),
    )
    return filtered.groupBy("region_id").agg(*agg_exprs)


def feed_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per feed file and across all files."""
    return totals_by_file(
        summarize_files(spark, feed.restored_landing_folder(spark, data_dir))
    )


def feed_region_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's mean amount per region, reading only ``*.jsonl`` files."""
    landing_dir = feed.restored_landing_folder(spark, data_dir)
    return means_by_region(
        summarize_files(spark, landing_dir, ["region_id"], feed.FEED_SUFFIX)
    )
