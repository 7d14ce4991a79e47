"""All-time transaction counts and amounts per region, kept up to date as files land."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    to_date,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import zero_if_null, round_half_up
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import with_row_number
from tillworks.sources import feed
from tillworks.sources.tables import read_table
from tillworks.sources.versioned import VersionedTable
from tillworks.streaming.job import StreamJob, cached, get_state_store_settings

_REGIONS_PER_FILE = 1_000_000


class RegionTotals(StreamJob):
    """Snapshots the full region leaderboard, by descending transaction count, after each batch of ``raw_line`` rows.

    Lines are parsed with the fixed schema ``feed.TEXT_FIELDS``. Every non-blank line is counted on arrival,
    including late data and duplicates; lines that are not JSON objects are counted under the null region.
    """

    @property
    def snapshots(self) -> VersionedTable:
        """The table of per-batch leaderboard snapshots, each with its region count."""
        return self.batch_table(
            "snapshots",
            "region_id string, total_transactions bigint, total_amount double, active_regions bigint",
        )

    def state_settings(self) -> dict[str, str]:
        return get_state_store_settings(self.spark)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals = (
            feed.parse_lines(stream_df, feed.text_fields("region_id", "amount"))
            .groupBy("region_id")
            .agg(
                *alias_columns(
                    total_transactions=count("*"),
                    total_amount=round_half_up(F.sum("amount")),
                )
            )
        )
        return totals.writeStream.outputMode("complete").foreachBatch(
            self._store_snapshot
        )

    def result(self) -> DataFrame:
        return with_row_number(
            self.snapshots.read(self.spark).drop("active_regions"),
            _get_leaderboard_sort_order(),
            "rank_no",
        )

    def history(self) -> DataFrame:
        """Return all stored snapshots, each with its ``batch_id``."""
        snapshots = self.snapshots.read_versions(self.spark)
        return snapshots.select("batch_id", *snapshots.drop("batch_id").columns)

    def _store_snapshot(self, totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            region_count = totals.count()
            partitioned_totals = totals.repartitionByRange(
                region_count // _REGIONS_PER_FILE + 1, *_get_leaderboard_sort_order()
            )
            snapshot = partitioned_totals.sortWithinPartitions(
                *_get_leaderboard_sort_order()
            )
            self.snapshots.write(
                snapshot.withColumn("active_regions", lit(region_count).cast("bigint")),
                batch_id,
            )


def _get_leaderboard_sort_order() -> list[Column]:
    return [desc("total_transactions"), asc_nulls_last("region_id")]


def stream_region_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed's files and rank the regions by transaction count."""
    job = RegionTotals(spark, output_dir)
    return job.catch_up(
        feed.ReplayedFeed(job.output_dir).land(read_table(spark, data_dir, "shop_feed"))
    )


def stream_snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed one calendar quarter per batch, and return the region totals after each."""
    lines = read_table(spark, data_dir, "shop_feed")
    job = RegionTotals(spark, output_dir)
    replay = feed.ReplayedFeed(job.output_dir)
    for (quarter_start,) in sorted(
        lines.select(trunc(to_date("landed_at"), "quarter")).distinct().collect()
    ):
        start, end = (
            add_months(lit(quarter_start), months).cast("timestamp_ntz")
            for months in (0, 3)
        )
        quarter_lines = lines.filter(
            (col("landed_at") >= start) & (col("landed_at") < end)
        )
        job.run_once(replay.land(quarter_lines))
    return job.history()


def stream_region_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all but the feed's last day, stop, then add that day's files and resume from the checkpoint."""
    lines = read_table(spark, data_dir, "shop_feed")
    job = RegionTotals(spark, output_dir)
    before_last_day = (
        to_date("landed_at") < lines.agg(to_date(F.max("landed_at"))).scalar()
    )

    def land_and_stream(input_lines: DataFrame) -> DataFrame:
        job.run_once(feed.ReplayedFeed(job.output_dir).land(input_lines))
        return job.snapshots.read(spark)

    counts_at_stop = land_and_stream(lines.filter(before_last_day)).selectExpr(
        "region_id", "total_transactions AS at_stop"
    )
    final_totals = land_and_stream(lines)
    return join_dimension(
        final_totals, counts_at_stop, "region_id", match_nulls=True
    ).select(
        "region_id",
        zero_if_null("at_stop").alias("transactions_at_stop"),
        "total_transactions",
        "total_amount",
    )
