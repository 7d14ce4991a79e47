"""Base class and helpers for streaming jobs: output directory, checkpointing, triggers and clean shutdown."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.functions.numeric import cents, exceeds_cents
from tillworks.session import (
    bind_to_session,
    is_single_node,
    clone_session,
    get_shuffle_partitions,
)
from tillworks.sources.readers import Schema
from tillworks.sources.scratch import create_scratch_dir, scratch_scope
from tillworks.sources.versioned import VersionedTable
from tillworks.streaming.batch_tables import BatchLog, KeyedTable, SnapshotTable

POLL_INTERVAL = "5 seconds"

# Keep state that grows with the data on disk in RocksDB, and checkpoint only its changelog.
_LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchAction = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one output directory.

    A job started on an earlier run's directory resumes from its checkpoint and replays any interrupted batch.
    If no directory is given, a scratch directory is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_dir or create_scratch_dir(spark, "stream")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, leaving the trigger and checkpoint location unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its latest committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``; with ``None``, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        if settings := self.state_settings():
            stream_df = bind_to_session(stream_df, clone_session(self.spark, settings))
        return (
            self.writer(stream_df)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.output_dir}/checkpoint")
        )

    def run_once(self, stream_df: DataFrame) -> None:
        """Process all new input since the last run, then stop. Raises the query's exception if it fails."""
        with stopping(self.start(stream_df, interval=None)) as query:
            query.awaitTermination()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Call :meth:`run_once` and return the job's result."""
        self.run_once(stream_df)
        return self.result()

    def state_settings(self) -> dict[str, str]:
        """Return the job's state store settings. If there are any, the query runs in a cloned session."""
        return {}

    def batch_table(self, name: str, schema: Schema) -> VersionedTable:
        """Return a versioned table with one partition per micro-batch that writes to it."""
        return VersionedTable(f"{self.output_dir}/{name}", schema, "batch_id")

    def latest_table(self, name: str, schema: Schema) -> SnapshotTable:
        """Return a snapshot table that every micro-batch overwrites."""
        return SnapshotTable(f"{self.output_dir}/{name}", schema)

    def log(self, name: str, schema: Schema, *key_cols: str) -> BatchLog:
        """Return a log table that every micro-batch appends to."""
        return BatchLog(f"{self.output_dir}/{name}", schema, key_cols)

    def keyed_table(self, name: str, schema: Schema, *key_cols: str) -> KeyedTable:
        """Return a table that every micro-batch upserts into by key."""
        return KeyedTable(f"{self.output_dir}/{name}", schema, key_cols)

    @property
    def absurd_amounts(self) -> VersionedTable:
        """The quarantine table of raw lines rejected by :meth:`each_priced_batch`."""
        return self.batch_table("absurd_amounts", "raw_line string")

    def each_priced_batch(
        self, records: DataFrame, action: BatchAction
    ) -> DataStreamWriter:
        """Apply :func:`foreach_batch`, replacing the ``amount`` and ``raw_line`` columns with ``cents``.

        A record whose amount in cents overflows 64 bits would fail its batch on every restart, so it is quarantined.
        """
        overflows = exceeds_cents("amount")
        columns = {
            "cents": when(~overflows, cents("amount")),
            "raw_line": when(overflows, col("raw_line")),
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if (rejected := batch_df.filter(isnull("cents"))).count():
                    self.absurd_amounts.write(rejected, batch_id)
                action(batch_df.filter(isnotnull("cents")).drop("raw_line"), batch_id)

        return foreach_batch(records.withColumns(columns).drop("amount"), process_batch)


def foreach_batch(stream_df: DataFrame, action: BatchAction) -> DataStreamWriter:
    """Run an action on every micro-batch and clean up the scratch data it creates."""
    return stream_df.writeStream.foreachBatch(scratch_scope()(action))


def get_state_store_settings(
    spark: SparkSession, large: bool = False
) -> dict[str, str]:
    """Return the settings a streaming aggregation needs on top of the session's configuration."""
    defaults = _LARGE_STATE_DEFAULTS if large else {}
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    num_cores = spark.sparkContext.defaultParallelism
    # Every state partition writes files in every batch, so limit a single node to one partition per core.
    if is_single_node(spark) and get_shuffle_partitions(spark) > num_cores:
        settings["spark.sql.shuffle.partitions"] = str(num_cores)
    return settings


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a query when the ``with`` block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
