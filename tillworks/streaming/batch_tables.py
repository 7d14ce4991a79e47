"""Tables updated by micro-batches, at a cost that scales with the batch rather than the full history.

Each batch writes exactly one directory, which the previous table state never references. An interrupted batch
therefore cannot corrupt the table, and replays are idempotent. Directories are reused round-robin to bound their
number; a DataFrame read while the stream is running stays valid for the next ``FAN_IN`` batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, struct, xxhash64
from pyspark.sql.types import StructType

from tillworks.sources import filesystem
from tillworks.sources.readers import Schema, as_struct, empty_table

# Number of runs at one level that are compacted into a single run at the next level.
FAN_IN = 4
KEY_BLOCKS = 65_536
# Keep row groups small so a lookup can skip those that don't contain its keys' hash buckets.
ROW_GROUP_BYTES = 256 * 1024

_BATCH_MARKER_PREFIX = "_batch-"
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class _BatchTableBase:
    path: str
    schema: Schema

    def last_batch(self, spark: SparkSession) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        markers = filesystem.list_names(spark, self.path, f"*/{_BATCH_MARKER_PREFIX}*")
        return max(
            (int(name.removeprefix(_BATCH_MARKER_PREFIX)) for name in markers),
            default=-1,
        )

    def _store(
        self, rows: DataFrame, folder: str, batch_id: int, **options: str
    ) -> None:
        rows.write.options(**options).parquet(f"{self.path}/{folder}", mode="overwrite")
        filesystem.touch(
            rows.sparkSession, f"{self.path}/{folder}/{_BATCH_MARKER_PREFIX}{batch_id}"
        )

    def _scan(
        self, spark: SparkSession, folders: Sequence[str], schema: Schema
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )


@dataclass(frozen=True)
class SnapshotTable(_BatchTableBase):
    """A table that is fully rewritten by every batch."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the table as of ``batch_id``."""
        self._store(
            rows.select(*as_struct(self.schema).names), self._folder(batch_id), batch_id
        )

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read the table as of a recent batch, by default the latest committed one. It is empty before batch 0."""
        batch_id = self.last_batch(spark) if batch_id is None else batch_id
        return self._scan(
            spark, [self._folder(batch_id)] if batch_id >= 0 else [], self.schema
        )

    def _folder(self, batch_id: int) -> str:
        return f"copy-{batch_id % (2 * FAN_IN)}"


@dataclass(frozen=True)
class BatchLog(_BatchTableBase):
    """An append-only table written by every batch. Setting ``key`` enables lookups by key.

    Rows are stored in runs of 1, 4, 16, ... batches, with LSM-style tiered compaction: a batch that would bring a
    level to ``FAN_IN`` runs merges them instead. The number of runs and the write amplification therefore
    grow logarithmically with the number of batches. Within a run, rows are sorted by a hash of the key.
    """

    key: Sequence[str] = ()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Must be called for every batch, even an empty one."""
        spark = rows.sparkSession
        *_, folder = runs = _get_run_folders(batch_id)
        rows = rows.select(
            *as_struct(self.schema).names,
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        if runs_to_compact := [
            run for run in _get_run_folders(batch_id - 1) if run not in runs
        ]:
            rows = self._current(
                rows.unionByName(
                    self._read_runs(spark, runs_to_compact).drop(_BLOCK_COLUMN)
                )
            )
        if not self.key:
            return self._store(rows, folder, batch_id)
        clustered = (
            rows.withColumn(_BLOCK_COLUMN, self._block())
            .hint("rebalance", _BLOCK_COLUMN)
            .sortWithinPartitions(_BLOCK_COLUMN)
        )
        return self._store(
            clustered, folder, batch_id, **{"parquet.block.size": str(ROW_GROUP_BYTES)}
        )

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read the table as of a recent batch, by default the latest committed one."""
        runs = _get_run_folders(
            self.last_batch(spark) if batch_id is None else batch_id
        )
        return self._finish(self._read_runs(spark, runs), runs)

    def lookup(self, keys_df: DataFrame, before_batch: int) -> DataFrame:
        """Return the rows for the given keys as they were before ``before_batch``. Key matching is null-safe."""
        runs = _get_run_folders(before_batch - 1)
        rows = self._read_runs(keys_df.sparkSession, runs)
        if runs:
            buckets = keys_df.select(self._block()).distinct().toArrow()[0].to_pylist()
            if len(buckets) <= KEY_BLOCKS // 4:
                # This filter is pushed down to Parquet, which checks it against each row group's dictionary.
                rows = rows.filter(
                    f"{_BLOCK_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
                )
            lookup_keys = keys_df.select(struct(*self.key).alias("_wanted")).distinct()
            rows = rows.join(
                lookup_keys, struct(*self.key) == col("_wanted"), "left_semi"
            )
        return self._finish(rows, runs)

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows

    def _finish(self, rows: DataFrame, runs: Sequence[str]) -> DataFrame:
        return (self._current(rows) if len(runs) > 1 else rows).drop(
            "batch_id", _BLOCK_COLUMN
        )

    def _read_runs(self, spark: SparkSession, runs: Sequence[str]) -> DataFrame:
        metadata_fields = as_struct(f"batch_id bigint, {_BLOCK_COLUMN} int")
        return self._scan(
            spark, runs, StructType([*as_struct(self.schema), *metadata_fields])
        )

    def _block(self) -> Column:
        return pmod(xxhash64(*self.key), lit(KEY_BLOCKS)).cast("int")


@dataclass(frozen=True)
class KeyedTable(BatchLog):
    """A log in which a batch's rows replace all earlier rows with the same key. Each key must have few rows."""

    def _current(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("batch_id"))
        return (
            rows.withColumn("_age", rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )


def _get_run_folders(batch_id: int) -> list[str]:
    """Return the run directories that hold batches 0 through ``batch_id``, oldest first."""
    runs, count, level = [], batch_id + 1, 0
    while count:
        run_ids = range(count - count % FAN_IN + 1, count + 1)
        runs = [f"run-{level}-{run_id % (2 * FAN_IN)}" for run_id in run_ids] + runs
        count, level = count // FAN_IN, level + 1
    return runs
