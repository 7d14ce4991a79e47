"""Partitioned Parquet datasets with exactly-once appends and safe in-place partition rewrites."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from tillworks.operators.joins import join_dimension
from tillworks.session import run_concurrently
from tillworks.sources import filesystem
from tillworks.sources.readers import Schema, as_struct, scan_parquet
from tillworks.sources.scratch import materialize
from tillworks.sources.writers import write_partitioned

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedDataset:
    """A single-writer dataset with Hive-style ``column=value`` partitions, readable by any Parquet reader.

    ``by`` is the integer partition column. If ``rows_per_file`` is set, replaced partitions are written to the
    minimum number of files that stay within that row limit.

    Every change is first written to a hidden staging directory. If a commit is interrupted,
    :meth:`finish_pending` completes it, so a job must call that method before reading the dataset.
    """

    path: str
    schema: Schema
    by: str
    rows_per_file: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, with the columns in schema order."""
        return scan_parquet(spark, self.path, self.schema).select(
            *as_struct(self.schema).names
        )

    def read_partitions(
        self, spark: SparkSession, values: Sequence[int | None]
    ) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other files."""
        partition_col = col(self.by)
        predicate = partition_col.isin([value for value in values if value is not None])
        return self.read(spark).filter(
            predicate | partition_col.isNull() if None in values else predicate
        )

    def partition_values(self, spark: SparkSession) -> list[int | None]:
        """List the partition values from directory names, without reading any data."""
        return [
            _parse_partition_value(name)
            for name in filesystem.list_names(spark, self.path, f"{self.by}=*")
        ]

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole dataset, which also deletes all commit markers."""
        write_partitioned(rows, self.path, [self.by])

    @property
    def receipts(self) -> str:
        """The hidden directory that holds a commit marker for every completed :meth:`append`."""
        return f"{self.path}/_receipts"

    def append(
        self,
        rows: DataFrame,
        commit_id: str,
        metadata_df: DataFrame | None = None,
        split_by: str = "",
    ) -> None:
        """Append rows as new files, skipping the write if a marker for ``commit_id`` already exists.

        The commit marker is published last, as an empty file or the table ``metadata_df``. If ``split_by`` is set,
        each value of that column is written to separate files and included in their names; the column is not stored.
        """
        spark = rows.sparkSession
        self.finish_pending(spark)
        if filesystem.exists(spark, f"{self.receipts}/{commit_id}"):
            return
        stage = filesystem.OwnFolder(spark, f"{self.path}/_stages", "stage")
        labelled = rows.withColumn(
            "label",
            concat_ws("-", lit(split_by), split_by) if split_by else lit(commit_id),
        )
        labelled.drop(split_by).write.parquet(
            f"{stage.path}/additions", partitionBy=[self.by, "label"]
        )
        if metadata_df is None:
            filesystem.touch(spark, f"{stage.path}/receipts/{commit_id}")
        else:
            metadata_df.write.parquet(f"{stage.path}/receipts/{commit_id}")
        self._commit(spark, stage)

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[int | None],
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, truncating any that receive no rows.

        ``check`` validates the staged rows before any partition is overwritten, and may raise to abort the write.
        """
        spark = rows.sparkSession
        stage = filesystem.OwnFolder(spark, f"{self.path}/_stages", "stage")
        staged = write_partitioned(rows, f"{stage.path}/rows", [self.by])
        if check:
            check(staged)
        for value in values:
            name = f"{self.by}={_NULL_PARTITION if value is None else value}"
            filesystem.make_folder(spark, f"{stage.path}/rows/{name}")
        self._commit(spark, stage)

    def finish_pending(self, spark: SparkSession) -> None:
        """Complete any interrupted commit whose data was fully staged."""
        for name in filesystem.list_names(spark, f"{self.path}/_stages"):
            stage = f"{self.path}/_stages/{name}"
            if filesystem.exists(spark, f"{stage}/ready"):
                self._apply(spark, stage)

    def _commit(self, spark: SparkSession, stage: filesystem.OwnFolder) -> None:
        filesystem.touch(spark, f"{stage.path}/ready")
        self._apply(spark, stage.path)
        stage.remove()

    def _apply(self, spark: SparkSession, stage: str) -> None:
        if partitions := filesystem.list_names(spark, f"{stage}/rows", f"{self.by}=*"):
            staged = scan_parquet(spark, f"{stage}/rows", self.schema)
            if self.rows_per_file:
                staged = self._with_target_file(staged)
            run_concurrently(
                spark,
                (
                    partial(self._overwrite_partition, staged, name)
                    for name in partitions
                ),
            )
        partitions = filesystem.list_names(spark, f"{stage}/additions", f"{self.by}=*")
        run_concurrently(
            spark,
            (
                partial(self._move_in, spark, f"{stage}/additions", name)
                for name in partitions
            ),
        )
        for commit_id in filesystem.list_names(spark, f"{stage}/receipts"):
            filesystem.make_folder(spark, self.receipts)
            filesystem.rename(
                spark, f"{stage}/receipts/{commit_id}", f"{self.receipts}/{commit_id}"
            )
        filesystem.rename(spark, f"{stage}/ready", f"{stage}/applied")

    def _move_in(self, spark: SparkSession, additions: str, name: str) -> None:
        filesystem.make_folder(spark, f"{self.path}/{name}")
        for label_dir in filesystem.list_names(spark, f"{additions}/{name}"):
            source = f"{additions}/{name}/{label_dir}"
            label = label_dir.partition("=")[2]
            for file in filesystem.list_names(spark, source, "part-*"):
                labelled_file = file.replace("part-", f"part-{label}-", 1)
                filesystem.rename(
                    spark, f"{source}/{file}", f"{self.path}/{name}/{labelled_file}"
                )

    def _overwrite_partition(self, staged: DataFrame, name: str) -> None:
        rows = staged.filter(
            col(self.by).eqNullSafe(_parse_partition_value(name))
        ).drop(self.by)
        if self.rows_per_file:
            rows = rows.repartition("_target_file").drop("_target_file")
        rows.write.option("maxRecordsPerFile", self.rows_per_file or 0).parquet(
            f"{self.path}/{name}", mode="overwrite"
        )

    def _with_target_file(self, staged: DataFrame) -> DataFrame:
        """Add ``_target_file``, numbering each partition's rows by file offset and row index to avoid a sort."""
        rows = staged.withColumns(
            {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
        )
        row_offset = F.sum("count").over(
            Window.partitionBy(self.by).orderBy("_file")
        ) - col("count")
        offsets = (
            rows.groupBy(self.by, "_file")
            .count()
            .select("_file", row_offset.alias("_offset"))
        )
        numbered = join_dimension(rows, materialize(offsets), "_file")
        return numbered.select(
            *staged.columns,
            expr(f"(_offset + _row) div {self.rows_per_file} AS _target_file"),
        )


def _parse_partition_value(partition_name: str) -> int | None:
    value = partition_name.partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
