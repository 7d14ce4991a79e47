"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives only on an executor, so losing one never loses an intermediate result.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import bind_to_session, is_single_node, clone_session
from tillworks.sources.filesystem import OwnFolder

_SCOPE: ContextVar[list[OwnFolder] | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory on a single node."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_node(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = OwnFolder(spark, f"file://{tempfile.gettempdir()}", "tillworks")
        temp_dir.remove_on_exit()
        checkpoint_dir = temp_dir.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_owned_scratch_dir(spark: SparkSession, label: str) -> OwnFolder:
    """Create a shared scratch directory that lasts until it is removed or the application exits."""
    folder = OwnFolder(spark, get_checkpoint_dir(spark), label)
    if (scope := _SCOPE.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints that this thread created inside the ``with`` block."""
    created_dirs: list[OwnFolder] = []
    token = _SCOPE.set(created_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_dirs:
            folder.remove()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory and return its path. It is deleted on scope or application exit."""
    return create_owned_scratch_dir(spark, label).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, preserving its partitions and their order."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if (scope := _SCOPE.get()) is not None:
        scope.append(OwnFolder.of_checkpoint(checkpointed))
    # coalesce(1) tells the planner that the result is a single partition, so it can group and sort without a shuffle.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def checkpoint_for_joins(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Checkpoint a DataFrame partitioned and sorted by ``join_keys``, so joins on them don't shuffle it again."""
    # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
    no_aqe_df = bind_to_session(
        df, clone_session(df.sparkSession, {"spark.sql.adaptive.enabled": "false"})
    )
    return bind_to_session(
        checkpoint(no_aqe_df.repartition(*join_keys).sortWithinPartitions(*join_keys)),
        df.sparkSession,
    )


def materialize(
    df: DataFrame, folder: OwnFolder | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table has size statistics, so downstream joins can decide whether to
    broadcast it, and it supports column pruning. ``compression`` overrides the session's codec.
    """
    spark = df.sparkSession
    path = f"{(folder or create_owned_scratch_dir(spark, 'table')).path}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


class IterationState:
    """The materialized state of an iterative job. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state. The DataFrame returned by the previous call becomes unreadable."""
        folder = create_owned_scratch_dir(df.sparkSession, "step")
        materialized = materialize(df, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized
