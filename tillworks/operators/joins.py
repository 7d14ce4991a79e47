"""Skew-aware joins between a fact table and its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.functions.columns import as_column_names
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import checkpoint, materialize

# A hot key is salted into splits this many times smaller than an average shuffle partition.
SPLITS_PER_PARTITION = 4
SALT = "_salt"

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is measured for stored tables but inflated after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def find_hot_keys(fact: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key whose rows exceed one split of the table.

    There are fewer hot keys than splits, so the result size is bounded by the number of shuffle partitions.
    """
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(fact.sparkSession)
    key_counts = fact.groupBy(xxhash64(*as_column_names(on)).alias("_key_hash")).count()
    salt_count = ceil(
        col("count") / key_counts.agg(F.sum("count")).scalar() * num_splits
    ).cast("int")
    return checkpoint(
        key_counts.select("_key_hash", salt_count.alias("_ways")).filter("_ways > 1")
    )


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    count_on: DataFrame | None = None,
    growing: bool = False,
) -> DataFrame:
    """Equi-join a fact to a dimension, returning the fact's columns followed by the dimension's non-key columns.

    A dimension within the broadcast threshold is broadcast, so the fact is not shuffled. Above the
    threshold, the fact's keys are counted eagerly and both sides are shuffled: each hot key is
    salted across several tasks, and only the dimension rows of hot keys are replicated.

    ``match_nulls`` enables null-safe key equality. ``count_on`` is a DataFrame with the fact's keys that is
    cheaper to count. Set ``growing`` for a dimension that scales with the fact, such as its per-key
    aggregates: this uses a shuffle hash join at any size, so the fact is neither sorted nor spilled.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = as_column_names(on)
    if not growing and fits_broadcast(dimension):
        return _join(fact, broadcast(dimension), keys, how, match_nulls)
    if not growing and fits_broadcast(fact):
        # The fact is too small for skew to overload a task, so skip salting.
        return _join(fact, dimension, keys, how, match_nulls)

    hot_keys = find_hot_keys(fact if count_on is None else count_on, keys)
    salted_dimension = replicate_per_salt(
        dimension, fact.select(*keys).schema, hot_keys
    )
    if growing:
        salted_dimension = salted_dimension.hint("shuffle_hash")
    return _join(
        with_salt(fact, keys, hot_keys),
        salted_dimension,
        [*keys, SALT],
        how,
        match_nulls,
    ).drop(SALT)


def join_star(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`join_dimension` for each entry of ``dimensions``, which maps join keys to dimensions."""
    # Count keys on the original fact to avoid recomputing the earlier joins.
    count_on = fact if count_on is None else count_on
    joined = fact
    for key, dimension in dimensions.items():
        joined = join_dimension(joined, dimension, key, how, count_on=count_on)
    return joined


def materialize_if_shuffled(joined: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Materialize a join for reuse, unless it is a broadcast join, which is cheaper to recompute."""
    return joined if all(map(fits_broadcast, dimensions)) else materialize(joined)


def with_salt(fact: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Add the ``SALT`` column, which splits the rows of each hot key and is 0 for all other keys.

    The salt is derived from the partition id. Unlike a random salt, it is stable across task retries,
    and unlike a row hash, it also separates duplicate rows.
    """
    annotated = _with_salt_count(fact, xxhash64(*keys), hot_keys)
    return annotated.withColumn(SALT, pmod(spark_partition_id(), "_ways")).drop("_ways")


def replicate_per_salt(
    dimension: DataFrame, key_schema: StructType, hot_keys: DataFrame
) -> DataFrame:
    """Replicate each row for every ``SALT`` value that :func:`with_salt` can assign to its key."""
    # Cast to the fact's key types, since equal values of different types hash differently.
    annotated = _with_salt_count(
        dimension,
        xxhash64(*(col(key.name).try_cast(key.dataType) for key in key_schema)),
        hot_keys,
    )
    return annotated.withColumn(SALT, expr("explode(sequence(0, _ways - 1))")).drop(
        "_ways"
    )


def _with_salt_count(df: DataFrame, key_hash: Column, hot_keys: DataFrame) -> DataFrame:
    annotated = df.withColumn("_key_hash", key_hash).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    return annotated.fillna(1, ["_ways"]).drop("_key_hash")


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
