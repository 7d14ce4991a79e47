"""Deterministic sampling, and row replication by a count column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from tillworks.functions.draws import uniform_draw
from tillworks.operators.joins import join_dimension, join_star
from tillworks.operators.ordering import with_row_number
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import checkpoint, materialize

COPIES_PER_CHUNK = 10_000

_BANDS = 1024


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Explode the positive count column ``copies`` into that many rows, indexed by a 0-based ``copy_no``.

    Rows with very large counts are split into chunks and repartitioned to avoid skew. The input is
    scanned twice, so it should be materialized.
    """
    unchunked = df.filter(col(copies) <= COPIES_PER_CHUNK).withColumn(
        "_first", lit(0).cast("bigint")
    )
    chunked = (
        df.filter(col(copies) > COPIES_PER_CHUNK)
        .withColumn(
            "_first", explode(sequence(lit(0), col(copies) - 1, lit(COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    copy_numbers = sequence(
        "_first", least(col("_first") + COPIES_PER_CHUNK, copies) - 1
    )
    return (
        unchunked.unionByName(chunked)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_first", copies)
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of each stratum's n rows; add ``stratum_rows`` and ``weight``.

    Every row, including each duplicate, gets its own hash-based random draw, and the lowest draws are selected,
    so the sample doesn't depend on row order or partitioning. The draws are computed on narrow row hashes, and
    their histogram gives each stratum's cutoff. A second scan then keeps only the rows up to that cutoff.
    """
    hashed = df.withColumns(
        {"_stratum": _null_safe_hash(strata), "_hash": _null_safe_hash(df.columns)}
    )
    draws = _with_random_draws(
        materialize(
            hashed.groupBy("_stratum", "_hash").agg(count("*").alias("_copies"))
        ),
        seed,
    )
    stratum_window = Window.partitionBy("_stratum")
    cutoffs = materialize(
        draws.groupBy("_stratum", "_band")
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_rows_so_far", F.sum("_rows").over(stratum_window.orderBy("_band"))
        )
        .withColumn(
            "_quota",
            expr(f"(stratum_rows + {downsample_factor - 1}) div {downsample_factor}"),
        )
        .filter("_rows_so_far >= _quota")
        .groupBy("_stratum", "stratum_rows", "_quota")
        .agg(F.min("_band").alias("_last_band"))
    )
    # The scan can recompute a row's first draw, so only rows that qualify through a duplicate need a lookup.
    eligible_duplicates = join_dimension(
        draws.filter("copy_no > 0"), cutoffs, "_stratum"
    ).filter("_band <= _last_band")
    duplicate_hashes = materialize(
        eligible_duplicates.select("_hash", lit(True).alias("_listed")).distinct()
    )
    first_band = floor(_draw(seed, lit(0).cast("bigint")) * _BANDS)
    joined = join_star(hashed, {"_stratum": cutoffs, "_hash": duplicate_hashes})
    prefiltered = joined.filter(
        col("_listed") | (first_band <= col("_last_band"))
    ).drop("_listed")

    row_counts = checkpoint(
        prefiltered.groupBy(*prefiltered.columns).agg(count("*").alias("_copies"))
    )
    candidates = _with_random_draws(row_counts, seed).filter("_band <= _last_band")
    sampled = with_row_number(
        candidates, ["_draw", *df.columns], "_place", by=["_stratum"]
    ).filter("_place <= _quota")
    return sampled.select(
        *df.columns,
        "stratum_rows",
        (col("stratum_rows") / col("_quota")).alias("weight"),
    )


def _null_safe_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    return xxhash64(*columns, *map(isnull, columns))


def _draw(seed: int, copy_no: Column) -> Column:
    return uniform_draw(seed, "sample", "_hash", copy_no)


def _with_random_draws(row_counts: DataFrame, seed: int) -> DataFrame:
    draws = repeat_rows(row_counts, "_copies").withColumn(
        "_draw", _draw(seed, col("copy_no"))
    )
    return draws.withColumn("_band", floor(col("_draw") * _BANDS))
