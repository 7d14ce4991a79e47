"""Exact co-occurrence counts for baskets of any size.

Enumerating every pair in a basket is quadratic, so the strategy depends on basket size:

* Baskets with at most ``SMALL_BASKET`` items are exploded directly, at a bounded cost per line item.
* Line items of larger baskets are shuffled into tiles of the item-by-item matrix. Each tile is fully
  aggregated within its task, so pairs from large baskets are only emitted as rows if they are results.
* The largest baskets in a tile are never expanded. A pair that occurs in ``n`` baskets must also occur
  outside the ``n - 1`` largest, so those only increment the counts of existing pairs, using bitmasks.
* Very frequent items cause data skew in their tile. A skewed tile is split into shards by basket, and
  the partial counts are summed before the support threshold is applied.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    signum,
    sqrt,
    xxhash64,
)

from tillworks.operators import pair_tiles
from tillworks.operators.aggregates import group_sum, union_all
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import top_k_rows, with_running_total
from tillworks.operators.pair_tiles import MAX_MASKED, Tile
from tillworks.sources.readers import empty_table
from tillworks.sources.scratch import checkpoint, materialize

SMALL_BASKET = 64
# Baskets with more rows than this are never collected into a single array.
ROWS_PER_ARRAY = 10_000
# Approximate upper bounds on input rows and counted pairs per tile.
ROWS_PER_TILE = 250_000
PAIRS_PER_TILE = 10_000_000
# Above this many tiles, a task processes multiple tiles sequentially.
MAX_TASKS = 100_000

cloudpickle.register_pickle_by_value(pair_tiles)


@dataclass(frozen=True)
class Baskets:
    """Baskets of 64-bit item IDs, split by size.

    ``small`` has one row per ``basket`` with an ``items`` array; ``large_lines`` has one row per line item.
    When mining larger itemsets, both DataFrames also have the ``prefix`` columns, which hold the leading
    (lowest) item IDs of an itemset. Pairs are then counted separately for each prefix.
    """

    small: DataFrame
    large_lines: DataFrame | None
    count: int
    prefix: Sequence[str] = ()

    @classmethod
    def from_rows(cls, rows: DataFrame, keys: Sequence[str], item: str) -> "Baskets":
        """Group rows by ``keys`` into baskets of distinct items, dropping rows with a null key or item."""
        lines = rows.select(*keys, col(item).cast("bigint").alias("item")).dropna()
        # This ID is nondeterministic, so both DataFrames that use it are materialized immediately.
        basket_id = monotonically_increasing_id()
        oversized = lines.groupBy(*keys).count().filter(col("count") > ROWS_PER_ARRAY)
        oversized = materialize(
            oversized.select(*keys, (-1 - basket_id).alias("basket"))
        )
        remaining_lines = join_dimension(lines, oversized, keys, "left_anti")
        item_arrays = remaining_lines.groupBy(*keys).agg(
            collect_set("item").alias("items")
        )
        item_arrays = checkpoint(item_arrays.select(basket_id.alias("basket"), "items"))

        is_small = array_size("items") <= SMALL_BASKET
        total_count, small_count = (
            union_all([item_arrays, oversized])
            .agg(F.count("*"), count_if(is_small))
            .first()
        )
        if small_count == total_count:
            return cls(item_arrays, None, total_count)
        large_lines = [
            item_arrays.filter(~is_small).select(
                "basket", explode("items").alias("item")
            ),
            join_dimension(lines, oversized, keys, "inner")
            .select("basket", "item")
            .distinct(),
        ]
        return cls(
            item_arrays.filter(is_small),
            materialize(union_all(large_lines)),
            total_count,
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        lines = self.small.withColumn("item", explode("items")).drop("items")
        if self.large_lines is not None:
            lines = lines.unionByName(self.large_lines)
        return lines.groupBy(*self.prefix, "item").agg(F.count("*").alias("baskets"))

    def small_pair_counts(self) -> DataFrame:
        """Return each pair (``item`` < ``partner``) with the number of small ``baskets`` that contain it."""
        return (
            self._small_pairs().groupBy(*self._pair).agg(F.count("*").alias("baskets"))
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs (``item`` < ``partner``) whose ``baskets`` count is at least ``min_baskets``."""
        if self.large_lines is None:
            return self.small_pair_counts().filter(col("baskets") >= min_baskets)
        unsplit_df = self.tiling.count_whole(
            lambda tile: tile.frequent_pairs(min_baskets), [*self._pair, "baskets"]
        )
        split_df = self.tiling.count_split(masked=min_baskets - 1)
        total_baskets = (col("baskets") + col("masked_baskets")).alias("baskets")
        return unsplit_df.union(
            split_df.select(*self._pair, total_baskets).filter(
                col("baskets") >= min_baskets
            )
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``partners``) per ``item``, omitting items with none."""
        if self.large_lines is None:
            pairs = self.small_pair_counts()
            partial_counts = []
        else:
            pairs = self.tiling.count_split(masked=1).filter("masked_baskets = 0")
            partial_counts = [
                self.tiling.count_whole(
                    Tile.partner_counts, ["item", "partners"], masked=1
                )
            ]
        exploded_pairs = pairs.selectExpr(
            "explode(array(item, partner)) AS item", "1 AS partners"
        )
        return group_sum(
            union_all([exploded_pairs, *partial_counts]), ["item"], ["partners"]
        )

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return frequent itemsets of size 2 to ``max_size`` as ``items`` (ascending) and a ``baskets`` count.

        Itemsets are extended one item at a time, searching only the baskets that contain their frequent subsets.
        """
        baskets, levels = self, []
        for size in range(2, max_size + 1):
            pairs = baskets.frequent_pairs(min_baskets)
            items = array(*baskets._pair).alias("items")
            if size < max_size:
                pairs = materialize(pairs)
                baskets = baskets._narrow_to(pairs)
            levels.append(pairs.select(items, "baskets"))
        return union_all(levels)

    @cached_property
    def tiling(self) -> "Tiling":
        """The large baskets, partitioned into tiles."""
        return Tiling(
            self.large_lines, materialize(self.small_pair_counts()), self.prefix
        )

    @property
    def _pair(self) -> list[str]:
        return [*self.prefix, "item", "partner"]

    def _small_pairs(self, min_size: int = 2) -> DataFrame:
        baskets = self.small.filter(F.size("items") >= min_size)
        parallelism = baskets.sparkSession.sparkContext.defaultParallelism
        # Spark sized the partitions for the input baskets, not for the exploded pairs.
        if self.small.rdd.getNumPartitions() < parallelism:
            baskets = baskets.repartition(parallelism, "basket")
        exploded_df = baskets.withColumn("item", explode("items"))
        return (
            exploded_df.withColumn("partner", explode("items"))
            .filter("item < partner")
            .drop("items")
        )

    def _narrow_to(self, pairs: DataFrame) -> "Baskets":
        """Return the baskets that contain the given pairs, with each pair's first item moved into the prefix."""
        prefix = [*self.prefix, f"item_{len(self.prefix) + 1}"]
        matched_df = join_dimension(
            self._small_pairs(min_size=3),
            pairs.select(*self._pair),
            self._pair,
            "left_semi",
        )
        regrouped_df = matched_df.groupBy(*self.prefix, "item", "basket").agg(
            collect_list("partner")
        )
        small_baskets = checkpoint(
            regrouped_df.toDF(*prefix, "basket", "items").filter(F.size("items") > 1)
        )
        large_lines = None
        if self.large_lines is not None:
            large_lines = materialize(
                self.tiling.locate(pairs).toDF(*prefix, "item", "basket")
            )
        return replace(
            self, small=small_baskets, large_lines=large_lines, prefix=prefix
        )


class Tiling:
    """Assigns large-basket line items (``lines``) and small-basket pair counts (``counted``) to tiles.

    Prefixes are hashed into buckets. If a bucket is too large for one tile, its items are hashed into blocks,
    and each pair of blocks forms a ``tile``. A tile with too many line items is split into ``shares`` shards.
    """

    def __init__(self, lines: DataFrame, pair_counts: DataFrame, prefix: Sequence[str]):
        self._prefix = list(prefix)
        self._pair = [*prefix, "item", "partner"]
        num_buckets = (
            math.ceil(2 * (lines.count() + pair_counts.count() + 1) / ROWS_PER_TILE)
            if prefix
            else 1
        )
        self._bucket = pmod(xxhash64(lit(0), *prefix), lit(num_buckets))
        lines = lines.withColumn("bucket", self._bucket)
        basket_keys = [*prefix, "basket"]
        self._layout = materialize(
            _plan_tiles(
                lines, pair_counts.withColumn("bucket", self._bucket), basket_keys
            )
        )

        replicated_df = _replicate_by_block_pair(
            join_dimension(lines, self._layout, "bucket"), basket_keys
        )
        tiled_df = materialize(
            replicated_df.select(
                *basket_keys, "item", "side", _tile_id("block", "other_block")
            )
        )
        skewed_tiles = (
            tiled_df.groupBy("tile").count().filter(col("count") > 2 * ROWS_PER_TILE)
        )
        self._split = materialize(
            skewed_tiles.select(
                "tile", ceil(col("count") / ROWS_PER_TILE).alias("shares")
            )
        )
        totals = union_all([self._layout, self._split]).agg(
            F.sum("tiles"), F.sum("shares")
        )
        self._tiles, self._shares = (total or 0 for total in totals.first())
        self.lines = self._with_shares(tiled_df).withColumn(
            "share", pmod(xxhash64("basket"), "shares")
        )
        self.counted = self._place(pair_counts).withColumn(
            "share", pmod(xxhash64(*self._pair), "shares")
        )

    def count_whole(
        self, count: Callable[[Tile], pa.Table], columns: Sequence[str], masked: int = 0
    ) -> DataFrame:
        """Apply ``count`` to each unsplit tile and to the ``masked`` largest baskets of each split tile."""
        lines = self.lines.filter("shares = 1")
        if masked and self._shares:
            lines = lines.unionByName(
                self._largest(masked).filter("is_masked").drop("is_masked", "share"),
                True,
            )
        return self._run(
            lines.fillna(0, ["share"]),
            self.counted.filter("shares = 1"),
            count,
            columns,
            self._tiles,
        )

    def count_split(self, masked: int) -> DataFrame:
        """Count the pairs in each split tile that occur outside its ``masked`` largest baskets.

        ``baskets`` counts occurrences in unmasked baskets. ``masked_baskets`` counts occurrences in the
        masked baskets, which are replicated to every shard.
        """
        columns = [*self._pair, "baskets", "masked_baskets"]
        if not self._shares:
            return empty_table(self.lines.sparkSession, _bigint_schema(columns))
        masked = min(masked, MAX_MASKED)
        shard_ids = expr(
            "explode(IF(is_masked, sequence(0, shares - 1), array(share)))"
        )
        lines = self._largest(masked).withColumn("share", shard_ids)
        partial_counts = self._run(
            lines,
            self.counted,
            lambda tile: tile.pair_counts(masked),
            columns,
            self._shares,
        )
        return (
            partial_counts.groupBy(*self._pair)
            .agg(F.sum("baskets"), F.max("masked_baskets"))
            .toDF(*columns)
        )

    def locate(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each given pair and each large ``basket`` that contains it."""
        target_pairs = self._place(pairs).withColumn(
            "share", expr("explode(sequence(0, shares - 1))")
        )
        return self._run(
            self.lines,
            target_pairs,
            Tile.locate,
            [*self._pair, "basket"],
            self._tiles + self._shares,
        )

    def _place(self, pairs: DataFrame) -> DataFrame:
        bucketed_df = join_dimension(
            pairs.withColumn("bucket", self._bucket), self._layout, "bucket"
        )
        return self._with_shares(
            bucketed_df.select(
                *pairs.columns, _tile_id(_block("item"), _block("partner"))
            )
        )

    def _with_shares(self, tiled_df: DataFrame) -> DataFrame:
        return join_dimension(tiled_df, self._split, "tile").fillna(1, ["shares"])

    def _largest(self, count: int) -> DataFrame:
        """Return the line items of split tiles, flagging each tile's ``count`` largest baskets as ``is_masked``."""
        lines = self.lines.filter("shares > 1")
        largest = top_k_rows(
            lines.groupBy("tile", "basket").count(),
            [desc("count"), "basket"],
            count,
            by=["tile"],
        )
        mask_flags = materialize(
            largest.select("tile", "basket", lit(True).alias("is_masked"))
        )
        return join_dimension(lines, mask_flags, ["tile", "basket"])

    def _run(
        self,
        lines: DataFrame,
        pairs: DataFrame,
        kernel: Callable[[Tile], pa.Table],
        columns: Sequence[str],
        num_tasks: int,
    ) -> DataFrame:
        prefix, num_tasks = self._prefix, max(1, min(num_tasks, MAX_TASKS))
        # Tile IDs are consecutive, so assign them round-robin. Hash partitioning would load tasks unevenly.
        task_id = (
            pmod(col("tile") + col("share"), lit(num_tasks)).cast("int").alias("task")
        )
        left, right = (
            df.select(task_id, "tile", "share", *cols)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "tile", "share")
            for df, cols in (
                (lines, [*prefix, "basket", "item", "side"]),
                (pairs, [*self._pair, "baskets"]),
            )
        )
        return left.cogroup(right).applyInArrow(
            lambda tile_lines, tile_pairs: kernel(Tile(tile_lines, tile_pairs, prefix)),
            _bigint_schema(columns),
        )


def _bigint_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in columns)


def _plan_tiles(
    lines: DataFrame, pair_counts: DataFrame, basket: list[str]
) -> DataFrame:
    """Compute the number of ``blocks`` and ``tiles`` and the ``first_tile`` ID for each bucket.

    With b blocks, a tile receives 2 / b^2 of all pairs. It needs about one line item per pair, capped at
    the 2 / b of all line items that fall in its blocks. The largest basket is masked, so it adds no pairs.
    """
    workload_df = union_all(
        [lines.groupBy("bucket", *basket).agg(F.count("*").alias("size")), pair_counts]
    )
    sum_squares = F.sum(F.pow("size", 2))
    max_square = F.max(F.pow("size", 2))
    required_blocks = greatest(
        least(2 * F.sum("size") / ROWS_PER_TILE, sqrt(2 * sum_squares / ROWS_PER_TILE)),
        sqrt(2 * F.count("partner") / ROWS_PER_TILE),
        sqrt((sum_squares - max_square) / PAIRS_PER_TILE),
        lit(1),
    )
    block_counts = workload_df.groupBy("bucket").agg(
        floor(required_blocks).alias("blocks")
    )
    tile_counts = block_counts.withColumn("tiles", expr("blocks * (blocks + 1) div 2"))
    cumulative_df = with_running_total(tile_counts, ["bucket"], "tiles")
    return cumulative_df.selectExpr(
        *tile_counts.columns, "running_total - tiles AS first_tile"
    )


def _block(item: str) -> Column:
    return pmod(F.hash(item), "blocks")


def _tile_id(block: Column | str, other_block: Column | str) -> Column:
    low = least(block, other_block)
    high = greatest(block, other_block)
    return (col("first_tile") + shiftright(high * (high + 1), 1) + low).alias("tile")


def _replicate_by_block_pair(lines: DataFrame, basket: list[str]) -> DataFrame:
    """Replicate each line item once per ``other_block`` that contains another item from the same basket."""
    lines = lines.withColumn("block", _block("item"))
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    multi_block_df = lines.filter("blocks > 1")
    block_sizes = materialize(
        multi_block_df.groupBy(*basket, "block")
        .count()
        .toDF(*basket, "other_block", "other_lines")
    )
    replicated_df = join_dimension(
        multi_block_df.repartition(parallelism, *basket, "item"),
        block_sizes,
        basket,
        "inner",
    )
    assigned_dfs = [
        lines.filter("blocks = 1").withColumn("other_block", col("block")),
        replicated_df.filter("other_block != block OR other_lines > 1"),
    ]
    return union_all(assigned_dfs).withColumn(
        "side", signum(col("block") - col("other_block")).cast("int")
    )
