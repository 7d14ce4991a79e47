"""FIFO matching of refunds to their original purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from tillworks.operators.aggregates import union_all
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import with_preceding_aggregates
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_table

_MATCH_KEYS = ["customer_id", "product_id"]
_FIFO_ORDER = ["day", "is_refund", "transaction_id"]
# Bin size, in units, for the range join between purchases and refunds. Binning bounds the join fan-out.
_BLOCK_UNITS = 8


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Allocate each refund's ``units`` to earlier purchases with the same customer and product, in FIFO order.

    Unmatched units get a row with a null ``purchase_id``. Purchased units are numbered cumulatively, so each
    purchase and each refund allocation maps to a range. Matches are the overlaps between those ranges.
    """
    latest = dedup_last(transactions, "transaction_id", "batch_no").filter(
        "quantity != 0"
    )
    quantity_exprs = (
        "greatest(bigint(quantity), 0) AS bought",
        "greatest(-bigint(quantity), 0) AS returned",
    )
    columns = (
        "transaction_id",
        *_MATCH_KEYS,
        "date(ts) AS day",
        "quantity < 0 AS is_refund",
        *quantity_exprs,
    )
    line_items = materialize(latest.selectExpr(*columns))
    is_matchable = expr(
        "customer_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL"
    )
    matchable = line_items.filter(is_matchable)
    refund_keys = materialize(
        matchable.filter("is_refund").select(*_MATCH_KEYS).distinct()
    )

    running_totals = {
        "bought_before": (F.sum, "bought"),
        "returned_before": (F.sum, "returned"),
    }
    history = with_preceding_aggregates(
        join_dimension(matchable, refund_keys, _MATCH_KEYS, "left_semi"),
        _FIFO_ORDER,
        running_totals,
        by=_MATCH_KEYS,
    )
    history = materialize(history.fillna(0, list(running_totals)))

    # Cumulative unmatched units equal the running maximum of the excess of refunded over purchased units.
    refunds = history.filter("is_refund").withColumn(
        "excess", expr("returned_before + returned - bought_before")
    )
    refunds = with_preceding_aggregates(
        refunds, _FIFO_ORDER, {"worst": (F.max, "excess")}, by=_MATCH_KEYS
    ).selectExpr(
        *("transaction_id AS refund_id", *_MATCH_KEYS, "day AS refund_day", "returned"),
        "returned_before - greatest(worst, 0) AS taken_from",
        "returned_before + returned - greatest(worst, excess, 0) AS taken_to",
    )
    purchases = history.filter("NOT is_refund").withColumn(
        "bought_to", expr("bought_before + bought")
    )
    matches = (
        refunds.filter("taken_from < taken_to")
        .withColumn("block", _explode_blocks("taken_from", "taken_to"))
        .join(
            purchases.withColumn(
                "block", _explode_blocks("bought_before", "bought_to")
            ),
            [*_MATCH_KEYS, "block"],
        )
        .withColumn("first", greatest("taken_from", "bought_before"))
        .filter(f"block = first div {_BLOCK_UNITS}")
        .selectExpr(
            *("refund_id", "transaction_id AS purchase_id", *_MATCH_KEYS),
            "least(taken_to, bought_to) - first AS units",
            "datediff(refund_day, day) AS days_held",
        )
    )
    unmatched = refunds.selectExpr(
        "refund_id", *_MATCH_KEYS, "returned - (taken_to - taken_from) AS units"
    )
    incomplete = line_items.filter(~is_matchable).selectExpr(
        "transaction_id AS refund_id", *_MATCH_KEYS, "returned AS units"
    )
    return union_all([matches, unmatched, incomplete]).filter("units > 0")


def _explode_blocks(start_col: str, end_col: str) -> Column:
    return expr(
        f"explode(sequence({start_col} div {_BLOCK_UNITS}, ({end_col} - 1) div {_BLOCK_UNITS}))"
    )


def refund_purchase_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to purchases in FIFO order and report any unmatched units."""
    return match_refunds(read_table(spark, data_dir, "shop_transactions"))
