"""Estimate a retail order's profit from its sales amount and the margins of similar orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, signum, when

from tillworks.functions.columns import ColumnLike, as_column, alias_columns
from tillworks.functions.dates import month_end
from tillworks.functions.numeric import finite, zero_if_null, safe_ratio
from tillworks.functions.text import plain_label
from tillworks.operators.aggregates import group_sum
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_table

# Prior weights, in orders, for shrinking each group's margin toward that of its parent group.
SUB_CATEGORY_PRIOR_ORDERS = 2
REGION_PRIOR_ORDERS = 200

_SUM_COLUMNS = ["orders", "sales", "earned"]
_GROUP_KEYS = ["kind", "place"]


def assign_data_split(orders: DataFrame) -> DataFrame:
    """Keep orders with a sales amount, labelled "fill" if profit is null, "test" in the latest month, else "train"."""
    in_latest_month = (
        month_end("order_date") == orders.agg(month_end(F.max("order_date"))).scalar()
    )
    split_label = (
        when(isnull("profit"), "fill").when(in_latest_month, "test").otherwise("train")
    )
    valid_orders = orders.filter(finite("sales_amount").isNotNull())
    return valid_orders.withColumn("profit", finite("profit")).withColumn(
        "usage", split_label
    )


def predict_profit(train_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_profit`` to ``orders``: the sales amount times a margin learned from ``train_orders``.

    Margins are smoothed hierarchically (global, then sub-category, then region), weighted by order count.
    Labels are normalized so spelling variants share a margin, and unseen labels fall back to the parent margin.
    """
    group_cols = {
        "kind": plain_label("sub_category"),
        "place": plain_label("region_name"),
    }
    # Flip the sign of refunds so they contribute to margins like the sales they reverse.
    aggs = alias_columns(
        orders=count("*"),
        sales=F.sum(F.abs("sales_amount")),
        earned=F.sum(signum("sales_amount") * col("profit")),
    )
    group_totals = materialize(
        train_orders.groupBy(*alias_columns(**group_cols)).agg(*aggs)
    )
    global_margin = lit(
        group_totals.agg(
            zero_if_null(safe_ratio(F.sum("earned"), F.sum("sales")))
        ).first()[0]
    )
    by_sub_category = group_sum(group_totals, ["kind"], _SUM_COLUMNS).select(
        "kind",
        _smoothed_margin(global_margin, SUB_CATEGORY_PRIOR_ORDERS).alias("kind_margin"),
    )
    by_region = join_dimension(group_totals, by_sub_category, "kind", "inner").select(
        *_GROUP_KEYS,
        _smoothed_margin("kind_margin", REGION_PRIOR_ORDERS).alias("place_margin")
    )
    with_margins = join_dimension(
        join_dimension(orders.withColumns(group_cols), by_sub_category, "kind"),
        materialize(by_region),
        _GROUP_KEYS,
    )
    margin = coalesce("place_margin", "kind_margin", global_margin)
    return with_margins.select(
        *orders.columns,
        zero_if_null(finite(col("sales_amount") * margin)).alias("predicted_profit")
    )


def _smoothed_margin(parent_margin: ColumnLike, prior_orders: int) -> Column:
    prior = as_column(parent_margin)
    weight = col("orders") / (col("orders") + prior_orders)
    return prior + zero_if_null(weight * (safe_ratio("earned", "sales") - prior))


def retail_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every order's profit, holding out the latest month as the test set."""
    orders = assign_data_split(read_table(spark, data_dir, "retail_orders"))
    predictions = predict_profit(orders.filter(col("usage") == "train"), orders)
    return predictions.select("row_no", "usage", "profit", "predicted_profit")
