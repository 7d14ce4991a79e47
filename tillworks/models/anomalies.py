"""Transaction anomaly scores against product and customer baselines, with the main reason for each score.

All signals are expressed in standard deviations. Baselines are computed from sums alone, so hot keys such as
best-sellers or very active customers cost no more than others. Each transaction is excluded from its own
baseline (leave-one-out), and baselines with little history are shrunk toward the global statistics.

Transactions are shuffled three times: by ID, customer and product. Signals are computed right after each
baseline is joined, so its sums are never carried through the next shuffle.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from tillworks.functions.columns import alias_columns, named_struct
from tillworks.functions.dates import days_between
from tillworks.functions.numeric import finite, zero_if_null, safe_ratio
from tillworks.operators.cleaning import dedup_last
from tillworks.operators.joins import join_dimension, materialize_if_shuffled
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_tables

REVIEW_THRESHOLD = 6.0
# Weight of the global prior in each product or customer baseline, in rows.
PRIOR_ROWS = 5
# Floor on a log feature's standard deviation, so tiny deviations from a fixed price aren't flagged.
MIN_STDDEV = 0.05
# Fixed signal values for rule-based checks, which have no z-score.
MISSING_VALUE_SIGNAL = 3.0
BEFORE_SIGNUP_SIGNAL = 2.0

# Maps each signal to its feature and the grouping key of its baseline.
_Z_SCORE_SIGNALS = {
    "price_signal": ("log_markup", "product_id"),
    "quantity_signal": ("log_quantity", "product_id"),
    "spend_signal": ("log_amount", "customer_id"),
}


def score_anomalies(
    transactions: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the latest version of each transaction with its signals, combined ``score`` and main ``reason``.

    * ``price_signal``: z-score of the unit price against the product's baseline.
    * ``quantity_signal``: z-score of the quantity against the product's baseline.
    * ``spend_signal``: z-score of the amount against the customer's baseline.
    * ``record_signal``: a missing amount or quantity, or a purchase before the customer signed up.
    """
    columns = (
        "transaction_id",
        "batch_no",
        "customer_id",
        "product_id",
        "quantity",
        "amount",
        "ts",
    )
    # Use zstd: IDs make up most of the table, and the default codec compresses random strings poorly.
    latest = materialize(
        dedup_last(transactions.select(*columns), "transaction_id", "batch_no"),
        compression="zstd",
    )
    prices = products.select("product_id", "price")
    facts = latest.select("customer_id", "product_id", "quantity", "amount")
    features = materialize_if_shuffled(
        join_dimension(facts, prices, "product_id"), prices
    ).withColumns(_log_features())
    moments = {
        name: named_struct(mean=avg(name), variance=var_pop(name))
        for name in _log_features()
    }
    priors = features.agg(*alias_columns(**moments)).first()

    def add_z_scores(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
        group_stats = materialize(
            _aggregate_group_stats(features, key).join(dimension, key, "left")
        )
        z_scores = {
            name: _z_score(feature, priors[feature])
            for name, (feature, by) in _Z_SCORE_SIGNALS.items()
            if by == key
        }
        return join_dimension(
            df, group_stats, key, count_on=latest, growing=True
        ).withColumns(z_scores)

    record_signal = (
        when(finite("amount").isNull() | isnull("quantity"), MISSING_VALUE_SIGNAL)
        .when(days_between("ts", "signup_date") < 0, BEFORE_SIGNUP_SIGNAL)
        .otherwise(0.0)
    )
    customer_scored = add_z_scores(
        latest, "customer_id", customers.select("customer_id", "signup_date")
    )
    scored = add_z_scores(
        customer_scored.withColumn("record_signal", record_signal), "product_id", prices
    )
    signals = [*_Z_SCORE_SIGNALS, "record_signal"]
    top_signal = greatest(
        *(
            named_struct(size=F.abs(name), reason=lit(name.removesuffix("_signal")))
            for name in signals
        )
    )
    return (
        scored.select(*columns, *signals)
        .withColumns(
            {
                "score": sqrt(sum(F.pow(name, 2) for name in signals)),
                "reason": top_signal["reason"],
            }
        )
        .withColumn("needs_review", col("score") >= REVIEW_THRESHOLD)
    )


def _log_features() -> dict[str, Column]:
    """Build log markup, quantity and amount features from absolute values, so refunds are scored like sales."""
    amount = F.abs(finite("amount"))
    quantity = F.abs(col("quantity").cast("int"))
    return {
        "log_markup": log(safe_ratio(amount, quantity * finite("price"))),
        "log_quantity": log(quantity),
        "log_amount": log(amount),
    }


def _aggregate_group_stats(features: DataFrame, key: str) -> DataFrame:
    sums = {
        f"{feature}_sums": named_struct(
            rows=count(feature), total=F.sum(feature), squares=F.sum(F.pow(feature, 2))
        )
        for feature, group_key in _Z_SCORE_SIGNALS.values()
        if group_key == key
    }
    return features.groupBy(key).agg(*alias_columns(**sums))


def _z_score(feature: str, prior: Row) -> Column:
    value = _log_features()[feature]
    sums = col(f"{feature}_sums")
    baseline_count = zero_if_null(sums["rows"] - 1)
    total = zero_if_null(sums["total"] - value)
    sum_squares = zero_if_null(sums["squares"] - value * value)
    mean = (total + PRIOR_ROWS * (prior.mean or 0.0)) / (baseline_count + PRIOR_ROWS)
    sum_squared_deviations = sum_squares - zero_if_null(
        safe_ratio(total * total, baseline_count)
    )
    variance = (sum_squared_deviations + PRIOR_ROWS * (prior.variance or 0.0)) / (
        baseline_count + PRIOR_ROWS
    )
    return zero_if_null((value - mean) / sqrt(greatest(variance, lit(MIN_STDDEV**2))))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction to prioritize outliers for review."""
    return score_anomalies(
        *read_tables(
            spark, data_dir, "shop_transactions", "shop_products", "shop_customers"
        )
    )
