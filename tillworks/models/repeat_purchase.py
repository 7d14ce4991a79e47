"""Predict repeat-purchase probability with logistic regression on each customer's purchase history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, exp, expr, when

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import days_between
from tillworks.models.holdout import get_cutoff_date
from tillworks.plans.customers.retention import get_purchase_days
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_tables

HORIZON_DAYS = 90

_FEATURES = (
    "recency / 365",
    "log1p(recency)",
    "ln(active_days)",
    "log1p(recent_days)",
    "log1p(tenure)",
    # Expected number of purchases since the last one, given the customer's historical purchase rate.
    "log1p(recency * (active_days - 1) / (tenure - recency + 30))",
    "log1p(greatest(membership, 0))",
)


def predict_repeat_purchase(
    history: DataFrame, customers: DataFrame, as_of_date: Column, horizon: int
) -> DataFrame:
    """Predict each customer's ``probability`` of buying within ``horizon`` days of ``as_of_date``.

    ``history`` contains purchase days up to ``as_of_date``. The model is trained on a snapshot from one
    horizon earlier, for which the labels are already known.
    """
    snapshot = _build_feature_snapshot(
        history, customers, date_sub(as_of_date, horizon), horizon
    )
    train_df = checkpoint(
        snapshot.select(
            "label", array_to_vector(array(*map(expr, _FEATURES))).alias("features")
        )
    )
    scoring_df = _build_feature_snapshot(history, customers, as_of_date, horizon)
    total_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        # A model cannot be fitted on a single class, so fall back to ranking customers by recency.
        return scoring_df.select(
            "customer_id",
            (horizon / (horizon + 1 + col("recency"))).alias("probability"),
        )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(train_df)
    # Round the coefficients to remove noise caused by floating-point summation order.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    log_odds = (
        sum(expr(feature) * weight for feature, weight in zip(_FEATURES, weights))
        + intercept
    )
    return scoring_df.select(
        "customer_id", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _build_feature_snapshot(
    history: DataFrame, customers: DataFrame, as_of_date: Column, horizon: int
) -> DataFrame:
    """Build features as of ``as_of_date`` for existing buyers, labelled with whether they bought after that date."""
    age_days = days_between(as_of_date, "day")
    observed_age_days = when(age_days >= 0, age_days)
    agg_exprs = alias_columns(
        recency=F.min(observed_age_days),
        tenure=F.max(observed_age_days),
        active_days=count(observed_age_days),
        recent_days=count_if(observed_age_days < horizon),
        label=F.max(age_days < 0).cast("double"),
    )
    memberships = customers.select(
        "customer_id", days_between(as_of_date, "signup_date").alias("membership")
    )
    buyers = history.groupBy("customer_id").agg(*agg_exprs).filter("active_days > 0")
    return buyers.join(memberships, "customer_id", "left")


def backtest(
    transactions: DataFrame, customers: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return predictions as of ``horizon`` days before the last purchase, joined with the actual outcomes."""
    purchase_days = checkpoint(get_purchase_days(transactions))
    cutoff = get_cutoff_date(purchase_days, "day", horizon)
    predictions = predict_repeat_purchase(
        purchase_days.filter(col("day") <= cutoff), customers, cutoff, horizon
    )
    outcomes = purchase_days.groupBy("customer_id").agg(
        (F.max("day") > cutoff).alias("bought_again")
    )
    return outcomes.join(predictions, "customer_id")


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict which customers will buy again, using the most recent days as a holdout."""
    return backtest(
        *read_tables(spark, data_dir, "shop_transactions", "shop_customers"), horizon
    )
