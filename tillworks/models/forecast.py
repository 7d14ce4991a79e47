"""Daily unit forecasts based on each product's recent level and multiplicative weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    desc,
    explode,
    first,
    lit,
    median,
    sequence,
    when,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.numeric import finite, zero_if_null, safe_ratio
from tillworks.models.holdout import get_cutoff_date
from tillworks.operators.ordering import top_k_rows
from tillworks.plans.daily.series import observations
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_table

HORIZON_DAYS = 28
# Number of most recent observations used to compute the median level.
LEVEL_OBSERVATIONS = 28
# Weight of the seasonality pooled across all products in each product's weekday factor, in observations.
POOLED_WEIGHT = 3


def fit_forecast(history: DataFrame) -> DataFrame:
    """Fit each product's ``level`` and seven weekday ``factors`` (Monday first), using outlier-robust medians."""
    factors = _compute_weekday_factors(history)
    recent = top_k_rows(
        history, [desc("sale_day")], LEVEL_OBSERVATIONS, by=["product"]
    ).join(factors, "product")
    level = median(safe_ratio("units", col("factors")[F.weekday("sale_day")]))
    return recent.groupBy("product").agg(
        *alias_columns(level=zero_if_null(level), factors=first("factors"))
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    ratio = safe_ratio("units", avg("units").over(Window.partitionBy("product")))
    weekday_stats = checkpoint(
        history.withColumns({"ratio": ratio, "weekday": F.weekday("sale_day")})
        .groupBy("product", "weekday")
        .agg(
            *alias_columns(
                seen=F.count("ratio"), mass=median("ratio") * F.count("ratio")
            )
        )
    )
    pooled = dict(
        weekday_stats.groupBy("weekday")
        .agg(safe_ratio(F.sum("mass"), F.sum("seen")))
        .dropna()
        .collect()
    )

    def smoothed_factor(weekday: int) -> Column:
        weighted_ratio, count = (
            zero_if_null(F.sum(when(col("weekday") == weekday, col(name))))
            for name in ("mass", "seen")
        )
        return (weighted_ratio + POOLED_WEIGHT * pooled.get(weekday, 1.0)) / (
            count + POOLED_WEIGHT
        )

    return weekday_stats.groupBy("product").agg(
        array(*map(smoothed_factor, range(7))).alias("factors")
    )


def predict_daily_units(
    model: DataFrame, start_date: Column, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast ``days`` days from ``start_date``, returning ``product``, ``sale_day`` and ``forecast_units``."""
    horizon = model.withColumn("step", explode(sequence(lit(0), lit(days - 1))))
    units = zero_if_null(finite(col("level") * col("factors")[F.weekday("sale_day")]))
    return horizon.withColumn("sale_day", date_add(start_date, "step")).select(
        "product", "sale_day", units.alias("forecast_units")
    )


def backtest(sales: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last ``days`` days, forecast them from earlier data only, and join the ``actual_units``."""
    observed = checkpoint(observations(sales))
    test_start = get_cutoff_date(observed, "sale_day", days - 1)
    forecasts = predict_daily_units(
        fit_forecast(observed.filter(col("sale_day") < test_start)), test_start, days
    )
    actuals = observed.filter(col("sale_day") >= test_start).withColumnRenamed(
        "units", "actual_units"
    )
    with_actuals = forecasts.join(actuals, ["product", "sale_day"], "left")
    return with_actuals.select("product", "sale_day", "actual_units", "forecast_units")


def daily_units_forecast(
    spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest each product's daily unit forecast on the most recent days."""
    return backtest(read_table(spark, data_dir, "daily_sales"), days)
