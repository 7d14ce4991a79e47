"""Per-product time series of units sold. Each series has one value per day, so it always fits in a single task."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    lit,
    pandas_udf,
    sequence,
    size,
    sort_array,
    to_date,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import days_between
from tillworks.functions.numeric import finite
from tillworks.operators.cleaning import dedup_first
from tillworks.sources.tables import read_table


def observations(sales: DataFrame) -> DataFrame:
    """Return ``product``, ``sale_day`` and ``units`` from the first valid record per product and day."""
    records = sales.select(
        "row_no",
        "product",
        *alias_columns(sale_day=to_date("sale_date"), units=finite("units"))
    )
    return dedup_first(records.dropna(), ["product", "sale_day"], "row_no").drop(
        "row_no"
    )


def interpolate_missing_days(sales: DataFrame) -> DataFrame:
    """Fill missing days between each product's first and last observation by linear interpolation."""
    product_window = Window.partitionBy("product").orderBy("sale_day")
    intervals = observations(sales).withColumns(
        {
            "days": coalesce(
                days_between(lead("sale_day").over(product_window), "sale_day"), lit(1)
            ),
            "rise": lead("units").over(product_window) - col("units"),
        }
    )
    return intervals.withColumn(
        "step", explode(sequence(lit(0), col("days") - 1))
    ).selectExpr(
        "product",
        "date_add(sale_day, step) AS sale_day",
        "IF(step > 0, units + rise * step / days, units) AS units",
        "step > 0 AS filled",
    )


def compute_baseline_units(sales: DataFrame, num_std: float = 3.0) -> DataFrame:
    """Compute each product's mean and standard deviation after sigma clipping until no outliers remain.

    An outlier is more than ``num_std`` standard deviations from the mean of the remaining values. The
    iteration count varies by product, so the loop runs per series after a single shuffle by product.
    """

    def sigma_clip(units: np.ndarray) -> tuple[int, float, float | None]:
        while units[0] != units[-1]:
            mean, std = units.mean(), units.std(ddof=1)
            is_inlier = np.abs(units - mean) <= num_std * std
            if is_inlier.all():
                return len(units), mean, std
            units = units[is_inlier]
        return len(units), units[0], 0.0 if len(units) > 1 else None

    @pandas_udf("kept bigint, mean_units double, std_units double")
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [sigma_clip(units) for units in series],
            columns=["kept", "mean_units", "std_units"],
        )

    if num_std < 1:
        raise ValueError(
            "with fewer than 1 standard deviation, every observation could be removed"
        )
    series = (
        observations(sales)
        .groupBy("product")
        .agg(sort_array(collect_list("units")).alias("units"))
    )
    clipped = series.withColumn("clipped", sigma_clip_udf("units"))
    return clipped.select(
        "product", size("units").cast("bigint").alias("observations"), "clipped.*"
    )


def daily_sales_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each product's time series of daily units."""
    return interpolate_missing_days(read_table(spark, data_dir, "daily_sales"))


def daily_units_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's baseline daily units, excluding outliers."""
    return compute_baseline_units(read_table(spark, data_dir, "daily_sales"))
