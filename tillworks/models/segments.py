"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from tillworks.plans.customers.value import compute_rfm_metrics
from tillworks.session import run_concurrently
from tillworks.sources.scratch import checkpoint
from tillworks.sources.tables import read_table

RESTARTS = 3
MAX_ITERATIONS = 40

_FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "ln(active_days)",
    "spend": "log1p(greatest(revenue_cents, 0) / 100)",
}


def segment_customers(
    rfm_metrics: DataFrame, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add each customer's ``segment``, numbered from 0 in ascending order of spend.

    Features are standardized, and k-means runs on the distinct feature vectors, weighted by customer count.
    Fewer segments are returned if there are fewer distinct vectors than ``segments``.
    """
    scaled_df = _with_scaled_features(rfm_metrics)
    centroids = sorted(
        _fit_centroids(scaled_df, segments, seed), key=lambda centroid: centroid[-1]
    )
    return scaled_df.select(
        *rfm_metrics.columns, _nearest_centroid(centroids).alias("segment")
    )


def _with_scaled_features(rfm_metrics: DataFrame) -> DataFrame:
    features = rfm_metrics.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
    stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    return features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(_FEATURES, stats)
        }
    )


def _fit_centroids(scaled_df: DataFrame, segments: int, seed: int) -> list[list[float]]:
    weighted_df = scaled_df.groupBy(*_FEATURES).agg(count("*").alias("weight"))
    points = checkpoint(
        weighted_df.select(
            array_to_vector(array(*_FEATURES)).alias("features"), "weight"
        )
    )
    # Spark's k-means cannot run on a single point. After standardization, that point is the origin.
    if points.count() < 2:
        return [[0.0] * len(_FEATURES)]

    # Use more initialization steps than the default so that tight, outlying clusters get their own centroids.
    params = {
        "k": segments,
        "weightCol": "weight",
        "initSteps": 5,
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-6,
    }
    estimators = [KMeans(seed=seed + restart, **params) for restart in range(RESTARTS)]
    models = run_concurrently(
        scaled_df.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((col(name) - value) ** 2 for name, value in zip(_FEATURES, centroid))

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers with purchases by recency, frequency and spend."""
    return segment_customers(
        compute_rfm_metrics(read_table(spark, data_dir, "shop_transactions")), segments
    )
