"""K-means clustering of customers on recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.customers.activity import compute_customer_activity
from tillwise.orders import filter_dated_sales
from tillwise.session import run_concurrently
from tillwise.sources.workspace import materialize

FEATURES = ("recency_z", "frequency_z", "monetary_z")


def _build_standardized_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's RFM features as z-scores.

    Frequency and spend are log-transformed so that a few very large accounts do not form their own
    clusters.
    """
    spend = F.greatest("total_spent", F.lit(0))
    feature_exprs = (F.col("days_since_order"), F.ln("total_orders"), F.log1p(spend))
    activity = compute_customer_activity(filter_dated_sales(orders), as_of)
    raw_features = materialize(
        activity.select("customer_id", *feature_exprs).toDF("customer_id", *FEATURES)
    )
    stats = raw_features.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in FEATURES)
    ).first()
    return raw_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
        }
    )


def cluster_customers(
    orders: DataFrame, as_of: date, seed: int, num_clusters: int = 7, num_runs: int = 3
) -> DataFrame:
    """Return each buyer's standardized features and ``cluster`` from the lowest-cost k-means run."""
    features = _build_standardized_features(orders, as_of)
    if features.isEmpty():
        return features.withColumn("cluster", F.lit(0))
    vectors = features.withColumn("features", array_to_vector(F.array(*FEATURES)))
    k_means = partial(
        KMeans, k=num_clusters, predictionCol="cluster", maxIter=30, tol=0.01
    )
    runs = {
        str(n): partial(k_means(seed=seed + n).fit, vectors) for n in range(num_runs)
    }
    models = run_concurrently(orders.sparkSession, runs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
