"""Cluster products by seasonality, for inventory planning across the merged product range."""

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from salesweave.errors import require_positive
from salesweave.operators.aggregates import drop_nulls, summarize
from salesweave.operators.concurrency import run_concurrently
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_KEYS
from salesweave.sources.scratch import stage

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 3


def build_seasonal_profiles(sales: DataFrame, min_rows: int = 30) -> DataFrame:
    """Return the share of sales per calendar month for products with at least ``min_rows`` rows."""
    month = F.month("order_date")
    monthly_shares = array(
        *(count_if(month == number) / F.count("*") for number in range(1, 13))
    )
    profiles = summarize(
        drop_nulls(sales, "order_date"),
        PRODUCT_KEYS,
        F.count("*").alias("sales_rows"),
        monthly_shares.alias("profile"),
    )
    return profiles.filter(col("sales_rows") >= min_rows)


def cluster_by_seasonality(
    sales: DataFrame, segments: int = 5, min_rows: int = 30
) -> DataFrame:
    """Assign a ``segment`` to each product with enough sales, using k-means on seasonal profiles.

    Every segment is non-empty, provided there are at least ``segments`` distinct profiles.
    """
    require_positive("segments", segments)
    profiles = stage(build_seasonal_profiles(sales, min_rows))
    num_clusters = profiles.select("profile").distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.select(*PRODUCT_KEYS, "sales_rows", lit(0).alias("segment"))
    features = profiles.withColumn("features", array_to_vector("profile"))
    return (
        _fit_kmeans(features, num_clusters)
        .transform(features)
        .select(*PRODUCT_KEYS, "sales_rows", "segment")
    )


def _fit_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="segment"
        )
        return kmeans.fit(features)

    def has_no_empty_clusters(model: KMeansModel) -> bool:
        return sum(size > 0 for size in model.summary.clusterSizes) == num_clusters

    for first_seed in count(step=_NUM_RESTARTS):
        models = run_concurrently(
            features.sparkSession, fit, range(first_seed, first_seed + _NUM_RESTARTS)
        )
        valid_models = list(filter(has_no_empty_clusters, models.values()))
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)


def run_product_season_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster both companies' products into seasonal segments."""
    return cluster_by_seasonality(get_silver_rows(spark, data_dir), segments)
