"""K-means clustering on a numeric array column."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, avg, col, lit, posexplode, sqrt, zip_with

from skerry.functions.aggregates import collect_ordered
from skerry.session import cached

NUM_FITS = 3
MAX_FIT_ATTEMPTS = 20


def assign_clusters(df: DataFrame, vector_col: str, num_clusters: int) -> DataFrame:
    """Add a zero-based ``cluster`` ID, using the lowest-cost of up to ``NUM_FITS`` models with no empty clusters."""
    k = df.select(vector_col).distinct().limit(num_clusters).count()
    if k < 2:
        return df.withColumn("cluster", lit(0))
    features_df = df.withColumn("features", array_to_vector(col(vector_col)))
    with cached(features_df):
        kmeans = KMeans(predictionCol="cluster", k=k, maxIter=50, tol=1e-5)
        models = (
            kmeans.setSeed(seed).fit(features_df) for seed in range(MAX_FIT_ATTEMPTS)
        )
        valid_models = (
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == k
        )
        best_model = min(
            islice(valid_models, NUM_FITS),
            key=lambda model: model.summary.trainingCost,
            default=None,
        )
    if best_model is None:
        raise RuntimeError(f"None of {MAX_FIT_ATTEMPTS} starts gave {k} clusters")
    return best_model.transform(features_df).drop("features")


def cluster_means(df: DataFrame, vector_col: str) -> DataFrame:
    """Return the centroid of each ``cluster`` as a ``mean`` vector."""
    return (
        df.select("cluster", posexplode(vector_col).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("cluster")
        .agg(collect_ordered("axis", "value").alias("mean"))
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two array columns."""
    return aggregate(
        zip_with(left, right, lambda a, b: (a - b) ** 2),
        lit(0.0),
        lambda acc, x: acc + x,
        sqrt,
    )
