"""K-means clustering of sentiment histograms by shape, such as positive, negative or polarized."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import array_sum
from reelmood.functions.histograms import PROFILE_BINS, histogram_total
from reelmood.schemas import ENTRY_KEY
from reelmood.scratch import materialize_with_size


def cluster_histograms(
    stats: DataFrame,
    k: int = 8,
    min_values: int = 20,
    tolerance: float = 4e-4,
    seed: int = 7,
) -> DataFrame:
    """Cluster groups with at least `min_values` binned values by their normalized histograms.

    Returns `cluster_id` and the Euclidean `distance` to the centroid, recomputed from the final
    assignments. K-means converges when no centroid moves by more than `tolerance`.
    """
    normalized = materialize_with_size(
        stats.select(
            *ENTRY_KEY, "sent_hist", histogram_total("sent_hist").alias("n_values")
        )
        .filter(F.col("n_values") >= min_values)
        .withColumn("shape", F.transform("sent_hist", lambda n: n / F.col("n_values")))
        .drop("sent_hist")
    )
    if normalized.n_rows == 0:
        placeholder_cols = {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        return normalized.frame.drop("shape").withColumns(placeholder_cols)

    points = normalized.frame.withColumn("features", array_to_vector(F.col("shape")))
    kmeans = KMeans(
        k=k, predictionCol="cluster_id", tol=tolerance, maxIter=300, seed=seed
    )
    assignments = kmeans.fit(points).transform(points)
    centroid = F.array(*(F.avg(F.col("shape")[i]) for i in range(PROFILE_BINS.n_bins)))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        *ENTRY_KEY,
        "n_values",
        "cluster_id",
        F.sqrt(array_sum(squared_diffs)).alias("distance")
    )
