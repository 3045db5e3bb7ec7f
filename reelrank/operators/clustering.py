"""K-means clustering of movie vectors with Spark ML."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count

from reelrank.functions.vectors import distance, norm, scale_vector
from reelrank.operators.matrices import to_lists, to_matrix
from reelrank.operators.similarity import filter_nonzero_vectors
from reelrank.session import cached, materialize

_VECTORS_PER_TASK = 50_000
_MIN_TASKS = 4
_SCORES_PER_STEP = 1 << 22


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale non-zero vectors (id, features) to unit length."""
    return vectors.select(
        "id", scale_vector("features", 1 / norm("features")).alias("features")
    )


def mean_features() -> Column:
    """Return an aggregate expression for the element-wise mean of `features`."""
    return vector_to_array(Summarizer.mean(array_to_vector("features")))


def find_nearest_centers(vectors: DataFrame, centers: np.ndarray, n: int) -> Column:
    """Return the indices of the `n` centers nearest to `features`, nearest first. Expects a small set of centers."""
    broadcast_centers = vectors.sparkSession.sparkContext.broadcast(centers)

    @arrow_udf("array<int>")
    def nearest(features: pa.Array) -> pa.Array:
        points = to_matrix(features)
        center_matrix = broadcast_centers.value
        half_squared_norms = np.square(center_matrix).sum(axis=1) / 2
        chunks = np.array_split(
            points, ceil(len(points) * len(center_matrix) / _SCORES_PER_STEP)
        )
        return to_lists(
            np.vstack(
                [
                    _smallest_n_indices(half_squared_norms - chunk @ center_matrix.T, n)
                    for chunk in chunks
                ]
            )
        )

    return nearest("features")


def _smallest_n_indices(costs: np.ndarray, n: int) -> np.ndarray:
    indices = np.argpartition(costs, n - 1, axis=1)[:, :n]
    order = np.argsort(np.take_along_axis(costs, indices, axis=1), axis=1)
    return np.take_along_axis(indices, order, axis=1).astype(np.int32)


def cluster_movies(
    movie_vectors: DataFrame, k: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Group movies into `k` clusters. Return assignments (mid, cluster, distance) and centers (cluster, size, center).

    A cluster's id is its smallest `mid`, and its center is the mean of its members' unit vectors.
    """
    with cached(normalize_vectors(filter_nonzero_vectors(movie_vectors))) as points:
        centers = _fit_centers(points, KMeans(k=k, seed=seed, maxIter=100, tol=0.01))
        assignments = materialize(
            points.withColumn("label", find_nearest_centers(points, centers, 1)[0])
        )
    cluster_stats = materialize(
        assignments.groupBy("label").agg(
            F.min("id").alias("cluster"),
            count("*").alias("size"),
            mean_features().alias("center"),
        )
    )
    with_centers = assignments.join(broadcast(cluster_stats), "label")
    distances = with_centers.select(
        col("id").alias("mid"),
        "cluster",
        distance("features", "center").alias("distance"),
    )
    return distances, cluster_stats.drop("label")


def _fit_centers(vectors: DataFrame, kmeans: KMeans) -> np.ndarray:
    """Fit the centers on deterministically ordered rows, because the seeded initialization depends on row order."""
    n_vectors = vectors.count()
    if not n_vectors:
        return np.empty((0, 0))
    n_partitions = max(_MIN_TASKS, ceil(n_vectors / _VECTORS_PER_TASK))
    ordered = vectors.repartition(n_partitions, "id").sortWithinPartitions("id")
    with cached(
        ordered.select(array_to_vector("features").alias("features"))
    ) as points:
        return np.array(kmeans.fit(points).clusterCenters())
