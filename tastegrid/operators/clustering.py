"""K-means clustering of a vector table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tastegrid.functions.vectors import is_valid_vector
from tastegrid.kernels import arrow, geometry
from tastegrid.model import RANK, Side
from tastegrid.plans.centres import lloyd_pass
from tastegrid.plans.sizing import bounded_sample
from tastegrid.plans.tasks import apply_to_batches
from tastegrid.session import create_local_df

# The initial centroids come from the best of a few k-means runs on a sample of bounded size.
SAMPLE_PER_CLUSTER = 1000
SAMPLE_RESTARTS = 3
SAMPLE_ITERATIONS = 20


def cluster_vectors(
    vectors: DataFrame,
    side: Side,
    n_clusters: int,
    rank: int = RANK,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> DataFrame:
    """Assign each id with a valid vector to a ``cluster`` and compute its ``distance`` from the cluster mean.

    Runs Lloyd's algorithm on the full table until at most a ``tolerance`` fraction of the ids is closer to another
    cluster's mean, and raises ``ArithmeticError`` if it does not converge within ``max_passes``. An empty cluster is
    reinitialised at the vector farthest from all centroids. Initialisation depends only on the ids and vectors, not on
    row order or partitioning, so the result is deterministic.
    """
    schema = f"{side.key} bigint, cluster int, distance double"
    valid_vectors = vectors.filter(is_valid_vector("features", rank)).select(
        side.key, "features"
    )
    n_vectors = valid_vectors.count()
    if not n_vectors:
        return create_local_df(vectors.sparkSession, [], schema)

    initial_centroids = _init_centroids(
        valid_vectors, side.key, n_vectors, n_clusters, rank
    )
    centroids, means = refine_centroids(
        valid_vectors, initial_centroids, tolerance * n_vectors, max_passes
    )

    def assign_clusters(batch: pa.RecordBatch) -> pa.Table:
        features = arrow.column_to_matrix(batch, "features", rank)
        clusters = geometry.nearest(features, centroids)
        return pa.table(
            {
                side.key: batch[0],
                "cluster": clusters,
                "distance": geometry.lengths(features - means[clusters]),
            }
        )

    return apply_to_batches(valid_vectors, assign_clusters, schema)


def refine_centroids(
    valid_vectors: DataFrame, centroids: np.ndarray, max_moves: float, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids with no empty clusters, and their cluster means, which would reassign at most ``max_moves`` vectors."""
    previous_centroids = None
    for _ in range(max_passes):
        means, sizes, n_reassigned = lloyd_pass(
            valid_vectors, centroids, previous_centroids
        )
        if previous_centroids is not None and n_reassigned <= max_moves:
            return previous_centroids, centroids
        previous_centroids = centroids if sizes.all() else None
        for empty_cluster in np.flatnonzero(sizes == 0):
            means[empty_cluster] = _find_farthest_vector(valid_vectors, means)
        centroids = means
    raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")


def _init_centroids(
    valid_vectors: DataFrame, key: str, n_vectors: int, n_clusters: int, rank: int
) -> np.ndarray:
    sample_df = bounded_sample(
        valid_vectors, key, n_vectors, n_clusters * SAMPLE_PER_CLUSTER
    )
    sample = arrow.column_to_matrix(sample_df.toArrow(), "features", rank)
    if len({vector.tobytes() for vector in sample}) < n_clusters:
        distinct_vectors = (
            valid_vectors.select("features")
            .distinct()
            .orderBy("features")
            .limit(n_clusters)
        )
        sample = np.vstack(
            [
                sample,
                arrow.column_to_matrix(distinct_vectors.toArrow(), "features", rank),
            ]
        )
    candidates = [
        geometry.fit_centres(sample, n_clusters, SAMPLE_ITERATIONS, seed)
        for seed in range(SAMPLE_RESTARTS)
    ]
    return min(candidates, key=lambda centroids_and_error: centroids_and_error[1])[0]


def _find_farthest_vector(
    valid_vectors: DataFrame, centroids: np.ndarray
) -> list[float]:
    def find_farthest_in_batch(batch: pa.RecordBatch) -> pa.Table:
        features = arrow.column_to_matrix(batch, "features", centroids.shape[1])
        distances = geometry.lengths(
            features - centroids[geometry.nearest(features, centroids)]
        )
        return pa.table(
            {"gap": [distances.max()], "features": [features[distances.argmax()]]}
        )

    candidates = apply_to_batches(
        valid_vectors, find_farthest_in_batch, "gap double, features array<double>"
    )
    return candidates.agg(F.max(struct("gap", "features"))["features"]).first()[0]
