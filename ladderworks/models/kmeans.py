"""k-means on the full dataset with multiple initializations.

A single run can converge to a poor local minimum, especially when a few outliers need their own cluster. MLlib's
k-means|| is therefore run concurrently with several seeds. The lowest-cost result is refined with Lloyd iterations
until assignments are stable and no cluster that could be filled is empty.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.session import run_concurrently

_NUM_INITS = 6
_SEEDING_PASSES = 3
_MAX_ITERATIONS_PER_INIT = 300


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column with the squared distance to each centre."""
    sums = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centre)
        )
        for centre in centres.tolist()
    )
    return F.expr(f"array({', '.join(sums)})")


def _nearest_cluster(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(features, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _select_initial_centres(
    points: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Return the centres of the run with the lowest training cost."""
    vectors = points.select(array_to_vector(F.array(*features)).alias("features"))

    def fit_kmeans(seed: int) -> tuple[float, np.ndarray]:
        kmeans = KMeans(
            k=max(k, 2),
            initSteps=_SEEDING_PASSES,
            maxIter=_MAX_ITERATIONS_PER_INIT,
            tol=1e-9,
            seed=seed,
        )
        model = kmeans.fit(vectors)
        return model.summary.trainingCost, np.array(model.clusterCenters()[:k])

    runs = run_concurrently(
        points.sparkSession, *(partial(fit_kmeans, seed) for seed in range(_NUM_INITS))
    )
    return min(runs, key=lambda result: result[0])[1]


def _lloyd_step(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    previous_centres: np.ndarray | None,
) -> list[np.ndarray]:
    """Return each non-empty cluster's id, count of newly assigned points, whether all points are equal, and mean."""
    cluster = F.col("cluster")
    has_moved = (
        F.lit(True)
        if previous_centres is None
        else _nearest_cluster(features, previous_centres) != cluster
    )
    assigned = points.withColumn(
        "cluster", _nearest_cluster(features, centres)
    ).withColumn("has_moved", has_moved)
    has_zero_variance = F.min(F.xxhash64(*features)) == F.max(F.xxhash64(*features))
    # If all points are identical, use their value as the mean to avoid rounding error.
    mean = F.array(
        *(
            F.when(has_zero_variance, F.min(name)).otherwise(F.avg(name))
            for name in features
        )
    )
    clusters = (
        assigned.groupBy(cluster)
        .agg(F.count_if("has_moved"), has_zero_variance, mean)
        .collect()
    )
    return [np.array(column) for column in zip(*sorted(clusters))]


def _farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> list[float]:
    return points.agg(
        F.max_by(F.array(*features), F.array_min(_squared_distances(features, centres)))
    ).first()[0]


def with_clusters(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster``, from 1 to ``k``, and the ``distance`` to the mean of that cluster."""
    if points.isEmpty():
        return points.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})
    centres = _select_initial_centres(points, features, k)
    # Once ``previous_centres`` is set, it defines the cluster assignments and ``centres`` holds the cluster means.
    previous_centres = None
    while True:
        cluster_ids, moved_counts, has_zero_variance, means = _lloyd_step(
            points, features, centres, previous_centres
        )
        can_split = len(cluster_ids) < k and not has_zero_variance.all()
        if not moved_counts.any() and not can_split:
            break
        previous_centres = centres[cluster_ids - 1]
        centres = means
        if can_split:
            previous_centres = None
            centres = np.vstack([means, _farthest_point(points, features, means)])
    distance = F.sqrt(
        F.element_at(_squared_distances(features, centres), F.col("cluster"))
    )
    return points.withColumn(
        "cluster", _nearest_cluster(features, previous_centres)
    ).withColumn("distance", distance)
