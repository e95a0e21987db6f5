"""K-means centroid initialization for all groups and all values of k in a single scan.

Each point is sampled independently, with a probability that grows with its squared distance from the group mean, as
in a heavily oversampled round of k-means||. With inverse-probability weights, the sample approximates the group
(a lightweight coreset, Bachem et al. 2018). The sample is small regardless of group size, so a single task can
cluster it, and few iterations over the full data are needed afterwards.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the expected sample size per group.
OVERSAMPLING = 4096
_NUM_RESTARTS = 4
_MAX_ITERATIONS = 100
_COST_TOLERANCE = 1e-4


def with_sampling_probabilities(
    points: DataFrame,
    key: Sequence[str],
    z_scores: Sequence[Column],
    size: Column,
    seed: int,
) -> DataFrame:
    """Add each point's group ``size``, sampling probability (``chance``) and seeded uniform random value (``luck``).

    ``z_scores`` are the point's coordinates standardized within its group, and ``key`` uniquely identifies a row.
    """
    mean_squared_z = sum(z_score * z_score for z_score in z_scores) / len(z_scores)
    probability = F.least(OVERSAMPLING * (1 + mean_squared_z) / 2 / size, F.lit(1.0))
    random_value = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(2**52)) / 2**52
    return points.withColumns(
        {"size": size.cast("bigint"), "chance": probability, "luck": random_value}
    )


def init_centroids_by_oversampling(
    points: DataFrame, group: Sequence[str], k_values: Sequence[int], seed: int
) -> DataFrame:
    """Return the group ``size`` and initial ``centres`` for each group and each ``k`` in ``k_values``.

    ``points`` must come from ``with_sampling_probabilities``. Centroids are sorted by their last coordinate, and
    there are fewer than ``k`` if the sample has too few distinct points.
    """
    group_keys = [*group, "size"]

    def cluster_sample(table: pa.Table) -> pa.Table:
        sample = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        order = np.lexsort(sample.T)
        sample, weights = sample[order], 1 / table["chance"].to_numpy()[order]
        initial_centres = [
            fit_local_kmeans(sample, weights, k, seed).tolist() for k in k_values
        ]
        key_table = (
            table.select(group_keys)
            .take([0] * len(k_values))
            .append_column("k", pa.array(k_values, pa.int32()))
        )
        return key_table.append_column("centres", pa.array(initial_centres))

    schema = StructType(
        [
            *points.select(*group_keys).schema,
            *StructType.fromDDL("k int, centres array<array<double>>"),
        ]
    )
    sampled_df = points.filter(F.col("luck") < F.col("chance")).select(
        *group_keys, "point", "chance"
    )
    return sampled_df.groupBy(*group_keys).applyInArrow(cluster_sample, schema)


def fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means from several k-means++ initializations and return the lowest-cost centroids."""
    rng = np.random.default_rng([seed % 2**64, k])
    fits = (
        _run_lloyd(points, weights, _init_kmeans_plus_plus(points, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    )
    _, centres = min(fits, key=lambda fit: fit[0])
    return centres[np.argsort(centres[:, -1], kind="stable")]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centre_indices]
        ).min(axis=0)
    return points[centre_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        distances = _squared_distances(points, centres)
        labels, previous_cost, cost = (
            distances.argmin(axis=0),
            cost,
            weights @ distances.min(axis=0),
        )
        # Averaging offsets is exact for identical points and leaves the centroid of an empty cluster unchanged.
        offset_sums = [
            np.bincount(labels, weights * offsets, len(centres))
            for offsets in (points - centres[labels]).T
        ]
        centres = (
            centres
            + (
                offset_sums / np.maximum(np.bincount(labels, weights, len(centres)), 1)
            ).T
        )
        if cost >= (1 - _COST_TOLERANCE) * previous_cost:
            break
    return cost, centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (point_coords - centre_coords[:, None]) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T, strict=True)
    )
