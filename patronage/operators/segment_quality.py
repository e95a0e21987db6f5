"""Segmentation diagnostics: elbow curves, silhouette scores and stability across seeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import double_array, double_matrix
from patronage.operators.rfm import MEASURES
from patronage.operators.sampling import DEFAULT_SEED
from patronage.operators.segments import (
    DEFAULT_NUM_SEGMENTS,
    ScaledCustomers,
    Segmentation,
    scaled_point,
    with_segments,
)
from patronage.sources.local import create_local_dataframe


def with_silhouettes(customers: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Add ``segment`` and the squared-Euclidean ``silhouette`` score to the customers the model was fitted on.

    The mean squared distance to a segment's members equals the squared distance to their mean plus their
    variance, which avoids computing pairwise distances.
    """
    clusters = segmentation.clusters
    own_segment = F.col("segment")
    point = scaled_point(segmentation.model.divisors)
    mean_squared_distances = F.zip_with(
        double_matrix(cluster.mean for cluster in clusters),
        double_array(cluster.scatter / cluster.size for cluster in clusters),
        lambda mean, variance: sum(
            ((point[axis] - mean[axis]) ** 2 for axis in range(len(MEASURES))), variance
        ),
    )
    cluster_size = F.get(
        double_array(cluster.size for cluster in clusters), own_segment
    )
    intra_dist = F.try_divide(
        F.get("_to_members", own_segment) * cluster_size, cluster_size - 1
    )
    inter_dist = F.array_min(
        F.filter("_to_members", lambda _, index: index != own_segment)
    )
    silhouette = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    distances_df = segmentation.model.assign(customers).withColumn(
        "_to_members", mean_squared_distances
    )
    return distances_df.withColumn("silhouette", silhouette).drop(
        "distance", "_to_members"
    )


def with_seed_agreement(
    customers: DataFrame, seeds: Sequence[int], k: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Fit one model per seed, then add each customer's ``segments`` and the fraction that agree with their mode."""
    population = ScaledCustomers(customers)
    models = [
        segmentation.model
        for segmentation in population.fit_each([(k, seed) for seed in seeds])
    ]
    votes = F.transform(
        "segments",
        lambda segment: F.size(F.filter("segments", lambda other: other == segment)),
    )
    return with_segments(population.customers, models).withColumn(
        "agreement", F.array_max(votes) / len(seeds)
    )


def cost_curve(customers: DataFrame, max_k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the centroids and cost for each ``k`` from 2 to ``max_k``; ``chosen`` marks the elbow."""
    return build_elbow_table(
        customers.sparkSession, *ScaledCustomers(customers).fit_at_elbow(max_k, seed)
    )


def build_elbow_table(
    spark: SparkSession, chosen_k: int, fits: Mapping[int, Segmentation]
) -> DataFrame:
    rows = [
        (k, segmentation.model.centres, segmentation.cost, k == chosen_k)
        for k, segmentation in fits.items()
    ]
    return create_local_dataframe(
        spark, rows, "k int, centres array<array<double>>, cost double, chosen boolean"
    )
