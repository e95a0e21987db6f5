"""Customer segmentation using k-means on scaled recency, frequency and monetary value."""

import functools
import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from importlib import resources
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import double_matrix
from patronage.operators import kmeans, rfm
from patronage.operators.joins import lookup_join
from patronage.operators.kmeans import Cluster, Point
from patronage.operators.kmeans_start import with_sampling_probabilities
from patronage.operators.rfm import MEASURES
from patronage.operators.sampling import DEFAULT_SEED
from patronage.sources import filesystem
from patronage.workspace import cached, run_concurrently, materialize

DEFAULT_NUM_SEGMENTS = 3

# Use small partitions until a fit reaches the target task count, then add partitions only to bound memory use.
_MIN_POINTS_PER_TASK = 50_000
_MAX_POINTS_PER_TASK = 2_000_000
_TARGET_TASKS = 200
# Unique key of an RFM table.
_KEY = ("customer_id", "recency")


def scaled_point(divisors: Sequence[float]) -> Column:
    """Return an array of the RFM measures scaled by ``divisors``, without centring. A zero divisor yields 0."""
    values = (
        F.col(measure).cast("double") / float(divisor) if divisor else F.lit(0.0)
        for measure, divisor in zip(MEASURES, divisors, strict=True)
    )
    return F.array(*values)


@dataclass(frozen=True)
class SegmentModel:
    """Scaling divisors for the RFM measures and segment centroids in the scaled space."""

    divisors: Point
    centres: tuple[Point, ...]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as ``segment`` and the ``distance`` to it. Ties go to the lowest index."""
        points = customers.withColumns(
            {
                "point": scaled_point(self.divisors),
                "centres": double_matrix(self.centres),
            }
        )
        assigned_df = kmeans.with_nearest_centroid(
            points, max(1, len(self.centres)), len(MEASURES)
        )
        return assigned_df.withColumn("distance", F.sqrt("squared_distance")).drop(
            "point", "centres", "squared_distance"
        )

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        model = cls(tuple(data["divisors"]), tuple(map(tuple, data["centres"])))
        if any(
            len(point) != len(MEASURES) for point in (model.divisors, *model.centres)
        ):
            raise ValueError(
                f"Divisors and centres need one number for each of {MEASURES}"
            )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_dict(json.loads(filesystem.read_text(spark, path)))

    @classmethod
    def standard(cls) -> Self:
        """Load the bundled model, whose segments are lapsed, recent and heavy buyers."""
        return cls.from_dict(
            json.loads(
                (
                    resources.files("patronage") / "models/standard_segments.json"
                ).read_text()
            )
        )


@dataclass(frozen=True)
class Segmentation:
    """A fitted model and its cluster statistics. Segments are numbered by ascending mean monetary value."""

    model: SegmentModel
    clusters: tuple[Cluster, ...]

    @property
    def cost(self) -> float:
        """Sum of squared distances from each customer to the nearest centroid."""
        return math.fsum(cluster.cost for cluster in self.clusters)


class ScaledCustomers:
    """Customer RFM measures, materialized once and scaled by their sample standard deviations."""

    def __init__(self, customers: DataFrame, include: Column | None = None):
        """Use only the customers matching ``include``, if given, for scaling and fitting."""
        self.customers = materialize(customers)
        self._members = (
            self.customers if include is None else self.customers.filter(include)
        )
        agg_exprs = (
            F.array(*map(agg_func, MEASURES)) for agg_func in (_stddev_or_zero, _mean)
        )
        self.size, divisors, self._means = self._members.agg(
            F.count("*"), *agg_exprs
        ).first()
        self.divisors = tuple(divisors)

    def fit(
        self, k: int = DEFAULT_NUM_SEGMENTS, seed: int = DEFAULT_SEED
    ) -> Segmentation:
        return self.fit_each([(k, seed)])[0]

    def fit_each(self, settings: Sequence[tuple[int, int]]) -> list[Segmentation]:
        """Fit one model per ``(k, seed)`` pair concurrently, sharing a single cached copy of the points."""
        if not self.size:
            return [self._segmentation([]) for _ in settings]
        with cached(self._points()) as points:
            fit_jobs = [
                functools.partial(kmeans.fit, points, k, len(MEASURES), seed)
                for k, seed in settings
            ]
            return [
                self._segmentation(clusters)
                for clusters in run_concurrently(points.sparkSession, fit_jobs)
            ]

    def fit_each_k(
        self, k_values: Sequence[int], seed: int = DEFAULT_SEED
    ) -> dict[int, Segmentation]:
        """Fit one model for each of ``k_values``, sharing table scans across all fits."""
        if not self.size:
            return {k: self._segmentation([]) for k in k_values}
        point = scaled_point(self.divisors)
        scaled_means = (
            mean / divisor if divisor else 0.0
            for mean, divisor in zip(self._means, self.divisors, strict=True)
        )
        z_scores = [
            point[axis] - scaled_mean for axis, scaled_mean in enumerate(scaled_means)
        ]
        points = with_sampling_probabilities(
            self._members.withColumn("point", point),
            _KEY,
            z_scores,
            F.lit(self.size),
            seed,
        )
        clusters_by_k = kmeans.fit_each_k(points, k_values, len(MEASURES), seed)
        return {
            k: self._segmentation(clusters) for k, clusters in clusters_by_k.items()
        }

    def fit_at_elbow(
        self, max_k: int, seed: int = DEFAULT_SEED
    ) -> tuple[int, dict[int, Segmentation]]:
        """Fit each ``k`` from 2 to ``max_k`` and return the ``k`` selected by ``elbow`` along with all fits."""
        if max_k < 3:
            raise ValueError(
                f"An elbow needs at least two costs, so max_k cannot be {max_k}"
            )
        fits = self.fit_each_k(range(2, max_k + 1), seed)
        return elbow({k: segmentation.cost for k, segmentation in fits.items()}), fits

    def _segmentation(self, clusters: Sequence[Cluster]) -> Segmentation:
        return Segmentation(
            SegmentModel(self.divisors, tuple(cluster.centre for cluster in clusters)),
            tuple(clusters),
        )

    def _points(self) -> DataFrame:
        # MLlib samples initial centroids per partition. Partitioning and sorting by the data alone, regardless
        # of the input files or Spark cluster size, makes a seeded fit reproducible.
        num_partitions = max(
            1,
            min(self.size // _MIN_POINTS_PER_TASK, _TARGET_TASKS),
            self.size // _MAX_POINTS_PER_TASK,
        )
        partitioned_df = self._members.repartition(
            num_partitions, *_KEY
        ).sortWithinPartitions(*_KEY)
        return partitioned_df.select(scaled_point(self.divisors).alias("point"))


def elbow(costs: dict[int, float]) -> int:
    """Select the number of segments by the elbow method, given the costs of consecutive values of ``k``.

    Returns the first ``k`` where moving to ``k + 1`` reduces the cost by less than the previous step did. The
    first reduction is compared with 0. Falls back to the second-largest ``k`` if none qualifies.
    """
    gains = {k: costs[k] - costs[k + 1] for k in sorted(costs)[:-1]}
    return next(
        (k for k, gain in gains.items() if gain < gains.get(k - 1, 0)), max(gains)
    )


def segment(
    customers: DataFrame, k: int = DEFAULT_NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit ``k`` segments and add each customer's ``segment``."""
    population = ScaledCustomers(customers)
    return population.fit(k, seed).model.assign(population.customers).drop("distance")


def with_segments(customers: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Add ``segments``, an array of the customer's segment under each of ``models``."""
    temp_cols = [f"_fit_{index}" for index in range(len(models))]
    for temp_col, model in zip(temp_cols, models, strict=True):
        customers = (
            model.assign(customers)
            .drop("distance")
            .withColumnRenamed("segment", temp_col)
        )
    return customers.withColumn("segments", F.array(*temp_cols)).drop(*temp_cols)


def segment_without_outliers(
    customers: DataFrame, k: int = DEFAULT_NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag the top 1% of customers by frequency or spend as outliers and segment only the rest."""
    is_inlier = ~F.col("is_outlier")
    population = ScaledCustomers(rfm.with_outlier_flag(customers), is_inlier)
    assigned_df = (
        population.fit(k, seed).model.assign(population.customers).drop("distance")
    )
    return assigned_df.withColumn("segment", F.when(is_inlier, F.col("segment")))


def segment_per_group(
    customers: DataFrame,
    group_cols: Sequence[str],
    k: int = DEFAULT_NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Scale and segment each group independently, without collecting a whole group on a single node."""
    customers = materialize(customers)
    group_stats = customers.groupBy(*group_cols).agg(
        F.count("*").alias("_size"),
        *(_mean(measure).alias(f"_mean_{measure}") for measure in MEASURES),
        *(
            _stddev_or_zero(measure).alias(f"_deviation_{measure}")
            for measure in MEASURES
        ),
    )

    def standardise(measure: str) -> Column:
        # Centring shifts all points in a group equally, so it does not affect segment assignments.
        centred = F.col(measure).cast("double") - F.col(f"_mean_{measure}")
        return F.coalesce(F.try_divide(centred, f"_deviation_{measure}"), F.lit(0.0))

    point = F.array(*map(standardise, MEASURES)).alias("point")
    points = materialize(
        lookup_join(customers, group_stats, group_cols).select(
            *customers.columns, point, "_size"
        )
    )
    z_scores = [F.col("point")[axis] for axis in range(len(MEASURES))]
    candidates = with_sampling_probabilities(
        points, _KEY, z_scores, F.col("_size"), seed
    )
    centroids = kmeans.fit_per_group(candidates, group_cols, k, len(MEASURES), seed)
    assigned_df = kmeans.with_nearest_centroid(
        lookup_join(points, centroids, group_cols), k, len(MEASURES)
    )
    return assigned_df.select(*customers.columns, "segment")


def refine_model(
    customers: DataFrame, model: SegmentModel, passes: int
) -> tuple[SegmentModel, list[int]]:
    """Update a model's centroids to fit the current customers, preserving its scaling and segment numbering.

    Returns the updated model and the number of customers in each segment.
    """
    points = materialize(customers.select(scaled_point(model.divisors).alias("point")))
    centroids, sizes = kmeans.refine_centroids(points, model.centres, passes)
    return replace(model, centres=tuple(centroids)), sizes


def _mean(measure: str) -> Column:
    return F.avg(F.col(measure).cast("double"))


def _stddev_or_zero(measure: str) -> Column:
    # Floating-point error can give a constant column a tiny nonzero stddev, scaling it to huge values instead of 0.
    return F.when(F.min(measure) < F.max(measure), F.stddev_samp(measure)).otherwise(
        0.0
    )
