"""K-means over a ``point`` column, using MLlib plus custom Lloyd iterations for what MLlib does not support.

MLlib fits one model from a random initialization. It cannot warm-start from given centroids or fit a model per
group or per k in shared scans, and it may stop early or leave a cluster empty. A Lloyd iteration, which assigns
every point and recomputes every cluster mean, is a single aggregation and handles all of these cases.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.functions.literals import double_matrix
from patronage.operators.joins import fits_broadcast, join_on, lookup_join
from patronage.operators.kmeans_start import init_centroids_by_oversampling
from patronage.operators.likelihood import ConvergenceError
from patronage.operators.projection import with_columns_evaluated_once
from patronage.workspace import materialize

Point = tuple[float, ...]

# A fit has converged when no centroid is further from its cluster mean than this fraction of the RMS
# point-to-centroid distance. Another iteration could then lower the cost by at most four times that fraction.
CENTROID_SHIFT_TOLERANCE = 0.002
MAX_PASSES = 300

_MLLIB_TOLERANCE = 5e-4
# A group has also converged once an iteration lowers its cost by less than this fraction.
COST_TOLERANCE = 0.004


@dataclass(frozen=True)
class Cluster:
    """Cluster statistics. ``cost`` is the sum of squared distances to ``centre``, and ``scatter`` that to ``mean``."""

    centre: Point
    mean: Point
    size: int
    cost: float
    scatter: float


def with_nearest_centroid(points: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``, and the ``squared_distance`` to it.

    Each row holds at most ``k`` centroids in ``centres``. Ties go to the lowest index.
    """
    diff_exprs = [
        [f"(point[{axis}] - get(centres, {j})[{axis}])" for axis in range(dimensions)]
        for j in range(k)
    ]
    distances_sql = ", ".join(
        " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diff_exprs
    )
    return (
        points.withColumn("_distances", F.expr(f"array({distances_sql})"))
        .selectExpr(
            "*",
            "CAST(array_position(_distances, array_min(_distances)) - 1 AS int) AS segment",
            "array_min(_distances) AS squared_distance",
        )
        .drop("_distances")
    )


def fit(points: DataFrame, k: int, dimensions: int, seed: int) -> list[Cluster]:
    """Fit k-means to convergence and return ``k`` non-empty clusters, sorted by their last coordinate.

    Returns fewer clusters if there are fewer than ``k`` distinct points. ``points`` must not be empty.
    The result depends on ``seed`` and on how the rows are partitioned.
    """
    features_df = points.select(
        array_to_vector("point").alias(
            "features", metadata={"ml_attr": {"num_attrs": dimensions}}
        )
    )
    # The default block solver fails whenever initialization finds fewer than k centroids.
    model = KMeans(
        k=k, seed=seed, solver="row", maxIter=MAX_PASSES, tol=_MLLIB_TOLERANCE
    ).fit(features_df)
    centres = sorted(model.clusterCenters(), key=lambda centre: centre[-1])
    for _ in range(MAX_PASSES):
        step = _lloyd_pass(
            _with_centroids(points, centres), k, dimensions, seed
        ).first()
        if step.settled:
            break
        centres = step.next_centres
    else:
        raise ConvergenceError(f"k-means has not settled after {MAX_PASSES} passes")
    return _parse_clusters(step)


def fit_each_k(
    points: DataFrame, k_values: Sequence[int], dimensions: int, seed: int
) -> dict[int, list[Cluster]]:
    """Return clusters as ``fit`` does for each k in ``k_values``, sharing the initialization and the iteration scans.

    ``points`` must meet the requirements of ``init_centroids_by_oversampling``. The result does not depend on how
    they are partitioned.
    """
    initial_df = init_centroids_by_oversampling(points, [], k_values, seed).select(
        "k", "centres"
    )
    pending = dict(initial_df.collect())
    previous_by_k = {}
    fitted = {}
    for _ in range(MAX_PASSES):
        models = (
            F.struct(F.lit(k).alias("k"), double_matrix(centres).alias("centres"))
            for k, centres in pending.items()
        )
        exploded_df = points.select("point", F.inline(F.array(*models)))
        for step in _lloyd_pass(
            exploded_df, max(k_values), dimensions, seed, ["k"], wanted="k"
        ).collect():
            clusters = _parse_clusters(step)
            previous = previous_by_k.get(step.k, [])
            is_count_stable = len(previous) == len(clusters) == len(step.next_centres)
            # If the cost has plateaued, keep the previous clusters: those are the ones shown to have little left to gain.
            if step.settled or (
                is_count_stable
                and _total_cost(clusters)
                >= (1 - COST_TOLERANCE) * _total_cost(previous)
            ):
                fitted[step.k] = clusters if step.settled else previous
                del pending[step.k]
            else:
                pending[step.k], previous_by_k[step.k] = step.next_centres, clusters
        if not pending:
            return {k: fitted[k] for k in k_values}
    raise ConvergenceError(
        f"k-means has not settled for every k after {MAX_PASSES} passes"
    )


def refine_centroids(
    points: DataFrame, centres: Sequence[Point], passes: int
) -> tuple[list[Point], list[int]]:
    """Run up to ``passes`` Lloyd iterations from ``centres``, preserving their indices.

    A centroid with no assigned points is left unchanged. Returns the final centroids and their cluster sizes.
    """
    centres, k, dimensions = list(centres), len(centres), len(centres[0])
    for remaining_passes in range(passes, -1, -1):
        clusters = (
            _aggregate_clusters(_with_centroids(points, centres), k, dimensions)
            .select("segment", "size", "mean")
            .collect()
        )
        means = {cluster.segment: tuple(cluster.mean) for cluster in clusters}
        next_centres = [
            means.get(index, centre) for index, centre in enumerate(centres)
        ]
        if not remaining_passes or np.allclose(
            next_centres, centres, rtol=1e-13, atol=0
        ):
            break
        centres = next_centres
    sizes = {cluster.segment: cluster.size for cluster in clusters}
    return centres, [sizes.get(index, 0) for index in range(k)]


def fit_per_group(
    points: DataFrame, group: Sequence[str], k: int, dimensions: int, seed: int
) -> DataFrame:
    """Return the converged ``centres`` of each group of materialized ``points``, fitting all groups in shared scans.

    Every group, regardless of size, is initialized by ``init_centroids_by_oversampling``, which also documents the
    requirements on ``points``. Points of converged groups are dropped once they are the majority.
    """
    initial_state = {
        "before": F.lit(None).cast("array<array<double>>"),
        "cost_before": F.lit(None).cast("double"),
    }
    pending_df = materialize(
        init_centroids_by_oversampling(points, group, [k], seed)
        .drop("k")
        .withColumns(initial_state)
    )
    points = points.select(*group, "point")
    # Later iterations never have more groups or centroids, so one size check covers them all.
    can_broadcast = fits_broadcast(pending_df.withColumn("before", F.col("centres")))
    stored_points = None
    converged_dfs = []
    for _ in range(MAX_PASSES):
        pending_groups, pending_points = pending_df.agg(
            F.count("*"), F.sum("size")
        ).first()
        if not pending_groups:
            return functools.reduce(
                DataFrame.unionByName,
                converged_dfs,
                pending_df.select(*group, "centres"),
            )
        if can_broadcast:
            joined_df = join_on(
                points, F.broadcast(pending_df.select(*group, "centres")), group
            )
        else:
            joined_df = lookup_join(
                points,
                pending_df.select(*group, "centres", "size"),
                group,
                row_count="size",
            )
        if stored_points and pending_points < stored_points / 2:
            joined_df = materialize(joined_df)
            points = joined_df.select(*group, "point")
            stored_points = pending_points
        stored_points = stored_points or pending_points
        step = materialize(
            _check_convergence(
                _lloyd_pass(joined_df, k, dimensions, seed, group), pending_df, group
            )
        )
        converged_dfs.append(
            step.filter("settled").select(*group, F.col("final").alias("centres"))
        )
        pending_df = step.filter("NOT settled").drop("settled", "final")
    raise ConvergenceError(
        f"k-means has not settled for every group after {MAX_PASSES} passes"
    )


def _check_convergence(
    step: DataFrame, before: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Mark a group as converged if its centroids have stopped moving or its cost has plateaued.

    On a plateau, the ``final`` centroids are those of the previous iteration, since the current one has shown how
    little their clusters could still improve.
    """
    cost, scatter = (
        f"aggregate(clusters.{name}, 0D, (a, b) -> a + b)"
        for name in ("cost", "scatter")
    )
    is_count_stable = (
        "size(clusters) = size(next_centres) AND size(clusters) = size(centres)"
    )
    has_plateaued = f"coalesce({is_count_stable} AND {cost} >= {1 - COST_TOLERANCE}D * cost_before, false)"
    return join_on(step, before, group).selectExpr(
        *group,
        "size",
        "next_centres AS centres",
        "clusters.centre AS before",
        f"if(size(clusters) = size(next_centres), {scatter}, NULL) AS cost_before",
        f"settled OR {has_plateaued} AS settled",
        "if(settled, clusters.centre, before) AS final",
    )


def _parse_clusters(step: Row) -> list[Cluster]:
    return [
        Cluster(tuple(c.centre), tuple(c.mean), c.size, c.cost, c.scatter)
        for c in step.clusters
    ]


def _total_cost(clusters: Sequence[Cluster]) -> float:
    return sum(cluster.cost for cluster in clusters)


def _with_centroids(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    # Pass the centroids as data rather than inlined constants, so that every iteration reuses the generated code.
    return with_columns_evaluated_once(points, centres=double_matrix(centres))


def _aggregate_clusters(
    points: DataFrame, k: int, dimensions: int, seed: int = 0, group: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty cluster. Averaging offsets from the centroid is exact for identical points.

    ``drawn`` is a point sampled with probability proportional to its squared distance, using an exponential race.
    """
    sampling_key = f"squared_distance / -ln((pmod(xxhash64(point, squared_distance, {seed}), {2**52}) + 0.5D) / {2**52})"

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(axis=axis) for axis in range(dimensions))})"

    aggregates = {
        "size": "count(*)",
        "cost": "sum(squared_distance)",
        "reach": f"max({sampling_key})",
        "drawn": build_array_sql(f"max_by(point[{{axis}}], {sampling_key})"),
        "centre": build_array_sql("first(centres[segment][{axis}])"),
        "offset": build_array_sql("avg(point[{axis}] - centres[segment][{axis}])"),
    }
    return (
        with_nearest_centroid(points, k, dimensions)
        .groupBy(*group, "segment")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        .selectExpr(
            "*",
            "zip_with(centre, offset, (c, o) -> c + o) AS mean",
            "aggregate(offset, 0D, (total, o) -> total + o * o) AS squared_shift",
        )
    )


def _lloyd_pass(
    points: DataFrame,
    k: int,
    dimensions: int,
    seed: int,
    group: Sequence[str] = (),
    wanted: str | None = None,
) -> DataFrame:
    """Run one Lloyd iteration and return each group's ``clusters``, ``settled`` convergence flag and ``next_centres``.

    While a group has fewer than ``k`` clusters, a point sampled by squared distance from its centroid seeds a new one.
    ``wanted`` names a column in ``group`` that holds each group's target number of clusters, at most ``k``.
    """
    cluster_struct = """struct(mean[size(mean) - 1] AS sort_key, segment, centre, mean, size, cost,
                        greatest(cost - size * squared_shift, 0D) AS scatter)"""
    # In a very tight cluster, the remaining shift to the mean can be below double precision.
    effective_shift = "if(mean = centre, 0D, squared_shift)"
    return (
        _aggregate_clusters(points, k, dimensions, seed, group)
        .groupBy(*group)
        .agg(
            F.expr(f"sort_array(collect_list({cluster_struct})) AS clusters"),
            F.expr(f"count(*) < {wanted or k} AND max(reach) > 0 AS has_room"),
            F.expr("max_by(drawn, struct(reach, segment)) AS newcomer"),
            F.expr(
                f"max({effective_shift}) <= {CENTROID_SHIFT_TOLERANCE**2}D * sum(cost) / sum(size) AS is_still"
            ),
        )
        .selectExpr(
            *group,
            "clusters",
            "is_still AND NOT has_room AND clusters.segment = sequence(0, size(clusters) - 1) AS settled",
            "if(has_room, array_append(clusters.mean, newcomer), clusters.mean) AS next_centres",
        )
    )
