"""Exact set similarity self-join, implemented as a metric-space join on Jaccard distance.

A region contains home sets and guest sets (replicas), and covers all home-home and home-guest pairs. Pivots partition
it into Voronoi cells. By the triangle inequality, a set can only be within ``radius`` of a home set in cell j if it is
at most ``2 * radius`` further from pivot j than from its nearest pivot; it is replicated to those cells as a guest.
Home sets are replicated only to cells with a higher index than their own, so every pair is evaluated exactly once (as
in ClusterJoin, Das Sarma et al. 2014).

Regions are split recursively, first in Spark jobs and then within tasks, as long as that lowers the estimated cost.
Distance windows are ineffective on two kinds of skewed region, which are handled first:

* Sets that are all very similar. The core sets, those within half the radius of a central pivot, match one another by
  the triangle inequality and need no comparison. They remain only as guests.
* Sets that are all far apart, such as texts assembled from boilerplate. They are partitioned by the prefix filter,
  reapplied within each region. A set can belong to several partitions, and a pair counts in the first one it shares.

The remaining regions are split into tiles of bounded size. Tasks return link counts and a spanning forest, never the
matching pairs themselves.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import arrays, prefix_filter
from patronage.operators.joins import lookup_join
from patronage.operators.projection import with_columns_evaluated_once
from patronage.workspace import materialize

MAX_PIVOTS = 8
# Each set uses one unit of a region's capacity, plus one more per this many elements.
ELEMENTS_PER_LOAD_UNIT = 2048
# A task compares up to this many home sets by brute force, without splitting further.
LEAF_SIZE = 8
# A region is split, by Spark jobs or within a task, only if its partitions cost at most this fraction of the original.
MAX_SPLIT_COST_RATIO = 0.5
MAX_IN_TASK_SPLIT_COST_RATIO = 0.8
# Cost of sending one set to a region, measured in comparisons.
REPLICATION_COST = 8
# Floating-point error may widen a distance window but must never narrow it.
_EPSILON = 1e-9
# ``earlier`` lists the set's other partitions that take precedence for its pairs, to avoid double counting.
_SET_COLUMNS = ("node", "copies", "shingles", "earlier")


def join_regions(sets: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Link the sets within each region whose Jaccard similarity is at least ``threshold``.

    ``sets`` has ``region``, a unique ``node``, its sorted ``shingles`` and the number of ``copies`` it represents. A
    task holds about twice ``capacity`` sets at a time. The result may have several rows per linked ``node``. Its edges
    to ``other`` nodes give the same connected components as the full set of matches, and its ``links`` sum to the
    total copies of the node's neighbors.
    """
    distance_window = 2 * float(1 - threshold) + _EPSILON
    initial_rows = sets.withColumns(
        {"home": F.lit(True), "earlier": F.array().cast("array<long>")}
    )
    rows = materialize(initial_rows.select("region", "home", *_SET_COLUMNS))
    core_links = None
    if not (oversized_regions := _find_oversized_regions(rows, capacity)).isEmpty():
        rows = materialize(_replicate_core_sets(rows, oversized_regions, threshold))
        core_links = _links_within_cores(rows.filter("NOT home"))
        rows = _split_oversized_regions(
            rows, lambda members: _partition_by_prefix(members, threshold), capacity
        )
        rows = _split_oversized_regions(
            rows,
            lambda members: _partition_by_voronoi_cell(members, distance_window),
            capacity,
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _Tile(tile, threshold, distance_window).summary()

    tiles = _into_tiles(rows, capacity).groupBy("region", "row", "column")
    tile_links = tiles.applyInArrow(join_tile, "node long, other long, links long")
    return tile_links if core_links is None else tile_links.unionByName(core_links)


def _estimate_region_loads(rows: DataFrame, capacity: int, *keys: str) -> DataFrame:
    """Return each region's number of ``sets``, required home and guest slices, and estimated join cost (``work``)."""
    home_load, guest_load = (
        F.sum(F.col("load") * mask.cast("double"))
        for mask in (F.col("home"), ~F.col("home"))
    )
    return rows.groupBy("region", *keys).agg(
        F.count("*").alias("sets"),
        F.ceil(home_load / capacity).cast("int").alias("home_slices"),
        F.ceil(guest_load / capacity).cast("int").alias("guest_slices"),
        (
            home_load * (home_load / 2 + guest_load)
            + REPLICATION_COST * (home_load + guest_load)
        ).alias("work"),
    )


def _with_load(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "load", 1 + F.floor(F.size("shingles") / ELEMENTS_PER_LOAD_UNIT)
    )


def _find_oversized_regions(rows: DataFrame, capacity: int) -> DataFrame:
    return materialize(
        _estimate_region_loads(_with_load(rows), capacity).filter(
            F.col("home_slices") > 1
        )
    )


def _replicate_core_sets(
    rows: DataFrame, oversized_regions: DataFrame, threshold: Fraction
) -> DataFrame:
    """Mark the sets within half the radius of their region's central pivot as guests.

    The pivot consists of the shingles found in a majority of the region's sets, so it is at most twice their mean size.
    """
    shingles = lookup_join(rows, oversized_regions, ["region"]).select(
        "region", "sets", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        shingles.groupBy("region", "sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("sets"))
    )
    pivots = majority_shingles.groupBy("region").agg(
        F.collect_list("shingle").alias("pivot")
    )
    is_core = F.isnotnull("pivot") & (
        _distance_to_pivot(F.col("pivot")) <= float(1 - threshold) / 2 - _EPSILON
    )
    return (
        lookup_join(rows, pivots, ["region"], "left")
        .withColumn("home", ~is_core)
        .drop("pivot")
    )


def _links_within_cores(core_sets: DataFrame) -> DataFrame:
    totals = core_sets.groupBy("region").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all_copies")
    )
    links = lookup_join(core_sets, totals, ["region"]).selectExpr(
        "node", "other", "all_copies - copies AS links"
    )
    return links.filter("links > 0")


def _split_oversized_regions(
    rows: DataFrame, partitioner: Callable[[DataFrame], DataFrame], capacity: int
) -> DataFrame:
    """Repeatedly split oversized regions into partitions, wherever that lowers the estimated cost.

    ``partitioner`` returns the assignments (``places``) of each ``region`` and ``node``: structs of ``part``, ``home``
    and ``yields``, which is true if earlier partitions take precedence. Sets are replicated only after the cost
    estimate shows that the split is worthwhile.
    """
    finalized_dfs = []
    while not (oversized_regions := _find_oversized_regions(rows, capacity)).isEmpty():
        members = lookup_join(_with_load(rows), oversized_regions, ["region"])
        assignments = materialize(
            partitioner(members).select("region", "node", "load", "places")
        )
        partition_loads = _estimate_region_loads(
            assignments.select("region", "load", F.inline("places")), capacity, "part"
        )
        costs = (
            partition_loads.groupBy("region")
            .agg(F.sum("work").alias("left"))
            .join(oversized_regions, "region")
        )
        regions_to_split = materialize(
            costs.filter(F.col("left") <= MAX_SPLIT_COST_RATIO * F.col("work")).select(
                "region"
            )
        )
        if regions_to_split.isEmpty():
            break
        finalized_dfs.append(
            lookup_join(rows, regions_to_split, ["region"], "left_anti")
        )
        rows_to_split = lookup_join(
            rows, regions_to_split, ["region"], "left_semi"
        ).join(assignments, ["region", "node"])
        earlier_parts = F.slice(
            "places.part", 1, F.when(F.col("col.yields"), F.col("pos")).otherwise(0)
        )
        updates = {
            "region": F.col("col.part"),
            "home": F.col("col.home"),
            "earlier": F.concat("earlier", earlier_parts),
        }
        rows = materialize(
            rows_to_split.select("*", F.posexplode("places"))
            .withColumns(updates)
            .select(rows.columns)
        )
    for finalized_df in finalized_dfs:
        rows = rows.unionByName(finalized_df)
    return rows


def _partition_assignment(label: Column, home: Column, yields: bool) -> Column:
    partition_id = F.xxhash64("region", label, F.lit(yields))
    return F.struct(
        partition_id.alias("part"), home.alias("home"), F.lit(yields).alias("yields")
    )


def _partition_by_prefix(members: DataFrame, threshold: Fraction) -> DataFrame:
    grouped_anchors = prefix_filter.anchors(members, threshold).groupBy(
        "region", "node"
    )
    node_anchors = grouped_anchors.agg(
        F.sort_array(F.collect_set("anchor")).alias("anchors")
    )
    assignments = F.transform(
        "anchors",
        lambda anchor: _partition_assignment(anchor, F.col("home"), yields=True),
    )
    # A set without anchors has no match. Give it a singleton partition so its region still gets a split cost estimate.
    singleton = F.array(
        _partition_assignment(-1 - F.col("node"), F.lit(False), yields=True)
    )
    return members.join(node_anchors, ["region", "node"], "left").withColumn(
        "places", F.coalesce(assignments, singleton)
    )


def _partition_by_voronoi_cell(members: DataFrame, distance_window: float) -> DataFrame:
    def build_candidate(distance: Column, cell: Column) -> Column:
        """Build a struct that sorts by distance, with a hash tie-breaker to spread equidistant sets evenly."""
        return F.struct(
            distance.alias("far"),
            F.xxhash64("node", "region", cell),
            cell.alias("cell"),
        )

    def is_target_cell(candidate: Column) -> Column:
        return (candidate.far - nearest.far <= distance_window) & (
            ~is_home | (candidate.cell >= nearest.cell)
        )

    node_hash = F.xxhash64("region", "node")
    is_home = F.col("home")
    nearest = F.array_min("options")
    buckets = members.filter(is_home).groupBy(
        "region", F.pmod(node_hash, F.lit(MAX_PIVOTS))
    )
    sampled_pivots = buckets.agg(F.min_by("shingles", node_hash).alias("pivot"))
    pivots = sampled_pivots.groupBy("region").agg(
        F.array_sort(F.collect_list("pivot")).alias("pivots")
    )
    candidates = F.transform(F.transform("pivots", _distance_to_pivot), build_candidate)
    with_candidates = with_columns_evaluated_once(
        lookup_join(members, pivots, ["region"]), options=candidates
    )
    target_cells = F.filter("options", is_target_cell).cell
    assignments = F.transform(
        target_cells,
        lambda cell: _partition_assignment(
            cell, is_home & (cell == nearest.cell), yields=False
        ),
    )
    return with_candidates.withColumn("places", assignments)


def _distance_to_pivot(pivot: Column) -> Column:
    return 2 - (F.size(pivot) + F.size("shingles")) / F.size(
        F.array_union(pivot, "shingles")
    )


def _into_tiles(rows: DataFrame, capacity: int) -> DataFrame:
    """Assign sets to tiles: (a, a) self-joins home slice a, and (a, b) joins it with a later home or guest slice b."""
    slice_counts = _estimate_region_loads(_with_load(rows), capacity).filter(
        (F.col("home_slices") != 1) | (F.col("guest_slices") > 0)
    )
    with_counts = lookup_join(rows, slice_counts, ["region"], "left").fillna(
        {"home_slices": 1, "guest_slices": 0}
    )
    home_slices = F.col("home_slices")
    guest_slices = F.col("guest_slices")
    node_hash = F.xxhash64("node")
    slice_id = F.when(F.col("home"), F.pmod(node_hash, home_slices)).otherwise(
        home_slices + F.pmod(node_hash, guest_slices)
    )
    partner_ids = F.sequence(
        F.lit(0),
        F.when(F.col("home"), home_slices + guest_slices).otherwise(home_slices) - 1,
    )
    replicated = with_counts.filter(home_slices > 0).select(
        "*", slice_id.alias("own"), F.explode(partner_ids).alias("partner")
    )
    return replicated.select(
        "region",
        F.least("own", "partner").alias("row"),
        F.greatest("own", "partner").alias("column"),
        (F.col("own") <= F.col("partner")).alias("home"),
        *_SET_COLUMNS,
    )


class _Tile:
    def __init__(self, tile: pa.Table, threshold: Fraction, distance_window: float):
        self._similarity = threshold
        self._window = distance_window
        self._sets = arrays.list_array_to_numpy(tile["shingles"].combine_chunks())
        self._earlier = arrays.list_array_to_numpy(tile["earlier"].combine_chunks())
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._nodes = tile["node"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._is_home = tile["home"].to_numpy()
        self._among_homes = tile["row"][0] == tile["column"][0]

    def summary(self) -> pa.Table:
        matches = self._join(
            np.flatnonzero(self._is_home), np.flatnonzero(~self._is_home)
        )
        left, right = np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.bincount(src, self._copies[dst], len(self._nodes)).astype(
            np.int64
        )
        roots = np.arange(len(self._nodes))
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        min_node_ids = self._nodes.copy()
        np.minimum.at(min_node_ids, roots, self._nodes)
        return pa.table(
            {"node": self._nodes, "other": min_node_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _join(self, homes: np.ndarray, guests: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the matching pairs of a region as row indices into the tile."""
        if not self._work(homes, guests):
            return
        if len(homes) > LEAF_SIZE:
            cells = self._cells(homes, guests)
            if sum(
                self._work(*cell) for cell in cells
            ) < MAX_IN_TASK_SPLIT_COST_RATIO * self._work(homes, guests):
                for cell in cells:
                    yield from self._join(*cell)
                return
        candidates = np.concatenate([homes, guests]) if self._among_homes else guests
        intersection_sizes, union_sizes = self._overlaps(homes, candidates)
        is_match = (
            intersection_sizes * self._similarity.denominator
            >= union_sizes * self._similarity.numerator
        )
        if is_match.any():
            is_match &= _intersection_sizes(self._earlier, homes, candidates) == 0
        rows, columns = np.nonzero(
            np.triu(is_match, 1) if self._among_homes else is_match
        )
        yield np.stack([homes[rows], candidates[columns]])

    def _work(self, homes: np.ndarray, guests: np.ndarray) -> int:
        return (
            len(homes) * len(guests)
            + self._among_homes * len(homes) * (len(homes) - 1) // 2
        )

    def _cells(
        self, homes: np.ndarray, guests: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        members = np.concatenate([homes, guests])
        pivots = homes[
            np.argsort(arrays.splitmix64(self._nodes[homes].astype(np.uint64)))[
                :MAX_PIVOTS
            ]
        ]
        intersection_sizes, union_sizes = self._overlaps(members, pivots)
        distances = 1 - intersection_sizes / union_sizes
        nearest = distances.argmin(axis=1)
        is_home = np.arange(len(members)) < len(homes)
        in_window = distances - distances.min(axis=1, keepdims=True) <= self._window
        cells = []
        for cell in range(len(pivots)):
            can_replicate = ~is_home | (self._among_homes & (nearest < cell))
            cells.append(
                (
                    members[is_home & (nearest == cell)],
                    members[can_replicate & in_window[:, cell]],
                )
            )
        return cells

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes."""
        intersection_sizes = _intersection_sizes(self._sets, left, right)
        return (
            intersection_sizes,
            self._sizes[left][:, None] + self._sizes[right] - intersection_sizes,
        )


def _intersection_sizes(
    sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    block_size: int = 4096,
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the common elements."""
    flattened = [
        np.concatenate([sets[member] for member in side]) for side in (left, right)
    ]
    common = np.intersect1d(*map(arrays.distinct, flattened), assume_unique=True)
    columns = [arrays.sorted_index_of(common, elements) for elements in flattened]
    rows = [
        np.repeat(np.arange(len(side)), [len(sets[member]) for member in side])
        for side in (left, right)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), block_size):
        matrices = [
            np.zeros((len(side), min(block_size, len(common) - start)), np.float32)
            for side in (left, right)
        ]
        for matrix, row, column in zip(matrices, rows, columns, strict=True):
            in_block = (column >= start) & (column < start + block_size)
            matrix[row[in_block], column[in_block] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
