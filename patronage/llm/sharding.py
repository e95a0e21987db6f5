"""Shard assignment over a weighted hierarchy of regions, racks and shards (based on CRUSH, Weil et al. 2006).

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score from the hash of the
key and its name, with its weight as the rate, and the lowest score is selected. Changing a weight therefore moves rows
only into or out of the subtrees that contain it.

A rack can reserve positions for future shards. A key routed to a vacant position is retried with that region's next
score, while the other regions' scores stay the same. So adding a shard in a reserved position or a new region moves
rows only into that shard.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import splitmix64
from patronage.operators.joins import lookup_join, salt_bucket_count
from patronage.workspace import materialize

# Approximate total number of hash buckets (``run``) for slot numbering, each numbered by a single task. Heavily
# duplicated rows are salted into further buckets (``lot``).
NUMBERING_RUNS = 2**17
_SUBGROUP_KEY = ["shard", "run", "crowd", "lot"]
_VACANT = -1


class RackPosition(NamedTuple):
    """A weighted position in a rack. ``shard`` is None if the position is vacant."""

    shard: int | None
    weight: float = 1.0


type Topology = Mapping[str, Mapping[str, Sequence[RackPosition]]]


def build_uniform_topology(
    num_shards: int, racks_per_region: int = 4, positions_per_rack: int = 4
) -> Topology:
    """Build a topology of equally weighted shards, numbered from 0, filling racks and regions in order."""

    def build_rack(index: int) -> list[RackPosition]:
        shard_ids = range(index * positions_per_rack, (index + 1) * positions_per_rack)
        return [
            RackPosition(shard if shard < num_shards else None) for shard in shard_ids
        ]

    def build_region(index: int) -> dict[str, list[RackPosition]]:
        return {
            f"rack-{i}": build_rack(index * racks_per_region + i)
            for i in range(racks_per_region)
        }

    num_regions = math.ceil(num_shards / (racks_per_region * positions_per_rack))
    return {f"region-{index}": build_region(index) for index in range(num_regions)}


def shard_for_key(key: Column, topology: Topology) -> Column:
    """Return the shard for ``key``, independent of all other columns and rows. Null is treated as a regular key."""
    positions = [
        position
        for racks in topology.values()
        for rack in racks.values()
        for position in rack
    ]
    if any(position.weight <= 0 for position in positions) or all(
        position.shard is None for position in positions
    ):
        raise ValueError("A topology needs a shard, and weights above 0")
    regions = [
        _Region(name, racks) for name, racks in topology.items() if any(racks.values())
    ]

    def route_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(_route_to_shards(hashes.to_numpy().view(np.uint64), regions))

    return F.arrow_udf(route_batch, "int")(F.xxhash64(key.cast("string")))


def assign_shards(documents: DataFrame, topology: Topology) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by row hash, which shuffles each shard deterministically. Rows with the same id, including null,
    share a shard and get distinct slots. Each task numbers only a small part of a shard, even if most rows are
    identical. Text length does not affect shard assignment, and empty input gives empty output.
    """
    num_shards = len(
        {
            position.shard
            for racks in topology.values()
            for rack in racks.values()
            for position in rack
        }
    )
    input_row = F.struct(*(documents[f"`{name}`"] for name in documents.columns))
    # Hash the whole row so that distinct rows with the same id are spread across buckets.
    row_hash = F.xxhash64(input_row.cast("string"))
    bucket = F.pmod(row_hash, F.lit(max(NUMBERING_RUNS // num_shards, 1)))
    shard = shard_for_key(F.col("doc_id"), topology).alias("shard")
    routing_columns = (
        shard,
        bucket.alias("run"),
        row_hash.alias("order"),
        F.spark_partition_id().alias("origin"),
    )
    salted = _with_lots(
        materialize(documents.select(input_row.alias("row"), *routing_columns))
    )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*_SUBGROUP_KEY[1:])
    ) - F.col("count")
    offsets = salted.groupBy(*_SUBGROUP_KEY).count().withColumn("offset", offset)
    local_index = (
        F.row_number().over(Window.partitionBy(*_SUBGROUP_KEY).orderBy("order")) - 1
    )
    numbered = lookup_join(
        salted.withColumn("within", local_index),
        offsets,
        _SUBGROUP_KEY,
        row_count="count",
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("offset") + F.col("within"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(documents: DataFrame, topology: Topology, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    partitioned = assign_shards(documents, topology).repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _with_lots(placed: DataFrame) -> DataFrame:
    """Salt heavily duplicated rows, adding their row hash (``crowd``) and salt (``lot``). Both are null for other rows.

    The salt depends on the input partition, but duplicates are interchangeable, so the result is still deterministic.
    """
    hot_keys = (
        placed.groupBy("order")
        .count()
        .withColumn("lots", salt_bucket_count(F.col("count")))
        .filter("lots > 1")
    )
    salt_columns = {
        "crowd": F.when(F.isnotnull("lots"), F.col("order")),
        "lot": F.col("origin") % F.col("lots"),
    }
    return (
        lookup_join(placed, hot_keys, ["order"], "left", row_count="count")
        .withColumns(salt_columns)
        .drop("origin", "lots")
    )


class _Region:
    def __init__(self, name: str, racks: Mapping[str, Sequence[RackPosition]]):
        self.name = name
        self._racks = {
            f"{name}/{rack}": list(positions)
            for rack, positions in racks.items()
            if positions
        }
        self._weights = {
            rack: sum(position.weight for position in positions)
            for rack, positions in self._racks.items()
        }
        self.weight = sum(self._weights.values())

    def descend(self, keys: np.ndarray) -> np.ndarray:
        shards = np.empty(len(keys), np.int32)
        selected_racks = _rendezvous_select(keys, self._weights)
        for index, (rack, positions) in enumerate(self._racks.items()):
            weights = {
                f"{rack}/{i}": position.weight for i, position in enumerate(positions)
            }
            shard_ids = np.array(
                [
                    _VACANT if position.shard is None else position.shard
                    for position in positions
                ]
            )
            shards[selected_racks == index] = shard_ids[
                _rendezvous_select(keys[selected_racks == index], weights)
            ]
        return shards


def _route_to_shards(keys: np.ndarray, regions: list[_Region]) -> np.ndarray:
    scores = np.stack(
        [_rendezvous_score(keys, region.name, region.weight) for region in regions]
    )
    # Each region uses its own hash chain for retries.
    region_keys = np.tile(keys, (len(regions), 1))
    shards = np.full(len(keys), _VACANT, np.int32)
    pending = np.arange(len(keys))
    while len(pending):
        selected_regions = scores[:, pending].argmin(axis=0)
        for index, region in enumerate(regions):
            rows = pending[selected_regions == index]
            shards[rows] = region.descend(region_keys[index, rows])
            region_keys[index, rows] = splitmix64(region_keys[index, rows])
            scores[index, rows] += _rendezvous_score(
                region_keys[index, rows], region.name, region.weight
            )
        pending = pending[shards[pending] == _VACANT]
    return shards


def _rendezvous_select(keys: np.ndarray, weights: Mapping[str, float]) -> np.ndarray:
    return np.stack(
        [_rendezvous_score(keys, name, weight) for name, weight in weights.items()]
    ).argmin(axis=0)


def _rendezvous_score(keys: np.ndarray, name: str, weight: float) -> np.ndarray:
    salt = np.uint64(int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]))
    uniform = ((splitmix64(keys ^ salt) >> np.uint64(11)) + 0.5) / 2.0**53
    return -np.log(uniform) / weight
