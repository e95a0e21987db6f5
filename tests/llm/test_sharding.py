import hashlib
import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries, sharding
from patronage.llm.sharding import RackPosition, build_uniform_topology
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def compute_shard_assignments(spark, topologies, num_rows=40_000):
    columns = [
        sharding.shard_for_key(F.col("id"), topology).alias(str(name))
        for name, topology in topologies.items()
    ]
    return spark.range(num_rows).select(*columns).toPandas()


def descend(key_hash: int, topology) -> int:
    """Return the expected shard for a hashed key by traversing the topology tree in plain Python."""

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def rendezvous_score(seed: int, name: str, positions: list[RackPosition]) -> float:
        bits = (
            splitmix64(seed ^ int(hashlib.sha256(name.encode()).hexdigest()[:16], 16))
            >> 11
        )
        return -math.log((bits + 0.5) / 2**53) / sum(
            position.weight for position in positions
        )

    candidates = []
    for region, racks in topology.items():
        seed, total_score, shard = key_hash % 2**64, 0.0, None
        while shard is None:
            total_score += rendezvous_score(
                seed,
                region,
                [position for positions in racks.values() for position in positions],
            )
            _, rack = min(
                (rendezvous_score(seed, f"{region}/{name}", positions), name)
                for name, positions in racks.items()
            )
            _, shard = min(
                (
                    rendezvous_score(seed, f"{region}/{rack}/{n}", [position]),
                    position.shard,
                )
                for n, position in enumerate(racks[rack])
            )
            seed = splitmix64(seed)
        candidates.append((total_score, shard))
    return min(candidates)[1]


def test_shard_assignment_matches_reference_tree_traversal(spark):
    weighted_topology = {
        "east": {
            "a": [RackPosition(0, 2.5), RackPosition(None)],
            "b": [RackPosition(1, 0.5)],
        },
        "west": {"a": [RackPosition(2), RackPosition(3, 3)]},
    }
    for topology in (weighted_topology, build_uniform_topology(40)):
        key = F.nullif("id", F.lit(0))
        assignments = (
            spark.range(800)
            .select(
                F.xxhash64(key.cast("string")), sharding.shard_for_key(key, topology)
            )
            .collect()
        )
        assert [shard for _, shard in assignments] == [
            descend(key_hash, topology) for key_hash, _ in assignments
        ]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    shard_counts = [1, 3, 4, 15, 16, 17, 32, 40, 47]
    assignments = compute_shard_assignments(
        spark,
        {
            n: build_uniform_topology(n)
            for count in shard_counts
            for n in (count, count + 1)
        },
    )
    for count in shard_counts:
        before = assignments[str(count)]
        after = assignments[str(count + 1)]
        assert set(after[before != after]) == {count}
        assert list(after.value_counts(normalize=True)) == pytest.approx(
            [1 / (count + 1)] * (count + 1), rel=0.15
        )


def test_distribution_follows_weights_and_keys_do_not_move_between_unchanged_subtrees(
    spark,
):
    def build_topology(weight: float):
        east = {
            "a": [RackPosition(0, weight), RackPosition(1)],
            "b": [RackPosition(2), RackPosition(None, 5.0)],
        }
        return {
            "east": east,
            "west": {"a": [RackPosition(3, 2.0), RackPosition(4)], "empty": []},
            "north": {"a": [RackPosition(5)]},
        }

    assignments = compute_shard_assignments(
        spark, {"light": build_topology(1.0), "heavy": build_topology(4.0)}
    )
    shard_fractions = assignments.heavy.value_counts(normalize=True).sort_index()
    assert list(shard_fractions) == pytest.approx(
        [0.4, 0.1, 0.1, 0.2, 0.1, 0.1], abs=0.01
    )
    reassigned = assignments[assignments.light != assignments.heavy]
    assert not (
        reassigned.light.isin([3, 4, 5]) & reassigned.heavy.isin([3, 4, 5])
    ).any()


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, tmp_path, either_join
):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[(None, "same")] * 30,
        *((7, str(n)) for n in range(30)),
    ]
    rows += [(n, None) for n in range(100, 400)]
    documents_df = corpus.documents(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("shard", "row", "run")}
    )
    sharded_df = sharding.assign_shards(documents_df, build_uniform_topology(5))
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), [(*row, "clash", "clash") for row in rows]
    )
    assignments = sharded_df.toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    assert (assignments.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    sharding.write_shards(
        documents_df.repartition(7), build_uniform_topology(5), str(tmp_path / "shards")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df.collect(),
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr("patronage.operators.joins.ROWS_PER_SLOT", 100)
    original_with_lots = sharding._with_lots
    captured_dfs = []
    monkeypatch.setattr(
        sharding,
        "_with_lots",
        lambda df: captured_dfs.append(original_with_lots(df)) or captured_dfs[0],
    )
    documents_df = spark.range(0, 1800, 1, 6).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    slots_df = sharding.assign_shards(documents_df, build_uniform_topology(1)).select(
        "slot"
    )
    assert_rows_equal(slots_df, [(slot,) for slot in range(1800)])
    assert (
        captured_dfs[0]
        .groupBy(*sharding._SUBGROUP_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 100
    )


def test_shard_report_covers_all_documents(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    report_df = queries.document_shards(spark, small_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(report_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert (
        report_df.where(
            "shard NOT BETWEEN 0 AND 39 OR grown_shard NOT IN (shard, 40)"
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "topology",
    [{}, {"a": {"b": [RackPosition(None)]}}, {"a": {"b": [RackPosition(0, 0.0)]}}],
)
def test_rejects_topology_without_positive_weight_shard(spark, topology):
    with pytest.raises(ValueError, match="needs a shard"):
        sharding.shard_for_key(F.col("id"), topology)
