"""Exact deduplication against a minimal perfect hash index of previously seen digests.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The winner of
each group is the row with the most characters, with ties broken by smallest doc_id (nulls last), then arrival order.

The index is a regular table with one row per shard of digests. Each row holds the shard's hash function and, for each
slot, the full SHA-256 digest, the winner's ID and length, and the group size. A perfect hash can also map unknown keys
to a slot, so lookups compare all 32 bytes. Rows are aggregated to one per digest before the index lookup, so a large
duplicate group costs no more than a small one.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from patronage.llm.perfect_hash import PerfectHash
from patronage.llm.tables import ROW_KEY, apply_keep_decisions, text_hash
from patronage.operators.joins import lookup_join
from patronage.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGESTS_PER_SHARD = 100_000
MIN_SHARDS = 256
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")

_SLOT_FIELDS = ("known_id", "known_chars", "known_size")
_INDEX_SCHEMA = (
    "shard int, level_sizes array<long>, bits binary, digests binary, "
    + ", ".join(f"{name} array<long>" for name in _SLOT_FIELDS)
)


def build_index(history: DataFrame) -> DataFrame:
    """Build the deduplication index for the documents in ``history``."""
    return _index_fingerprints(_compute_fingerprints(history, F.lit(False)))


def deduplicate_against(new_documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``RESULT_COLUMNS`` for each row of ``new_documents``, counting indexed duplicates as part of its group.

    A new document that outranks the indexed winner is kept and becomes the ``keep_id``. Texts that are not in the
    index are deduplicated among themselves.
    """
    return _resolve_duplicates(
        _compute_fingerprints(new_documents, F.lit(True)), index
    ).select(*RESULT_COLUMNS)


def deduplicate(documents: DataFrame) -> DataFrame:
    """Return ``RESULT_COLUMNS`` for each row of a corpus with no existing index. Exactly one row per group is kept.

    The lower half of the ID range is indexed as history and every row is looked up; the split point does not affect
    the result. The texts in each group are then compared byte by byte. Rows with null or duplicate IDs are treated
    like any others, texts are never truncated for comparison, and empty input gives an empty result.
    """
    return _deduplicate(documents).select(*RESULT_COLUMNS)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate`` keeps, unchanged."""
    return apply_keep_decisions(documents, _deduplicate(documents))


def _deduplicate(documents: DataFrame) -> DataFrame:
    min_id, max_id = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_new = F.coalesce(
        F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2, F.lit(True)
    )
    fingerprints = _compute_fingerprints(documents, is_new)
    decisions = materialize(
        _resolve_duplicates(
            fingerprints, _index_fingerprints(fingerprints.filter(~F.col("is_new")))
        )
    )
    _verify_duplicate_texts(documents, decisions)
    return decisions


def _remove_whitespace() -> Column:
    text = F.coalesce("text", F.lit(""))
    return functools.reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit("")), WHITE_SPACE, text
    )


def _compute_fingerprints(documents: DataFrame, is_new: Column) -> DataFrame:
    """Fingerprint each row. The result is materialized so that ``serial``, which tells identical rows apart, is stable."""
    fingerprints = documents.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        F.unhex(F.sha2(_remove_whitespace(), 256)).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        is_new.alias("is_new"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return materialize(fingerprints)


def _rank_key(
    chars_col: str, doc_id_col: str, is_new: Column, text_hash_col: str, serial_col: str
) -> Column:
    """Build the sort key for the rows of a duplicate group. The winner sorts first."""
    fields = {
        "shortness": -F.col(chars_col),
        "unnamed": F.isnull(doc_id_col),
        "doc_id": F.col(doc_id_col),
        "is_new": is_new,
    }
    fields |= {"text_hash": F.col(text_hash_col), "serial": F.col(serial_col)}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _row_rank_key() -> Column:
    return _rank_key("chars", "doc_id", F.col("is_new"), "text_hash", "serial")


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards)).cast("int").alias("shard")


def _index_fingerprints(fingerprints: DataFrame) -> DataFrame:
    num_shards = max(MIN_SHARDS, math.ceil(fingerprints.count() / DIGESTS_PER_SHARD))
    winners = fingerprints.groupBy("digest").agg(
        F.min(_row_rank_key()).alias("best"), F.count("*").alias("known_size")
    )
    slot_cols = [
        F.col("best.doc_id").alias("known_id"),
        (-F.col("best.shortness")).alias("known_chars"),
        "known_size",
    ]
    index = (
        winners.select(_shard_id(num_shards), "digest", *slot_cols)
        .groupBy("shard")
        .applyInArrow(_build_shard, _INDEX_SCHEMA)
    )
    return materialize(index.withColumn("shards", F.lit(num_shards)))


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digest_keys(winners)
    perfect_hash = PerfectHash.build(keys)
    order = np.argsort(perfect_hash.slots(keys))
    row = {
        "level_sizes": [perfect_hash.level_sizes],
        "bits": [perfect_hash.bits],
        "digests": [keys[order].tobytes()],
    }
    for name in _SLOT_FIELDS:
        row[name] = pa.ListArray.from_arrays(
            [0, len(keys)], winners[name].take(order).combine_chunks()
        )
    return pa.table({"shard": winners["shard"][:1], **row})


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Return ``probes`` with their slot fields appended. The fields are null for digests that are not in the shard."""
    slot_values = dict.fromkeys(_SLOT_FIELDS, pa.nulls(len(probes), pa.int64()))
    if len(probes) and len(shard):
        keys = _digest_keys(probes)
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        stored_keys = np.frombuffer(shard["digests"][0].as_py(), "<u8").reshape(-1, 4)
        matched_slots = pa.array(
            slots, mask=(slots < 0) | (stored_keys[slots] != keys).any(axis=1)
        )
        slot_values = {
            name: shard[name][0].values.take(matched_slots) for name in _SLOT_FIELDS
        }
    return pa.table({name: probes[name] for name in probes.column_names} | slot_values)


def _digest_keys(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["digest"].to_pylist()), "<u8").reshape(-1, 4)


def _resolve_duplicates(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    probes = fingerprints.groupBy("digest").agg(
        F.min(F.when(F.col("is_new"), _row_rank_key())).alias("best_new"),
        F.min(F.when(~F.col("is_new"), _row_rank_key())).alias("best_old"),
        F.count_if("is_new").alias("new_size"),
        F.count("*").alias("rows"),
    )
    probes = probes.withColumn("shard", _shard_id(num_shards))
    schema = StructType(
        [*probes.schema, *(StructField(name, LongType()) for name in _SLOT_FIELDS)]
    )
    index_by_shard = index.drop("shards").groupBy("shard")
    lookup_results = (
        probes.groupBy("shard")
        .cogroup(index_by_shard)
        .applyInArrow(_probe_shard, schema)
    )
    indexed_rank = _rank_key(
        "known_chars", "known_id", F.lit(False), "best_old.text_hash", "best_old.serial"
    )
    best_indexed = F.when(F.isnotnull("known_size"), indexed_rank)
    group_size = F.col("new_size") + F.coalesce("known_size", F.lit(0))
    groups = lookup_results.select(
        "digest",
        "rows",
        F.least("best_new", best_indexed).alias("best"),
        group_size.alias("size"),
    )
    joined = lookup_join(
        fingerprints,
        groups.filter(F.col("size") > 1),
        ["digest"],
        "left",
        row_count="rows",
    )
    best = F.coalesce("best", _row_rank_key())
    return joined.select(
        *ROW_KEY,
        best.doc_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        best.eqNullSafe(_row_rank_key()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _verify_duplicate_texts(documents: DataFrame, decisions: DataFrame) -> None:
    """Compare the texts in each duplicate group and raise on a hash collision rather than drop a distinct row."""
    duplicate_counts = (
        decisions.filter(F.col("group_size") > 1).groupBy("text_hash").count()
    )
    texts = documents.select("text", text_hash().alias("text_hash"))
    duplicate_texts = lookup_join(
        texts, duplicate_counts, ["text_hash"], row_count="count"
    ).select(_remove_whitespace().alias("text"))
    groups = duplicate_texts.groupBy(F.sha2("text", 256).alias("digest"))
    collision = (
        groups.agg((F.min("text") != F.max("text")).alias("differs"))
        .filter("differs")
        .first()
    )
    if collision:
        raise ValueError(f"Different texts share the digest {collision.digest}")
