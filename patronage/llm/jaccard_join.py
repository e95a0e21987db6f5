"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join itself is the pivot-based join in ``voronoi``. Unrelated documents are all at distance 1 from every pivot,
where the triangle inequality prunes nothing, so the initial regions come from two filters with no false negatives:

1. Unique-shingle filter: a set cannot match any other if it has more unique shingles than the threshold allows a match
   to be missing. Counting a fixed fraction of the hash range is enough to rule out most documents.
2. Prefix filter: matching sets share one of their rarest shingles. Sets connected through such shingles form a region.

Shingles are compared by 64-bit hash and whole sets by 128-bit digest. Identical sets are deduplicated before the join.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import arrays, prefix_filter, voronoi
from patronage.llm.components import connected_components
from patronage.llm.tables import (
    ROW_KEY,
    apply_keep_decisions,
    text_hash,
    with_struct_fields,
)
from patronage.operators.joins import lookup_join, summary_join
from patronage.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
REGION_CAPACITY = 512
# The unique-shingle filter samples this multiple of the fraction of shingles that a match may be missing.
PROBE_MARGIN = 1.35

# Byte-to-symbol lookup table for tokenization: 0 for ASCII whitespace, otherwise the lowercased byte plus one.
_SYMBOLS = np.array(
    [
        0 if bytes([byte]).isspace() else bytes([byte]).lower()[0] + 1
        for byte in range(256)
    ],
    np.uint16,
)


def near_duplicate_components(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and ``n_links`` (the number of matching rows) for each row.

    Texts are split on ASCII whitespace and A-Z are lowercased. A text's shingle set is its distinct runs of ``width``
    words, or the whole word sequence if it is shorter. Null texts and texts without words match nothing.
    ``component_id`` is the smallest doc_id in the connected component, and is null only if all of its IDs are null.
    Duplicate rows match each other. Texts are never truncated, other columns are ignored, and empty input gives an
    empty result. ``capacity`` limits the number of sets per task and does not affect the result.
    """
    return _compute_components(documents, similarity, width, capacity).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the row with the smallest doc_id (nulls last) from each connected component, unchanged."""
    return apply_keep_decisions(
        documents, _compute_components(documents, similarity, width, REGION_CAPACITY)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    data, starts = arrays.utf8_bytes(texts)
    words = arrays.WordSpans(_SYMBOLS.take(data), starts)
    hashes = np.pad(words.hashes(), (0, width))
    num_words = len(hashes) - width
    remaining = np.repeat(words.first_of_text[1:], words.per_text) - np.arange(
        num_words
    )
    sums = np.zeros(num_words, np.uint64)
    for offset, factor in enumerate(
        arrays.splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        sums += hashes[offset : offset + num_words] * factor * (remaining > offset)
    shingles = arrays.splitmix64(sums).view(np.int64)
    sizes = np.maximum(words.per_text - width + 1, np.minimum(words.per_text, 1))
    spans = zip(words.first_of_text[:-1], sizes, strict=True)
    return [arrays.distinct(shingles[start : start + size]) for start, size in spans]


def _compute_components(
    documents: DataFrame, similarity: float, width: int, capacity: int
) -> DataFrame:
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError("The similarity must lie in (0, 1] and a shingle needs a word")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select("doc_id", "text", text_hash().alias("text_hash"))
    summaries = materialize(
        _summarize_shingle_sets(
            texts, _find_candidate_texts(texts, threshold, width), width
        )
    )
    rank_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    distinct_sets = materialize(
        summaries.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(rank_key).alias("first"),
            F.count("*").alias("copies"),
            F.first("shingles", True).alias("shingles"),
        )
        .filter((F.col("copies") > 1) | F.isnotnull("shingles"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    sets = distinct_sets.filter(F.isnotnull("shingles")).select(
        "node", "copies", "shingles"
    )
    joined = materialize(
        voronoi.join_regions(
            sets.join(_assign_regions(sets, threshold), "node"), threshold, capacity
        )
    )

    link_counts = joined.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = materialize(
        distinct_sets.drop("shingles")
        .join(connected_components(joined), "node", "left")
        .join(link_counts, "node", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            }
        )
        .filter(F.col("links") > 0)
    )
    representatives = linked_sets.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("count")
    )
    assignments = summary_join(linked_sets, representatives, ["root"]).select(
        "digest", "leader", "links", "copies"
    )
    representative = F.coalesce("leader", rank_key)
    return lookup_join(
        summaries.drop("shingles"), assignments, ["digest"], "left", row_count="copies"
    ).select(
        *ROW_KEY,
        "n_shingles",
        representative.doc_id.alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        representative.eqNullSafe(rank_key).alias("kept"),
    )


def _find_candidate_texts(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the ``text_hash`` of every text that passes the unique-shingle filter."""
    hash_cutoff = min(int(PROBE_MARGIN * (1 - threshold) * 2**64) - 2**63, 2**63 - 1)

    def sample_shingles(batch: pa.Array) -> pa.StructArray:
        sets = shingle_sets(batch, width)
        samples = arrays.to_list_array(
            [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in sets], np.int64
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int32()), samples], ["size", "probes"]
        )

    sampled = with_struct_fields(
        texts,
        arrays.make_text_udf(sample_shingles, "size int, probes array<long>")("text"),
    )
    # Append the text's hash as a sentinel shingle so that texts with no unique shingles still appear in the counts.
    with_sentinel = F.array_append("probes", F.col("text_hash"))
    shingles = sampled.select(
        "text_hash", "size", F.explode(with_sentinel).alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("text_hash").alias("text_hash"),
        F.max("text_hash").alias("last"),
        F.max("size").alias("size"),
    )
    unique_counts = (
        shingle_stats.filter(F.col("text_hash") == F.col("last"))
        .groupBy("text_hash", "size")
        .count()
    )
    max_missing = prefix_filter.max_missing_shingles(F.col("size"), threshold)
    return (
        unique_counts.filter(F.col("count") - 1 <= max_missing)
        .select("text_hash")
        .distinct()
    )


def _summarize_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the size and digest of each row's shingle set, plus the ``shingles`` themselves for ``candidates``."""

    def summarize(batch: pa.Array, is_candidate: pa.Array) -> pa.StructArray:
        sets = shingle_sets(batch, width)
        digests = pa.array(
            [hashlib.sha256(hashes).digest()[:16] for hashes in sets], pa.binary()
        )
        candidate_sets = [
            hashes if keep else hashes[:0]
            for hashes, keep in zip(sets, is_candidate.to_pylist(), strict=True)
        ]
        fields = [
            pa.array(map(len, sets), pa.int64()),
            digests,
            arrays.to_list_array(candidate_sets, np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "shingles"])

    flagged = lookup_join(
        texts, candidates.withColumn("wanted", F.lit(True)), ["text_hash"], "left"
    )
    summarize_udf = arrays.make_text_udf(
        summarize, "n_shingles long, digest binary, shingles array<long>"
    )
    summaries = with_struct_fields(flagged, summarize_udf("text", "wanted"))
    shingles = F.when(F.size("shingles") > 0, F.col("shingles"))
    return summaries.select(
        *ROW_KEY, "n_shingles", "digest", shingles.alias("shingles")
    )


def _assign_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node`` and ``region`` for each set that shares a prefix shingle with another set."""
    edges = prefix_filter.anchors(
        sets.withColumn("region", F.lit(0)), threshold
    ).withColumnRenamed("anchor", "other")
    members = connected_components(edges).withColumnRenamed("root", "region")
    return members.union(members.select("region", "region").distinct())
