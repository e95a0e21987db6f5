"""Benchmark contamination detection using only Spark's built-in functions.

An item is leaked if a document contains at least a ``threshold`` fraction of its distinct word shingles. Standard
MinHash estimates Jaccard similarity, which is near zero for a short item in a long document, so containment is used:

* Items are partitioned by size, in powers of two. An item's sketch is its smallest shingle hashes (bottom-k MinHash).
  Each partition's k exceeds the number of shingles its largest item may be missing, so there are no false negatives.
* A document's sketch is its hashes up to the maximum sketch hash of any partition whose items it is long enough to
  contain. The sketch has to grow with the document because an item may appear anywhere in it.
* Candidate pairs with enough sketch overlap are verified against the actual shingles.

Words are lowercased runs of letters and digits. An item shorter than one shingle must match in full.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import ROW_KEY, apply_keep_decisions, text_hash
from patronage.operators.joins import lookup_join
from patronage.workspace import materialize

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
# Sketch hashes beyond the minimum needed for full recall, so a single common phrase does not produce a candidate.
EXTRA_HASHES = 2
# Maximum number of 64-bit words in the broadcast Bloom filter, regardless of benchmark size.
FILTER_WORDS = 2**20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document row and benchmark item leaked in it.

    The output columns are doc_id, item_id, ``item_shingles``, ``shared`` and ``containment``.

    Null texts and texts without words never match, on either side. IDs may be null or duplicated; identical benchmark
    rows are deduplicated. The cost per text is linear in its length, regardless of how many items it contains. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    return _find_leaks(documents, benchmark, threshold, width).drop("text_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    leaks = _find_leaks(documents, benchmark, threshold, width)
    return apply_keep_decisions(
        documents, leaks.select(*ROW_KEY, F.lit(False).alias("kept"))
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("The threshold must lie in (0, 1] and a shingle needs a word")
    items = materialize(_sketch_benchmark_items(benchmark, threshold, width))
    texts = documents.select("doc_id", "text", text_hash().alias("text_hash"))
    # Safe to collect: one row per power of two and shingle width.
    partitions = (
        items.groupBy("width", "partition")
        .agg(F.min("needed"), F.max(F.array_max("sketch")))
        .collect()
    )
    if not partitions:
        texts, partitions = texts.limit(0), [(width, 0, 1, 0)]
    candidate_pairs = materialize(
        lookup_join(
            _find_candidate_pairs(texts, items, partitions),
            items.drop("sketch"),
            ["item"],
        )
    )
    candidate_texts = materialize(
        lookup_join(
            texts,
            candidate_pairs.select("text_hash").distinct(),
            ["text_hash"],
            "left_semi",
        )
    )
    shared_counts = _count_shared_shingles(
        candidate_texts, candidate_pairs, {item_width for item_width, *_ in partitions}
    )
    return lookup_join(
        candidate_texts.select(*ROW_KEY),
        shared_counts.filter("shared >= needed"),
        ["text_hash"],
    ).select(
        *ROW_KEY,
        "item_id",
        F.col("size").alias("item_shingles"),
        "shared",
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _starts(width: Column) -> Column:
    """Return the zero-based start offsets of the shingles in ``words``, or null if there are none."""
    return F.when(
        F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)
    )


def _shingle_at(start: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, F.col("width")), " ")


def _hash_shingle(shingle: Column) -> Column:
    """Hash a shingle as a word array. This matches document hashing, which passes the words as separate arguments."""
    return F.xxhash64(F.split(shingle, " "))


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    def min_overlap(size: Column) -> Column:
        return F.ceil(size * F.lit(threshold).cast("decimal(10, 9)")).cast("int")

    tokenized = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", _words().alias("words"))
    )
    with_width = tokenized.filter(F.size("words") > 0).withColumn(
        "width", F.least(F.size("words"), F.lit(width))
    )
    size = F.size("shingles")
    items = with_width.withColumn(
        "shingles", F.array_distinct(F.transform(_starts(F.col("width")), _shingle_at))
    )
    items = items.withColumns(
        {"size": size, "needed": min_overlap(size), "partition": F.ceil(F.log2(size))}
    )
    max_size = F.pow(F.lit(2), "partition").cast("int")
    hashes = F.array_sort(F.transform("shingles", _hash_shingle))
    sketch = F.slice(hashes, 1, max_size - min_overlap(max_size) + 1 + EXTRA_HASHES)
    return items.drop("words").withColumns(
        {"sketch": sketch, "item": F.monotonically_increasing_id()}
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: Sequence[tuple]
) -> DataFrame:
    """Return (``text_hash``, ``item``) pairs where the text misses no more sketch hashes than the threshold allows."""
    max_hashes = {}
    for width, _, min_overlap, max_hash in partitions:
        bound = F.when(
            F.size("words") >= min_overlap + width - 1, F.lit(max_hash).cast("long")
        )
        max_hashes[width] = (
            F.greatest(max_hashes[width], bound) if width in max_hashes else bound
        )
    min_sketch_overlap = F.size("sketch") - (F.col("size") - F.col("needed"))
    postings = items.select(
        "item", min_sketch_overlap.alias("required"), F.explode("sketch").alias("hash")
    )
    sketches = materialize(
        _apply_bloom_filter(_hash_document_shingles(texts, max_hashes), postings)
        .select("text_hash", "hash")
        .distinct()
    )
    overlaps = (
        lookup_join(sketches, postings, ["hash"])
        .groupBy("text_hash", "item", "required")
        .count()
    )
    return overlaps.filter("count >= required").select("text_hash", "item")


def _count_shared_shingles(
    candidate_texts: DataFrame, candidate_pairs: DataFrame, widths: set[int]
) -> DataFrame:
    """Count the shingles shared by the text and item of each candidate pair. Each distinct text is shingled once."""
    item_shingles = candidate_pairs.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    unbounded = {
        width: F.when(F.size("words") >= width, F.lit(2**63 - 1)) for width in widths
    }
    hashed = _hash_document_shingles(
        candidate_texts.select("text_hash", "text").distinct(), unbounded
    )
    prefiltered = _apply_bloom_filter(
        hashed, item_shingles.select(_hash_shingle(F.col("shingle")).alias("hash"))
    )
    text_shingles = prefiltered.select(
        "text_hash", _shingle_at(F.col("start")).alias("shingle")
    ).distinct()
    matched = item_shingles.join(text_shingles, ["text_hash", "shingle"], "left_semi")
    shared_count = F.count("*").cast("int").alias("shared")
    return matched.groupBy("text_hash", "item", "item_id", "size", "needed").agg(
        shared_count
    )


def _hash_document_shingles(
    texts: DataFrame, max_hashes: Mapping[int, Column]
) -> DataFrame:
    """Return ``width``, ``start`` and ``hash`` for each shingle whose hash is at most the maximum for its width.

    All widths are computed in a single scan.
    """
    widths = (
        F.struct(F.lit(width).alias("width"), max_hash.alias("ceiling"))
        for width, max_hash in max_hashes.items()
    )
    with_width = texts.select("text_hash", _words().alias("words")).select(
        "*", F.inline(F.array(*widths))
    )
    with_start = with_width.withColumn("start", F.explode(_starts(F.col("width"))))
    words = [
        F.get("words", F.col("start") + offset) for offset in range(max(max_hashes))
    ]
    hashes = (
        F.when(F.col("width") == width, F.xxhash64(*words[:width]))
        for width in max_hashes
    )
    # Emit the hash through explode so that Spark computes it once instead of once per filter that references it.
    return with_start.withColumn(
        "hash", F.explode(F.array(F.coalesce(*hashes)))
    ).filter("hash <= ceiling")


def _apply_bloom_filter(df: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` may be in ``known_hashes``, using a Bloom filter with three bits of one word per hash."""
    word_index = F.pmod(F.shiftright("hash", 18), F.lit(FILTER_WORDS))
    mask = F.lit(0)
    for shift in (0, 6, 12):
        mask = mask.bitwiseOR(
            F.expr(f"shiftleft(1L, CAST(shiftright(hash, {shift}) & 63 AS int))")
        )
    bloom = known_hashes.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    probed = df.join(F.broadcast(bloom), word_index == F.col("word"))
    return probed.filter(F.col("bits").bitwiseAND(mask) == mask).drop("word", "bits")
