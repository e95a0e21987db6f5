"""Map rare spelling variants to frequent words at edit distance 1.

Candidate pairs are generated with asymmetric q-chunks (Qin et al. 2011). The shorter word of a pair is split into two
disjoint chunks. A single edit leaves one chunk intact, so it occurs among the other word's positional q-grams, shifted
by at most one. Candidates that share such a q-gram are then verified by edit distance.

Thousands of words can share a chunk, which skews the join. They can differ only in the unmatched span, so in an
oversized bucket that span is split recursively until the bucket is small enough or one character remains. Splitting
never drops a matching pair.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join
from patronage.operators.projection import with_columns_evaluated_once
from patronage.workspace import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
# Minimum ratio of a neighbour's count to a word's count for the neighbour to be its preferred spelling.
DOMINANCE_RATIO = 10
BUCKET_CAPACITY = 64
# Spark's levenshtein is quadratic in string length, so longer unmatched spans are verified by binary search.
MAX_LEVENSHTEIN_LENGTH = 64

# Join key: the length of the chunked word, the start of its unmatched span, and the text around that span.
_BUCKET_KEY = ["size", "start", "matched"]


def word_occurrences(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return doc_id and ``word`` for every maximal run of at least ``min_length`` ``LETTER_PATTERN`` characters.

    Only A-Z are lowercased. Texts are never truncated, null and empty texts yield no rows, and other columns are ignored.
    """
    tokens = F.explode(
        F.regexp_extract_all(
            "text", F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
        )
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word"))
    return with_columns_evaluated_once(
        documents.select("doc_id", tokens.alias("word")), word=word
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences (``n``).

    ``n_near`` counts the neighbours one insertion, deletion or substitution away. The most frequent neighbour, with ties
    broken by code point order, is the word's preferred ``form`` if its count ``form_n`` is at least ``dominance * n``;
    otherwise both are null. ``root`` is the canonical spelling at the end of the ``form`` chain. Null words and other
    columns are ignored, duplicate rows each count, and empty input gives empty output. ``capacity`` does not affect
    the result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form has to be more frequent than its variant, or forms could lead in a circle"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(counts.filter(F.col("n") >= min_count))
    edges = [
        F.struct(F.col(src).word.alias("word"), F.col(dst).alias("near"))
        for src, dst in ("ab", "ba")
    ]
    top_neighbour = F.min(
        F.struct((-F.col("near.n")).alias("rarity"), "near.n", "near.word")
    )
    neighbours = (
        find_one_edit_pairs(words, capacity)
        .select(F.inline(F.array(*edges)))
        .groupBy("word")
    )
    is_dominant = F.col("best.n") >= dominance * F.col("n")
    word_forms = words.join(
        neighbours.agg(F.count("*").alias("n_near"), top_neighbour.alias("best")),
        "word",
        "left",
    ).select(
        "word",
        F.when(is_dominant, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, F.col("best.n")).alias("form_n"),
    )
    return _resolve_canonical_forms(materialize(word_forms), dominance).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Return each pair of the distinct ``words`` (word, n) at edit distance 1 once, as structs ``a`` and ``b``."""
    is_short = F.length("a_rest") <= MAX_LEVENSHTEIN_LENGTH
    passes_prefilter = F.when(
        is_short, F.levenshtein("a_rest", "b_rest", 1) == 1
    ).otherwise(True)
    pairs = (
        candidate_pairs(words, capacity)
        .filter(passes_prefilter)
        .groupBy("a", "b")
        .agg(F.bool_or(is_short).alias("sure"))
    )
    # The binary search has no codegen support, so putting it in the join condition would slow down every candidate.
    return pairs.filter(
        F.col("sure") | _is_one_edit_apart(F.col("a.word"), F.col("b.word"))
    ).drop("sure")


def candidate_pairs(words: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Return the word pairs ``a``, ``b`` that share a bucket, with the unmatched spans where they can differ."""
    # Shift 0 emits a word's chunks, which double as its q-grams for words of the same length. Shift 1 emits its q-grams
    # for words one character shorter. Q-grams at other positions cannot match a chunk, so they are not generated.
    shifted = words.select(
        "word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")
    )
    size = F.length("word") - F.col("shift")
    entries, finished_parts = (
        shifted.withColumns({"size": size, "start": F.lit(0), "stop": size}).filter(
            "size >= 0"
        ),
        [],
    )
    while True:
        entries = materialize(_split_entries(entries))
        oversized = materialize(_find_oversized_buckets(entries, capacity))
        if oversized.isEmpty():
            break
        flagged = lookup_join(
            entries,
            oversized.withColumn("is_crowded", F.lit(True)),
            _BUCKET_KEY,
            "left",
            row_count="count",
        )
        finished_parts.append(flagged.filter(F.isnull("is_crowded")).drop("is_crowded"))
        entries = flagged.filter("is_crowded").drop("is_crowded")
    for part in finished_parts:
        entries = entries.unionByName(part)

    def build_join_side(name: str) -> DataFrame:
        unmatched_span = F.col("word").substr(
            F.col("start") + 1, _span_length() + F.col("shift")
        )
        return entries.select(
            *_BUCKET_KEY,
            "shift",
            F.struct("word", "n").alias(name),
            unmatched_span.alias(f"{name}_rest"),
        )

    joined = (
        build_join_side("a")
        .filter("shift = 0")
        .drop("shift")
        .join(build_join_side("b").hint("merge"), _BUCKET_KEY)
    )
    return joined.filter("shift = 1 OR a_rest < b_rest").select(
        "a", "b", "a_rest", "b_rest"
    )


def _is_one_edit_apart(shorter: Column, longer: Column) -> Column:
    """Check that the words match after their first difference. ``longer`` must have 0 or 1 extra code points."""

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        is_common = (prefix_len + step <= F.length(shorter)) & longer.startswith(
            F.left(shorter, prefix_len + step)
        )
        return F.when(is_common, prefix_len + step).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        suffix_len = F.length(longer) - prefix_len - 1
        return (suffix_len >= 0) & (
            F.right(shorter, suffix_len) == F.right(longer, suffix_len)
        )

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(31))]),
        F.lit(0),
        extend_prefix,
        suffixes_match,
    )


def _span_length() -> Column:
    return F.col("stop") - F.col("start")


def _split_entries(entries: DataFrame) -> DataFrame:
    """Split each entry in two, each matching on one half of its unmatched span. Spans under two characters are kept."""

    def make_span(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"))

    start = F.col("start")
    stop = F.col("stop")
    word = F.col("word")
    middle = F.shiftright(start + stop, 1)
    spans = F.when(
        _span_length() > 1, F.array(make_span(start, middle), make_span(middle, stop))
    ).otherwise(F.array(make_span(start, stop)))
    halves = entries.select("word", "n", "shift", "size", F.inline(spans))
    return halves.withColumn(
        "matched", F.concat(F.left(word, start), F.right(word, F.col("size") - stop))
    )


def _find_oversized_buckets(entries: DataFrame, capacity: int) -> DataFrame:
    """Find splittable buckets over ``capacity``. Those with a one-character span are bounded by the alphabet size."""
    return (
        entries.filter(_span_length() > 1)
        .groupBy(*_BUCKET_KEY)
        .count()
        .filter(F.col("count") > capacity)
    )


def _resolve_canonical_forms(word_forms: DataFrame, dominance: float) -> DataFrame:
    """Add ``root`` by pointer doubling. Counts grow at least ``dominance``-fold per hop, which bounds the chain length."""
    max_ratio = (
        word_forms.filter(F.isnotnull("form"))
        .agg(F.max("form_n") / F.min("n"))
        .first()[0]
        or 1
    )
    pointers = word_forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    hops = 1
    while hops + 1 <= math.log(max_ratio, dominance) + 1e-9:
        next_pointers = pointers.select(
            F.col("word").alias("root"), F.col("root").alias("onward")
        )
        joined = lookup_join(pointers, next_pointers, ["root"], "left")
        pointers = materialize(
            joined.select("word", F.coalesce("onward", "root").alias("root"))
        )
        hops = 2 * hops
    return word_forms.join(pointers, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
