"""Prefix filter for set similarity joins: under any fixed shingle ordering, two matching sets share a prefix shingle."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import summary_join
from patronage.workspace import materialize


def max_missing_shingles(size: Column, similarity: Fraction) -> Column:
    """Return the maximum number of shingles from a set of ``size`` that a matching set can be missing."""
    numerator = size.cast("long") * (similarity.denominator - similarity.numerator)
    return F.call_function("div", numerator, F.lit(similarity.denominator))


def anchors(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``region``, ``node`` and ``anchor`` rows such that any two matching ``sets`` in a region share an anchor.

    A set's prefix consists of its rarest shingles within its region. Each shingle that appears in more than one prefix
    yields an anchor: the node with the smallest hash among those sets. Shingles from the same passage therefore yield
    the same anchor.
    """
    join_keys = ["region", "shingle"]
    set_window = Window.partitionBy("region", "node")
    shingles = sets.select(
        "region",
        "node",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_counts = shingles.groupBy(*join_keys).count().filter(F.col("count") > 1)
    # Shingles unique to a set are the rarest, so they rank ahead of the shared ones.
    rank = (
        F.col("size")
        - F.count("*").over(set_window)
        + F.row_number().over(set_window.orderBy("count", "shingle"))
    )
    ranked = summary_join(shingles, shared_counts, join_keys).withColumn("place", rank)
    prefixes = materialize(
        ranked.filter(
            F.col("place") <= max_missing_shingles(F.col("size"), similarity) + 1
        ).select(*join_keys, "node")
    )
    anchor = F.min_by("node", F.xxhash64("region", "node")).alias("anchor")
    shingle_anchors = prefixes.groupBy(*join_keys).agg(
        anchor, F.count("*").alias("count")
    )
    return summary_join(
        prefixes, shingle_anchors.filter(F.col("count") > 1), join_keys
    ).select("region", "node", "anchor")
