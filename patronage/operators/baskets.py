"""Frequent itemset mining and association rules for market basket analysis.

Itemsets grow by one item per pass, as in prefix projection (Pei et al. 2001). Each row represents a frequent itemset in
one basket, along with the basket's suffix: the items that sort after it. Items are ordered by ascending frequency, so
popular items have short suffixes. Only whole baskets and counts are shuffled. MLlib's FP-growth would instead build a
tree of all baskets containing an item in a single task.
"""

import functools
import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import fits_broadcast, lookup_join
from patronage.operators.ranking import compute_running_totals
from patronage.workspace import materialize

MIN_BASKETS = 10
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.25

# Target baskets per partition. One task holds all of their distinct item pairs.
BASKETS_PER_PART = 5_000
# A basket with more items than this generates enough pairs to fill a task on its own.
LARGE_BASKET_ITEMS = 500


class FrequentItemsets(NamedTuple):
    """``sets`` has each itemset's sorted ``items`` and support count (``baskets``), out of ``all_baskets`` in total."""

    sets: DataFrame
    all_baskets: int


def find_frequent_itemsets(
    rows: DataFrame,
    basket: str,
    item: str,
    min_baskets: int = MIN_BASKETS,
    min_share: float = MIN_SUPPORT,
) -> FrequentItemsets:
    """Find itemsets of any size that occur in at least ``min_baskets`` baskets and ``min_share`` of all baskets.

    Rows with a null ``basket`` or ``item`` are ignored, and duplicate rows count once. Baskets are never truncated.
    """
    if min_baskets < 1 or not 0 <= min_share <= 1:
        raise ValueError(
            f"A set needs at least one basket and a share from 0 to 1, not {min_baskets} and {min_share}"
        )
    basket_items = materialize(
        rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna()
    )
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_share)) * total_baskets))
    is_frequent = F.col("count") >= min_count
    # An item's row count bounds its basket count, so prune rare items before the shuffle and deduplicate during it.
    candidate_items = basket_items.groupBy("item").count().filter(is_frequent)
    item_codes = materialize(
        compute_running_totals(
            candidate_items, [F.col("count"), F.col("item")], {"code": F.lit(1)}
        ).rows
    )
    encoded_items = lookup_join(basket_items, item_codes, ["item"], row_count="count")
    # Baskets now hold only candidate items, of which there are at most (mean rows per basket) / min_share.
    baskets = materialize(
        encoded_items.groupBy("basket").agg(
            F.sort_array(F.collect_set("code")).alias("later")
        )
    )
    empty_set = F.array().cast("array<bigint>").alias("set")
    frequent_items = (
        baskets.select(F.explode("later").alias("code"))
        .groupBy("code")
        .count()
        .filter(is_frequent)
    )
    multi_item_baskets = baskets.filter(F.size("later") > 1).select(
        "basket", empty_set, "later"
    )

    levels = [frequent_items.select(F.array("code").alias("set"), "count")]
    projected = _extend_itemsets(multi_item_baskets)
    counts = _count_pairs(
        multi_item_baskets,
        min_count,
        parts=max(1, math.ceil(total_baskets / BASKETS_PER_PART)),
    )
    while not (level := materialize(counts.filter(is_frequent))).isEmpty():
        levels.append(level)
        projected = materialize(
            _extend_itemsets(projected, level).filter(F.size("later") > 0)
        )
        counts = _extend_itemsets(projected).groupBy("set").count()
    itemset_codes = functools.reduce(DataFrame.unionByName, levels).withColumn(
        "code", F.explode("set")
    )
    decoded_groups = lookup_join(
        itemset_codes, item_codes.drop("count"), ["code"]
    ).groupBy("set", F.col("count").alias("baskets"))
    itemsets = decoded_groups.agg(F.sort_array(F.collect_list("item")).alias("items"))
    return FrequentItemsets(itemsets.select("items", "baskets"), total_baskets)


def association_rules(
    found: FrequentItemsets, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Split frequent itemsets into an ``antecedent`` and one ``consequent``, keeping rules that meet ``min_confidence``.

    ``confidence`` is the fraction of baskets with the antecedent that contain the whole itemset. ``lift`` is the
    confidence divided by the fraction of all baskets that contain the consequent.
    """
    itemsets, total_baskets = found
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    rules = exploded.select(
        F.array_except("items", F.array("consequent")).alias("antecedent"),
        "consequent",
        "baskets",
    )
    with_antecedent_count = lookup_join(
        rules, itemsets.toDF("antecedent", "given"), ["antecedent"]
    )
    with_confidence = with_antecedent_count.withColumn(
        "confidence", F.col("baskets") / F.col("given")
    )
    item_counts = (
        itemsets.filter(F.size("items") == 1)
        .select(F.col("items")[0], "baskets")
        .toDF("consequent", "anyway")
    )
    confident_rules = lookup_join(
        with_confidence.filter(F.col("confidence") >= min_confidence),
        item_counts,
        ["consequent"],
    )
    return confident_rules.withColumn(
        "lift", F.col("confidence") * total_baskets / F.col("anyway")
    ).drop("given", "anyway")


def _count_pairs(baskets: DataFrame, min_count: int, parts: int) -> DataFrame:
    """Return the exact ``count`` of every two-item ``set`` in at least ``min_count`` baskets, and of some rarer ones.

    Nearly all pairs are rare, and every task would otherwise shuffle a count for each. Instead, baskets are
    hash-partitioned into ``parts`` partitions, each of which prunes the counts below its share of ``min_count``.
    Assuming the maximum for every pruned count gives an upper bound per pair, and only candidates whose bound reaches
    ``min_count`` are counted exactly. A candidate occurs in at least ``parts`` baskets, which is a fixed fraction of
    the total, so the number of candidates does not grow with the table.

    Large baskets are excluded from the partitions. The bound assumes they contain every pair, and the exact count
    reads them in full.
    """
    is_large = F.size("later") > LARGE_BASKET_ITEMS
    adjusted_min_count = min_count - baskets.filter(is_large).count()
    pair_cols = ["first", "second"]
    pairs = _explode_item_pairs(baskets)
    max_pruned_count = adjusted_min_count // parts - 1
    if parts > 1 and max_pruned_count > 0:
        partition_id = (
            F.pmod(F.xxhash64("basket"), F.lit(parts)).cast("int").alias("part")
        )
        partitioned = (
            baskets.filter(~is_large)
            .select(partition_id, "later")
            .repartitionById(parts, "part")
        )
        # The data is already partitioned by ``part``, so this aggregation needs no extra shuffle.
        local_counts = (
            _explode_item_pairs(partitioned).groupBy("part", *pair_cols).count()
        )
        upper_bound = (
            F.sum(F.col("count") - max_pruned_count) + max_pruned_count * parts
        )
        bounds = (
            local_counts.filter(F.col("count") > max_pruned_count)
            .groupBy(*pair_cols)
            .agg(upper_bound.alias("at_most"))
        )
        candidates = materialize(
            bounds.filter(F.col("at_most") >= adjusted_min_count).select(*pair_cols)
        )
        if fits_broadcast(candidates):
            pairs = pairs.join(F.broadcast(candidates), pair_cols, "left_semi")
    return (
        pairs.groupBy(*pair_cols)
        .count()
        .select(F.array(*pair_cols).alias("set"), "count")
    )


def _explode_item_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per item pair (``first``, ``second``)."""
    exploded = baskets.select("*", F.posexplode("later").alias("place", "first"))
    return exploded.withColumn(
        "second", F.explode(F.slice("later", F.col("place") + 2, F.size("later")))
    )


def _extend_itemsets(projected: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Extend each row's ``set`` by each item of its suffix (``later``), keeping the items after it as the new suffix.

    If ``among`` is given, only the extended itemsets that appear in it are returned.
    """
    exploded = projected.select(
        "set", "later", F.posexplode("later").alias("place", "code")
    )
    extended = exploded.withColumn("set", F.concat("set", F.array("code")))
    if among is not None:
        extended = lookup_join(extended, among, ["set"], "left_semi", row_count="count")
    return extended.select(
        "set", F.slice("later", F.col("place") + 2, F.size("later")).alias("later")
    )
