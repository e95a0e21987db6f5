"""Classify URLs with allow/block rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates forwards along links from trusted seeds (TrustRank, Gyöngyi et al. 2004). Distrust propagates backwards
from blocked seeds to the hosts that link to them (Anti-TrustRank, Krishnan and Raj 2006). Both are personalised
PageRank, scaled so that a fully trusted or blocked seed starts at 1 regardless of graph size.
"""

import functools
import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join, salt_bucket_count, summary_join
from patronage.workspace import cached, materialize

ALLOW, BLOCK = "allow", "block"
# Compact the increments after this many hops to bound the number of materialised tables and the size of the query plan.
HOPS_PER_SUM = 16

_NODE_KEY = ["trusts", "host"]
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, and the host's trust and distrust for each row of ``pages``.

    The longest matching rule applies, and block rules win ties. A page with no matching rule is blocked if its host's
    distrust exceeds its trust by at least ``threshold``. A host's seed trust and distrust are the fractions of its
    pages that the rules allow and block; ``seeds`` (host, trust, distrust) adds known hosts. A URL that is null or
    lacks ``://`` has an empty host and path, and is excluded from propagation. Null html has no links. Scores are
    accurate to within ``tolerance`` times the threshold, or ``tolerance`` itself if the threshold is 0. Pages are never
    truncated, duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    parsed = pages.select("page_id", "html", *_parse_host_and_path())
    with_rules = parsed.select(
        "page_id", "host", "path", _longest_matching_rule(rules).alias("best")
    )
    fractions = [
        F.avg(F.col("best.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    ]
    seed_scores = (
        with_rules.filter(F.col("host") != "")
        .groupBy("host")
        .agg(fractions[0].alias("trust"), fractions[1].alias("distrust"))
    )
    if seeds is not None:
        seed_scores = seed_scores.unionByName(
            seeds.select(_ascii_lower(F.col("host")).alias("host"), "trust", "distrust")
        )
    scores = propagate_trust(
        extract_host_links(pages),
        seed_scores.filter(F.col("host") != ""),
        damping,
        tolerance * (abs(threshold) or 1),
    )
    scored = lookup_join(with_rules, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("best.verdict", graph_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("best.name").alias("rule"),
        verdict,
        "trust",
        "distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct (``source``, ``target``) host pairs from anchor tags, excluding same-host links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        _parse_host_and_path()[0].alias("source"), F.explode(targets).alias("target")
    )
    normalised = links.withColumn("target", _ascii_lower(F.col("target")))
    return normalised.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every seed and every host that their scores propagate to.

    Each host splits a ``damping`` fraction of its incoming score evenly among its neighbours. Only the latest
    increments are propagated, until the remaining hops could add at most ``tolerance`` in each direction. No score is
    underestimated by more than that, regardless of the number of seeds. Seed scores must be finite. To mitigate skew,
    the edges of high-degree hosts are salted and their increments are replicated to each salt bucket. The edges are
    partitioned and sorted once, so each hop shuffles and materialises only the increments.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("The damping must lie in [0, 1) and the tolerance above 0")
    edges, hubs = _build_salted_edges(links)
    score_entries = F.explode(
        F.create_map(F.lit(True), "trust", F.lit(False), "distrust")
    ).alias("trusts", "moving")
    seed_scores = (
        seeds.select("host", score_entries)
        .filter(F.col("moving") > 0)
        .withColumn("moving", F.col("moving").cast("double"))
    )
    frontier = _sum_increments([lookup_join(seed_scores, hubs, _NODE_KEY, "left")])
    increments = [frontier]
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Unlike a checkpoint, a cache preserves partitioning. Lost partitions are recomputed from the materialised edges.
    with cached(
        edges.repartition(num_partitions, *_NODE_KEY, "slot").sortWithinPartitions(
            *_NODE_KEY, "slot"
        )
    ) as graph:
        while _residual_bound(frontier, damping) > tolerance:
            if len(increments) > HOPS_PER_SUM:
                increments = [_sum_increments(increments)]
            frontier = _sum_increments([_hop(frontier, graph, damping)])
            increments.append(frontier)
    conditions = {"trust": F.col("trusts"), "distrust": ~F.col("trusts")}
    totals = [
        F.sum(F.col("moving") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        functools.reduce(DataFrame.unionByName, increments).groupBy("host").agg(*totals)
    )


def _build_salted_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the salted edges in both directions, and the salt bucket count (``slots``) of hosts with more than one.

    Each edge has its salt (``slot``), its host's out-degree (``count``), and the bucket count of its ``receiver``
    (``slots``, null if there is only one bucket).
    """
    both_directions = F.array(
        F.struct(
            F.lit(True).alias("trusts"),
            F.col("source").alias("host"),
            F.col("target").alias("receiver"),
        ),
        F.struct(
            F.lit(False).alias("trusts"),
            F.col("target").alias("host"),
            F.col("source").alias("receiver"),
        ),
    )
    edges = materialize(links.select(F.inline(both_directions)))
    degrees = materialize(edges.groupBy(*_NODE_KEY).count())
    num_buckets = salt_bucket_count(F.col("count"))
    hubs = materialize(
        degrees.select(*_NODE_KEY, num_buckets.alias("slots")).filter("slots > 1")
    )
    salted = summary_join(edges, degrees, _NODE_KEY).withColumn(
        "slot", F.pmod(F.xxhash64("receiver"), num_buckets)
    )
    return (
        lookup_join(
            salted,
            hubs.withColumnRenamed("host", "receiver"),
            ["trusts", "receiver"],
            "left",
        ),
        hubs,
    )


def _hop(moving: DataFrame, graph: DataFrame, damping: float) -> DataFrame:
    replicated = moving.select(
        *_NODE_KEY,
        "moving",
        F.expr("explode(sequence(0, coalesce(slots, 1) - 1)) AS slot"),
    )
    contribution = (damping * F.col("moving") / F.col("count")).alias("moving")
    joined = replicated.join(graph.hint("merge"), [*_NODE_KEY, "slot"])
    return joined.select(
        "trusts", F.col("receiver").alias("host"), "slots", contribution
    )


def _sum_increments(increments: Sequence[DataFrame]) -> DataFrame:
    combined = functools.reduce(DataFrame.unionByName, increments)
    return materialize(
        combined.groupBy(*_NODE_KEY, "slots").agg(F.sum("moving").alias("moving"))
    )


def _residual_bound(moving: DataFrame, damping: float) -> float:
    """Return an upper bound on the score that further hops can add in either direction.

    The bound is the sum of a geometric series, all of which reaches a single host in the worst case.
    """
    residuals = [
        total for _, total in moving.groupBy("trusts").agg(F.sum("moving")).collect()
    ]
    if not all(map(math.isfinite, residuals)):
        raise ValueError("The seeds' trust and distrust must be finite")
    return max(residuals, default=0.0) * damping / (1 - damping)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    return _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias(
        "host"
    ), F.regexp_extract(url, _URL_PATTERN, 2).alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must allow or block: {rule}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        candidates.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )
