"""Deduplicate and count rows with bounded task sizes, whether the data is mostly unique or heavily skewed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import estimate_total_bytes
from patronage.operators.sieve import FILTER_WORDS, split_by_bloom_filter

BYTES_PER_TASK = 128 * 1024**2
# Use enough buckets that a row whose duplicates fill a task shares its bucket with only a tiny fraction of other rows.
_NUM_BUCKETS = 2**16

# Bloom prefiltering pays off if the table exceeds the maximum filter size and duplicates are too few to saturate it.
MIN_PREFILTER_BYTES = 64 * 1024**2
MAX_DUPLICATE_CANDIDATE_RATIO = 0.25
MAX_PREFILTER_DUPLICATES = 24 * FILTER_WORDS
# Duplicates share a bucket, so sampling every Nth bucket estimates the duplicate rate. This only affects performance.
_PROBE_SAMPLE_INTERVAL = 256


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Scans ``df`` several times.

    A plain aggregation holds all distinct rows of an input split, and then those of a fixed fraction of the table.
    This function repartitions first, choosing the partition count from the data size. Only skewed buckets, which would
    fill a task on their own, are pre-aggregated before the shuffle, so a hot row's duplicates never land in one task.

    When duplicates are rare, only fingerprints are shuffled at first. A row with a unique fingerprint has no duplicate
    and skips the shuffle. The remaining rows are compared on all columns, so hash collisions never merge distinct rows.
    """
    fingerprint = F.xxhash64(*df.columns)
    bucket = F.pmod(fingerprint, F.lit(_NUM_BUCKETS))
    sampled_hash = F.when(bucket % _PROBE_SAMPLE_INTERVAL == 0, fingerprint)
    bucket_stats = df.groupBy(bucket.alias("bucket")).agg(
        estimate_total_bytes(df).alias("bytes"),
        F.count(sampled_hash).alias("probed"),
        F.count_distinct(sampled_hash).alias("different"),
    )
    is_skewed = F.col("bytes") > BYTES_PER_TASK
    totals = (
        F.coalesce(F.sum(F.when(~is_skewed, F.col(name))), F.lit(0))
        for name in bucket_stats.columns[1:]
    )
    skewed_buckets, unskewed_bytes, sample_size, sample_distinct = bucket_stats.agg(
        F.collect_list(F.when(is_skewed, F.col("bucket"))), *totals
    ).first()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(unskewed_bytes / BYTES_PER_TASK),
    )
    duplicates_are_rare = sample_size - sample_distinct <= min(
        sample_size * MAX_DUPLICATE_CANDIDATE_RATIO,
        MAX_PREFILTER_DUPLICATES / _PROBE_SAMPLE_INTERVAL,
    )

    unskewed_df = df.filter(~bucket.isin(skewed_buckets))
    if duplicates_are_rare and unskewed_bytes > MIN_PREFILTER_BYTES:
        counts = _count_with_prefilter(unskewed_df, num_partitions)
    else:
        counts = _repartition_and_count(unskewed_df, num_partitions)
    return (
        counts.union(_count_by_all_columns(df.filter(bucket.isin(skewed_buckets))))
        if skewed_buckets
        else counts
    )


def _count_with_prefilter(df: DataFrame, num_partitions: int) -> DataFrame:
    hashed_df = df.withColumn("_fingerprint", F.xxhash64(*df.columns))
    duplicate_hashes = _repartition_and_count(
        hashed_df.select("_fingerprint"), num_partitions
    ).filter(F.col("copies") > 1)
    candidates_df, unique_df = (
        split.drop("_fingerprint")
        for split in split_by_bloom_filter(
            hashed_df, duplicate_hashes, ["_fingerprint"]
        )
    )
    return _repartition_and_count(candidates_df, num_partitions).union(
        unique_df.withColumn("copies", F.lit(1).cast("bigint"))
    )


def _repartition_and_count(df: DataFrame, num_partitions: int) -> DataFrame:
    return _count_by_all_columns(df.repartition(num_partitions, *df.columns))


def _count_by_all_columns(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
