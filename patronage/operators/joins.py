"""Joins between a large, possibly skewed table and a table with unique keys.

All joins are null-safe: a null key matches a null key.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from patronage.workspace import materialize

BROADCAST_BYTES = 64 * 1024**2
# A key with more rows than this is a hot key, and is split into salt buckets of about this size.
ROWS_PER_SLOT = 1_000_000
# Keys beyond this limit hold too small a share of the rows to cause straggler tasks.
MAX_SALTED_KEYS = 100_000

# Batches with at most this many distinct keys push down an IN filter; larger ones push down a range filter.
MAX_IN_LIST_KEYS = 100

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, which appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers one scan of ``df``."""
    return df.agg(estimate_total_bytes(df)).first()[0] <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: str | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df``, which has one or a few rows per key.

    The lookup is broadcast if its estimated size allows. Otherwise both sides are shuffled and hot keys are
    salted. Detecting hot keys takes an extra scan of ``rows``, unless ``row_count`` names a lookup column
    that holds the number of rows per key. That column is dropped from the result.
    """
    lookup_df = materialize(lookup_df)
    values_df = lookup_df.drop(row_count) if row_count else lookup_df
    if fits_broadcast(values_df):
        return join_on(rows, F.broadcast(values_df), keys, how)
    counts_df = (
        lookup_df.select(*keys, F.col(row_count).alias("count"))
        if row_count
        else rows.groupBy(*keys).count()
    )
    return _salted_join(rows, values_df, keys, how, counts_df)


def summary_join(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that scales with them and whose ``count`` column holds the row count per key.

    Adaptive query execution cannot split a join that reuses an aggregate's partitioning, so the aggregate is
    materialized first. Any hot keys are salted.
    """
    summary_df = materialize(summary_df)
    if summary_df.filter(F.col("count") > ROWS_PER_SLOT).isEmpty():
        return join_on(rows, summary_df, keys, how)
    return _salted_join(rows, summary_df, keys, how, summary_df)


def salt_bucket_count(rows: Column) -> Column:
    """Return the number of salt buckets for a key whose row count is ``rows``."""
    return F.ceil(rows / ROWS_PER_SLOT)


class IncomingBatch:
    """An incoming batch, materialized and profiled once, whose keys are looked up in large stored tables.

    The batch's keys, or their range, are pushed down to the scan, which enables data skipping on files sorted by
    key. The keys of a small batch are also broadcast, so the historical data is never shuffled.
    """

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        pushdown_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, StringType | IntegralType)
        ]
        agg_funcs = (
            F.min,
            F.max,
            F.approx_count_distinct,
            lambda name: F.bool_or(F.isnull(name)),
        )
        stat_exprs = (
            F.struct(*(agg_func(f"`{name}`") for agg_func in agg_funcs))
            for name in pushdown_cols
        )
        total_bytes, *stats = self.rows.agg(
            estimate_total_bytes(rows), *stat_exprs
        ).first()
        self._is_small = total_bytes <= BROADCAST_BYTES
        self._summaries = dict(zip(pushdown_cols, stats, strict=True))

    def can_list(self, key: str, max_distinct: float) -> bool:
        """Return whether the values of ``key`` can be used as a literal list.

        The batch must be small enough to broadcast, and ``key`` must be a string or integral column with no nulls
        and an approximate distinct count of at most ``max_distinct``.
        """
        if not self._is_small or key not in self._summaries:
            return False
        *_, distinct_count, has_null = self._summaries[key]
        return distinct_count <= max_distinct and not has_null

    def matching(self, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``stored_df`` whose key occurs in the batch."""
        keys_df = self.rows.select(*keys)
        pruned_df = stored_df.filter(self._may_match(keys[0]))
        return join_on(
            pruned_df,
            F.broadcast(keys_df) if self._is_small else keys_df.distinct(),
            keys,
            "left_semi",
        )

    def unseen(
        self, stored_df: DataFrame, keys: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the batch rows whose key is not in ``stored_df``.

        If given, ``among`` is filtered instead, and must be derived from the batch.
        """
        stored_df = stored_df.select(*keys)
        if self._is_small:
            existing_keys_df = F.broadcast(self.matching(stored_df, keys).distinct())
        else:
            existing_keys_df = stored_df.filter(self._may_match(keys[0])).distinct()
        return join_on(
            self.rows if among is None else among, existing_keys_df, keys, "left_anti"
        )

    def _may_match(self, key: str) -> Column:
        """Build a predicate that holds for all batch values of ``key`` and can be pushed down to Parquet statistics."""
        if key not in self._summaries:
            return F.lit(True)
        min_value, max_value, distinct_count, has_null = self._summaries[key]
        condition = F.col(key).between(min_value, max_value)
        if 0 < distinct_count <= MAX_IN_LIST_KEYS:
            condition = F.col(key).isin(
                [row[0] for row in self.rows.select(key).dropna().distinct().collect()]
            )
        return condition | F.isnull(key) if has_null else condition


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    counts_df: DataFrame,
) -> DataFrame:
    """Join after splitting each hot key into salt buckets by its ``count`` and replicating its lookup row to each."""
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    hot_keys_df = materialize(
        counts_df.filter(F.col("count") > ROWS_PER_SLOT)
        .groupBy(key_hash.alias("_fingerprint"))
        .agg(salt_bucket_count(F.max("count")).alias("_slots"))
        .orderBy(F.desc("_slots"))
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = F.coalesce("_slots", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_fingerprint"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*hot_keys_df.columns)

    # Salting by partition ID spreads identical rows, reads no columns, and is stable across retries. A key that spans
    # few partitions uses few buckets, but its row count is then bounded by the size of those partitions.
    salted_df = with_salt(rows, F.spark_partition_id() % num_buckets)
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join: identical rows compress so well that Spark might broadcast them, and all replicas of
    # their lookup row are in a single task.
    return join_on(salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    field_sizes = [_variable_width_bytes(field) for field in df.schema]
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(field_sizes)).cast(
        "bigint"
    )
    row_bytes = sum(
        (F.coalesce(size, F.lit(0)) for size in field_sizes if size is not None),
        fixed_bytes,
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _variable_width_bytes(field: StructField) -> Column | None:
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, StringType | BinaryType):
        return F.octet_length(quoted_name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        # Cast to a string, each element takes at least three characters, including the separator.
        return F.octet_length(F.col(quoted_name).cast("string")) * (_FIELD_BYTES // 3)
    return None
