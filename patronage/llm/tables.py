"""Corpus table reader and DataFrame helpers shared by several operators.

Schemas: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join
from patronage.sources.tables import table_path
from patronage.workspace import materialize

# Composite key that distinguishes corpus rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_hash() -> Column:
    return F.xxhash64("text")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    examples_per_shard: int,
) -> DataFrame:
    """Sample at most ``max_examples`` labelled ids by hash, and return their distinct texts with the mean label.

    Null ids and ``label_col`` values other than 0 and 1 are ignored, and null text is treated as empty. The result is
    materialized in partitions of about ``examples_per_shard`` rows, deterministically shuffled by text hash.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col(label_col).isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg(label_col).alias("label"))
    sampled_labels = materialize(
        mean_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    num_shards = max(1, math.ceil(sampled_labels.count() / examples_per_shard))
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    sharded = texts.withColumn(
        "shard", F.pmod(text_hash(), F.lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    deduplicated = sharded.groupBy("shard", "text").agg(F.avg("label").alias("label"))
    return materialize(deduplicated.sortWithinPartitions(text_hash()).drop("shard"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = _temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: with_struct[temp_col][field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def apply_keep_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` according to ``decisions``, preserving all columns.

    ``decisions`` has the ``ROW_KEY`` columns and ``kept``. Rows without a decision are kept. If a key has several
    decisions, one of its rows is kept if any of them has ``kept`` set, and none otherwise.
    """
    id_col = _temp_column_name()
    hash_col = _temp_column_name()
    kept_col = _temp_column_name()
    dropped_or_duplicate_keys = (
        decisions.groupBy(
            F.col("doc_id").alias(id_col), F.col("text_hash").alias(hash_col)
        )
        .agg(F.bool_or("kept").alias(kept_col), F.count("*").alias("mentions"))
        .filter(~F.col(kept_col) | (F.col("mentions") > 1))
    )
    keyed = documents.withColumns({id_col: F.col("doc_id"), hash_col: text_hash()})
    flagged = lookup_join(
        keyed,
        dropped_or_duplicate_keys,
        [id_col, hash_col],
        "left",
        row_count="mentions",
    )
    deduplicated = flagged.filter(F.col(kept_col)).dropDuplicates([id_col, hash_col])
    return (
        flagged.filter(F.col(kept_col).isNull())
        .unionByName(deduplicated)
        .drop(id_col, hash_col, kept_col)
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
