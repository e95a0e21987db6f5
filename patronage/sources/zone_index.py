"""A data-skipping index for point lookups in a sorted table.

A *zone* is a contiguous range of rows in one file, the size of a Parquet page. The index stores each zone's min and
max key and a Bloom filter of its keys, two bytes per row in total. The range maps a key to its zone, and the filter
rejects nearly all absent keys. Only files with candidate zones are opened, and only those zones' pages are read.
"""

import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources import filesystem
from patronage.sources.versions import Version, read_across_versions

ZONE_ROWS = 1024
WRITE_OPTIONS = {"parquet.page.row.count.limit": str(ZONE_ROWS)}
# Below these table sizes, in total or per lookup key, a full scan is faster than using the index.
MIN_INDEXED_BYTES = 512 * 1024
MIN_BYTES_PER_KEY = 1024
# Maximum number of key ranges pushed down to the scan. Beyond this, adjacent ranges are merged.
MAX_RANGES = 64

# Each key sets one bit in each part of the Bloom filter, for a false positive rate of about 1 in 400.
_BLOOM_PARTS = 4
_BLOOM_PART_BITS = 4 * ZONE_ROWS


def build(version: Version, name: str, key: str) -> None:
    """Build a zone index on ``key`` for the table ``name`` in ``version``."""
    bloom_parts = (
        F.substring(F.bitmap_construct_agg(bit), 1, _BLOOM_PART_BITS // 8)
        for bit in _bits(F.col("key"))
    )
    zone_id = F.expr(f"_metadata.row_index DIV {ZONE_ROWS}").alias("zone")
    key_locations = version.read(name).select(
        F.col(key).alias("key"), "_metadata.file_name", zone_id
    )
    zones = key_locations.groupBy("file_name", "zone").agg(
        F.min("key").alias("lowest"),
        F.max("key").alias("highest"),
        F.concat(*bloom_parts).alias("filter"),
    )
    version.write(
        _index_table_name(name),
        zones.filter("lowest IS NOT NULL").withColumn("run", F.lit(version.number)),
    )


def exists(version: Version, name: str) -> bool:
    return filesystem.exists(version.spark, f"{version.path}/{_index_table_name(name)}")


def read_matching_zones(
    versions: Sequence[Version], name: str, wanted: DataFrame, key: str
) -> DataFrame:
    """Read a superset of the rows whose ``key`` occurs in ``wanted`` from the table ``name`` across ``versions``.

    The keys in ``wanted`` must fit in each task's memory.
    """
    full_table = read_across_versions(versions, name)
    lookup_keys = (
        wanted.select(F.col(key).try_cast(full_table.schema[key].dataType).alias(key))
        .dropna()
        .distinct()
    )
    arrow_keys = (
        lookup_keys.select(key, F.array(*_bits(F.col(key))).alias("_bits"))
        .toArrow()
        .sort_by(key)
    )
    keys = arrow_keys[key].to_pylist()
    bits = (
        arrow_keys["_bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _BLOOM_PARTS)
    )
    hits = (
        _find_candidate_zones(
            read_across_versions(versions, _index_table_name(name)), keys, bits
        ).collect()
        if keys
        else []
    )
    if not hits:
        return full_table.limit(0)
    folders = {version.number: f"{version.path}/{name}" for version in versions}
    candidate_rows = full_table.sparkSession.read.schema(full_table.schema).parquet(
        *(f"{folders[run]}/{file}" for run, file, _ in hits)
    )
    spans = sorted({tuple(span) for hit in hits for span in hit.spans})
    span_groups = np.array_split(np.array(spans), min(len(spans), MAX_RANGES))
    return candidate_rows.filter(
        _balanced_or(
            [
                F.col(key).between(keys[group.min()], keys[group.max()])
                for group in span_groups
            ]
        )
    )


def _find_candidate_zones(zones: DataFrame, keys: list, bits: np.ndarray) -> DataFrame:
    """Return, per file, the indices in the sorted ``keys`` of each candidate zone's first and last possible match."""
    bit_positions = bits + _BLOOM_PART_BITS * np.arange(_BLOOM_PARTS)

    def probe_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = {}
            for row_index, (min_key, max_key) in enumerate(
                zip(*(batch[bound].to_pylist() for bound in ("lowest", "highest")))
            ):
                start = bisect.bisect_left(keys, min_key)
                stop = bisect.bisect_right(keys, max_key)
                if start < stop:
                    bloom_bits = np.unpackbits(
                        np.frombuffer(batch["filter"][row_index].as_py(), np.uint8),
                        bitorder="little",
                    )
                    if len(
                        match_indices := start
                        + np.flatnonzero(
                            bloom_bits[bit_positions[start:stop]].all(axis=1)
                        )
                    ):
                        spans[row_index] = match_indices[[0, -1]]
            if spans:
                yield batch.select(["run", "file_name"]).take(
                    list(spans)
                ).append_column("span", list(spans.values()))

    overlapping_zones = zones.filter(
        (F.col("highest") >= keys[0]) & (F.col("lowest") <= keys[-1])
    )
    candidate_zones = overlapping_zones.mapInArrow(
        probe_zones, "run int, file_name string, span array<bigint>"
    )
    return candidate_zones.groupBy("run", "file_name").agg(
        F.collect_set("span").alias("spans")
    )


def _bits(key: Column) -> list[Column]:
    return [
        F.pmod(F.shiftright(F.xxhash64(key), 16 * part), F.lit(_BLOOM_PART_BITS))
        for part in range(_BLOOM_PARTS)
    ]


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since Spark traverses expressions recursively."""
    middle = len(conditions) // 2
    return (
        _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
        if middle
        else conditions[0]
    )


def _index_table_name(name: str) -> str:
    return f"{name}_zones"
