"""Detect input files with duplicate content without collecting a whole file in one task.

A file's content is its ordered lines, excluding the header; gaps in line numbers are ignored. Its digest is a
polynomial hash of the line hashes. The digest of two consecutive segments can be derived from their own digests, so
blocks are hashed independently and then combined, and block boundaries do not affect the result. Files with equal
digests are then compared line by line, so hash collisions cannot cause false matches.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join, summary_join
from patronage.workspace import materialize

BLOCK_LINES = 2**16
# The modulus is a prime whose square fits in a bigint; the base is a primitive root of that prime.
_MODULUS, _BASE = 2**31 - 1, 48271

_BLOCK_KEY = ["file_name", "block"]


@dataclass(frozen=True)
class FileContents:
    """The ``lines`` of a set of files, split into blocks, and the materialized digests of those ``blocks``."""

    lines: DataFrame
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        block_lines: int = BLOCK_LINES,
        names: DataFrame | None = None,
    ) -> Self:
        """Split numbered ``lines`` into blocks and compute the digest of each block.

        ``block_lines`` limits how many lines of a file a task holds at a time and does not affect the results.
        A ``file_name`` in ``names`` that has no lines is treated as empty, the same as a header-only file.
        """
        if names is not None:
            lines = lines.unionByName(
                names.select("file_name", F.lit(1).alias("line_no")),
                allowMissingColumns=True,
            )
        block = F.expr(f"line_no DIV {block_lines:d}").alias("block")
        lines_with_block = lines.select("file_name", "line_no", "line_text", block)
        return cls(lines_with_block, materialize(_digest_blocks(lines_with_block)))

    def __add__(self, other: Self) -> Self:
        """Union two sets of files. Their file names must not overlap."""
        return type(self)(
            self.lines.union(other.lines), self.blocks.union(other.blocks)
        )

    def fingerprints(self) -> DataFrame:
        """Return each ``file_name`` with its content ``fingerprint``. Collisions are rare but possible."""
        fingerprint = F.xxhash64("lines", "digest", "checksum").alias("fingerprint")
        return _digest_files(self.blocks).select("file_name", fingerprint)

    def originals(self) -> DataFrame:
        """Map each ``file_name`` to its ``original``: the first name, in sort order, among files with the same content."""
        files = _group_matching_files(self.fingerprints(), "fingerprint")
        running_window = (
            Window.partitionBy("file_name")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offsets = self.blocks.select(
            *_BLOCK_KEY,
            "lines",
            (F.sum("lines").over(running_window) - F.col("lines")).alias("before"),
        )
        candidate_blocks = offsets.join(
            files.filter("alike > 1"), "file_name", "left_semi"
        )
        position = F.col("before") + F.row_number().over(
            Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
        )
        candidate_lines = lookup_join(
            self.lines.filter("line_no != 1"),
            candidate_blocks,
            _BLOCK_KEY,
            row_count="lines",
        )
        return _verify_duplicate_groups(
            files,
            candidate_lines.select(
                "file_name", position.alias("position"), "line_text"
            ),
        ).drop("alike")


def originals(
    lines: DataFrame, block_lines: int = BLOCK_LINES, names: DataFrame | None = None
) -> DataFrame:
    """Run ``FileContents.originals`` on a single DataFrame of numbered lines."""
    return FileContents.of(lines, block_lines, names).originals()


def _line_hash() -> Column:
    return F.xxhash64("line_text")


def _digest_blocks(lines: DataFrame) -> DataFrame:
    """Hash each block. The ``checksum`` ignores line order but is wide enough to distinguish billions of unrelated files."""
    hashed_lines = lines.withColumn("hash", F.when(F.col("line_no") != 1, _line_hash()))
    line_digest = F.when(
        F.isnotnull("hash"),
        F.struct("line_no", F.pmod("hash", F.lit(_MODULUS)).alias("digest")),
    )
    segments = F.transform(
        F.sort_array(F.collect_list(line_digest)),
        lambda line: _hash_segment(line.digest, F.lit(_BASE)),
    )
    return hashed_lines.groupBy(*_BLOCK_KEY).agg(
        F.count("hash").alias("lines"),
        F.bit_xor("hash").alias("checksum"),
        _combine_hash_segments(segments).alias("stretch"),
    )


def _digest_files(blocks: DataFrame) -> DataFrame:
    segments = F.sort_array(F.collect_list(F.struct("block", "stretch"))).stretch
    return blocks.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        F.bit_xor("checksum").alias("checksum"),
        _combine_hash_segments(segments).digest.alias("digest"),
    )


def _hash_segment(digest: Column, shift: Column) -> Column:
    """Build a segment struct. ``shift`` is ``_BASE ** line_count`` modulo ``_MODULUS`` and multiplies the preceding digest."""
    return F.struct(
        digest.cast("bigint").alias("digest"), shift.cast("bigint").alias("shift")
    )


def _combine_hash_segments(segments: Column) -> Column:
    def merge(acc: Column, segment: Column) -> Column:
        return _hash_segment(
            (acc.digest * segment.shift + segment.digest) % _MODULUS,
            acc.shift * segment.shift % _MODULUS,
        )

    return F.aggregate(segments, _hash_segment(F.lit(0), F.lit(1)), merge)


def _group_matching_files(files: DataFrame, *keys: str) -> DataFrame:
    """Group files by ``keys`` and return each with its group's first file name (``original``) and size (``alike``)."""
    groups = files.groupBy(*keys).agg(
        F.min("file_name").alias("first"), F.count("*").alias("count")
    )
    grouped_files = summary_join(files, groups, keys).select(
        "file_name", "first", "count"
    )
    return materialize(grouped_files.toDF("file_name", "original", "alike"))


def _verify_duplicate_groups(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each group of ``files`` at the first position where their ``lines`` differ, until no mismatches remain."""
    while True:
        grouped_lines = lookup_join(lines, files, ["file_name"])
        distinct_lines = grouped_lines.select(
            "original", "position", "line_text"
        ).distinct()
        mismatches = (
            distinct_lines.groupBy("original", "position").count().filter("count > 1")
        )
        first_mismatches = materialize(
            mismatches.groupBy("original").agg(F.min("position").alias("position"))
        )
        if first_mismatches.isEmpty():
            return files
        mismatched_lines = lookup_join(
            grouped_lines, first_mismatches, ["original", "position"]
        ).select("file_name", "line_text")
        files = _group_matching_files(
            files.join(mismatched_lines, "file_name", "left"), "original", "line_text"
        )
