"""Versioned output folders with atomic commits and immutable history.

Each job run writes its Parquet tables to a new version folder, then records that folder in
``_committed``. Readers see only committed versions, so reruns do not duplicate rows, partial
writes are invisible, and nothing is ever overwritten.

A run claims its version number by renaming a folder that already contains its commit marker. When runs commit
concurrently, only the first places its marker directly under that number. Any other rename either fails or nests
its folder inside the first, where readers ignore it. No locks are used, so a failed run cannot leave a stale one.
This requires atomic folder renames, as on HDFS; on other file systems, commit one run at a time.

Commits are numbered consecutively, so the latest is found by binary search without listing the history.

    output/
        _committed/000001/000001.5f3a9c1e.run
        _labels/batch-7/000002.0c41d7aa.batch-7
        000001.5f3a9c1e.run/segments/part-00000.parquet
"""

import bisect
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.sources import filesystem

_CLAIM_PREFIX = "claim-"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to a folder while this one was writing to it."""


@dataclass(frozen=True)
class Version:
    """The tables written by a single job run."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the stored copy."""
        folder = f"{self.path}/{name}"
        df.write.options(**options).partitionBy(*partition_by).parquet(folder)
        # Save the schema separately: an empty partitioned table has no data files to infer it from.
        filesystem.write_text(self.spark, f"{folder}/_schema.json", df.schema.json())
        return _read(self.spark, [folder], df.schema)

    def read(self, name: str) -> DataFrame:
        return read_across_versions([self], name)

    def write_json(self, name: str, content: dict) -> None:
        filesystem.write_text(
            self.spark, f"{self.path}/{name}.json", json.dumps(content)
        )

    def read_json(self, name: str) -> dict:
        return json.loads(filesystem.read_text(self.spark, f"{self.path}/{name}.json"))


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Commits are never removed, so the search for the latest can resume from the last one seen.
        self._seen = 0

    def newest_first(self) -> Iterator[Version]:
        """Iterate lazily over the committed versions, newest first."""
        return map(self.committed, range(self.count(), 0, -1))

    def count(self) -> int:
        step = 1
        while self.committed(self._seen + step):
            self._seen, step = self._seen + step, 2 * step
        search_range = range(self._seen + 1, self._seen + step)
        self._seen += bisect.bisect_left(
            search_range, True, key=lambda number: not self.committed(number)
        )
        return self._seen

    def find(self, label: str) -> Version | None:
        """Return the version committed under ``label``, if any, so that a job can detect completed work."""
        attempts = map(
            self._version,
            filesystem.names_in(self.spark, f"{self.path}/_labels/{label}"),
        )
        return next(
            (
                version
                for version in attempts
                if self.committed(version.number) == version
            ),
            None,
        )

    def latest(self) -> Version:
        if not (version := next(self.newest_first(), None)):
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return version

    @contextmanager
    def new_version(
        self, label: str = "run", after: Version | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error.

        Raises ``ConcurrentWriteError`` if another job commits first, so data read from this folder in the block is
        still current at commit. If the write depends on an earlier read, pass the then-latest version as ``after``.
        """
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"A label is made of letters, digits, '_' and '-', not {label!r}"
            )
        number = (after.number if after else self.count()) + 1
        name = f"{number:06d}.{uuid.uuid4().hex[:8]}.{label}"
        yield self._version(name)
        filesystem.write_text(self.spark, f"{self.path}/_labels/{label}/{name}", "")
        committed_version = self.committed(number) or self._claim(number, name)
        if committed_version != self._version(name):
            raise ConcurrentWriteError(
                f"{committed_version.path} was committed in the meantime; run the job again"
            )

    def committed(self, number: int) -> Version | None:
        names = filesystem.names_in(self.spark, f"{self.path}/_committed/{number:06d}")
        return next(
            (
                self._version(name)
                for name in names
                if not name.startswith(_CLAIM_PREFIX)
            ),
            None,
        )

    def _claim(self, number: int, name: str) -> Version:
        """Try to commit ``name`` as ``number``, and return the version actually committed under that number."""
        claim_path = f"{self.path}/_committed/{_CLAIM_PREFIX}{name}"
        filesystem.write_text(self.spark, f"{claim_path}/{name}", "")
        filesystem.move(self.spark, claim_path, f"{self.path}/_committed/{number:06d}")
        if not (committed_version := self.committed(number)):
            raise OSError(f"Cannot commit {self.path}/{name}")
        return committed_version

    def _version(self, name: str) -> Version:
        number, _, label = name.split(".")
        return Version(self.spark, f"{self.path}/{name}", int(number), label)


def read_across_versions(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the union of the table ``name`` across ``versions``."""
    spark = versions[0].spark
    folders = [f"{version.path}/{name}" for version in versions]
    schema = json.loads(filesystem.read_text(spark, f"{folders[-1]}/_schema.json"))
    return _read(spark, folders, StructType.fromJson(schema))


def _read(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(*folders)
    return df if df.columns == schema.names else df.select(*schema.names)
