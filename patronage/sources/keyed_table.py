"""A merge-on-read table with one row per key, where upserts write only new and changed rows."""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.joins import IncomingBatch, join_on
from patronage.sources import filesystem, zone_index
from patronage.sources.versions import (
    ConcurrentWriteError,
    Version,
    VersionedFolder,
    read_across_versions,
)

COMPACTED = "compacted"
COMPACT_AFTER = 16


def runs_to_merge(sizes: Sequence[int]) -> int:
    """Return how many of the newest sorted runs to compact, given all run sizes from oldest to newest.

    A run is rewritten only once at least ``COMPACT_AFTER`` newer runs have together reached its size. This keeps
    both the run count and write amplification logarithmic in the table size.
    """
    eligible_counts = (
        count
        for count in range(len(sizes), COMPACT_AFTER, -1)
        if 2 * sizes[-count] <= sum(sizes[-count:])
    )
    return next(eligible_counts, 0)


class KeyedTable:
    """The table ``name`` in a versioned folder. For each key, the latest version's row supersedes earlier ones.

    Each version is a *sorted run*: a set of files sorted by key. Sufficiently large runs get a ``zone_index``; set
    ``indexed=False`` for tables with no key lookups. ``logs`` maps additional tables, to which every version
    appends, to their sort columns. Logs are indexed and compacted along with the main table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        keys: Sequence[str],
        logs: Mapping[str, Sequence[str]] | None = None,
        indexed: bool = True,
    ):
        self.folder = VersionedFolder(spark, path)
        self.name = name
        self.keys = list(keys)
        self._logs = dict(logs or {})
        self._orders = {name: self.keys} | self._logs
        self._indexed = indexed

    def last_update(self) -> Version:
        """Return the latest committed version, ignoring compactions."""
        for version in self.folder.newest_first():
            if version.label != COMPACTED:
                return version
        raise FileNotFoundError(f"Nothing has been committed to {self.folder.path}")

    def write(self, version: Version, rows: DataFrame) -> DataFrame:
        """Write new and changed rows to ``version``, and return the stored copy."""
        return self._store(
            version, self.name, rows.withColumn("_version", F.lit(version.number))
        ).drop("_version")

    def append(self, version: Version, log_name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a log as part of ``version``, and return the stored copy."""
        return self._store(version, log_name, rows)

    def log(self, log_name: str) -> DataFrame:
        return read_across_versions(self._live_versions(), log_name)

    def upsert(self, rows: DataFrame, label: str = "upsert") -> None:
        """Commit new and changed rows as a new version, then compact if needed."""
        with self.folder.new_version(label) as version:
            self.write(version, rows)
        self.compact_if_due()

    def changed_in(self, version: Version) -> DataFrame:
        return version.read(self.name).drop("_version")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._live_versions())

    def rows_for(self, batch: IncomingBatch) -> DataFrame:
        """Return the latest stored row for each key in the incoming batch."""
        matched_rows = batch.matching(self.near(batch, self.name), self.keys)
        return (
            self._newest(matched_rows)
            if self._live_versions()[1:]
            else matched_rows.drop("_version")
        )

    def near(self, batch: IncomingBatch, name: str) -> DataFrame:
        """Return a superset of the rows in table or log ``name`` that match ``batch`` on the first sort column.

        When an index lookup is worthwhile, indexed runs are pruned to the zones that may contain a match.
        """
        versions = self._live_versions()
        key = self._orders[name][0]
        indexed_versions = [
            version for version in versions if zone_index.exists(version, name)
        ]
        max_lookup_keys = (
            sum(self._size(version, name) for version in indexed_versions)
            / zone_index.MIN_BYTES_PER_KEY
        )
        if not (indexed_versions and batch.can_list(key, max_lookup_keys)):
            return read_across_versions(versions, name)
        candidate_rows = zone_index.read_matching_zones(
            indexed_versions, name, batch.rows, key
        )
        unindexed_versions = [
            version for version in versions if version not in indexed_versions
        ]
        return (
            candidate_rows.unionByName(read_across_versions(unindexed_versions, name))
            if unindexed_versions
            else candidate_rows
        )

    def compact_if_due(self) -> None:
        """Compact the newest runs selected by ``runs_to_merge``, leaving older and larger runs unchanged.

        If another job commits concurrently, the compacted run would miss its rows, so compaction is deferred.
        """
        live_versions = self._live_versions()
        if len(live_versions) <= COMPACT_AFTER:
            return
        sizes = [
            sum(self._size(version, name) for name in self._orders)
            for version in live_versions
        ]
        if not (count := runs_to_merge(sizes)):
            return
        with suppress(ConcurrentWriteError), self.folder.new_version(
            COMPACTED, after=live_versions[-1]
        ) as version:
            version.write_json(
                "run",
                {
                    "follows": (
                        live_versions[-count - 1].number
                        if live_versions[:-count]
                        else 0
                    )
                },
            )
            self.write(
                version,
                self._current(live_versions[-count:]).repartitionByRange(*self.keys),
            )
            for log_name, sort_columns in self._logs.items():
                self.append(
                    version,
                    log_name,
                    read_across_versions(
                        live_versions[-count:], log_name
                    ).repartitionByRange(*sort_columns),
                )

    def _store(self, version: Version, name: str, rows: DataFrame) -> DataFrame:
        sort_columns = self._orders[name]
        stored_rows = version.write(
            name, rows.sortWithinPartitions(*sort_columns), **zone_index.WRITE_OPTIONS
        )
        if self._indexed and self._size(version, name) >= zone_index.MIN_INDEXED_BYTES:
            zone_index.build(version, name, sort_columns[0])
        return stored_rows

    def _size(self, version: Version, name: str) -> int:
        return filesystem.get_size_bytes(version.spark, f"{version.path}/{name}")

    def _current(self, versions: Sequence[Version]) -> DataFrame:
        base, *deltas = versions
        if not deltas:
            return self.changed_in(base)
        changes = read_across_versions(deltas, self.name)
        unchanged_rows = join_on(
            self.changed_in(base), changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_rows.unionByName(
            self._newest(changes) if deltas[1:] else changes.drop("_version")
        )

    def _live_versions(self) -> list[Version]:
        """Return the versions not superseded by a compaction, oldest first."""
        versions = [self.folder.latest()]
        while previous_number := (
            versions[0].read_json("run")["follows"]
            if versions[0].label == COMPACTED
            else versions[0].number - 1
        ):
            versions.insert(0, self.folder.committed(previous_number))
        return versions

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )
