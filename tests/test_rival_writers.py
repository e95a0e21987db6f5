"""Tests for concurrent writes to one folder: only one conflicting commit succeeds and no committed data is lost."""

import functools
import threading

import pytest

from patronage.jobs.contact_table import ContactTable
from patronage.jobs.customer_ledger import CustomerLedger
from patronage.plans import upkeep_sql
from patronage.sources import filesystem, keyed_table
from patronage.sources.keyed_table import COMPACTED, KeyedTable
from patronage.sources.local import create_local_dataframe
from patronage.sources.model_registry import ModelRegistry, Release
from patronage.sources.tables import read_table
from patronage.sources.versions import ConcurrentWriteError, VersionedFolder
from patronage.workspace import run_concurrently
from tests.comparing import assert_matches_sql, assert_rows_equal


def inject_before_next_call(monkeypatch, target, name: str, callback) -> None:
    """Patch the function ``name`` on ``target`` to run ``callback`` once, just before its next call."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        callback()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def commit(spark, folder, label: str, work=lambda: None) -> str | None:
    try:
        with VersionedFolder(spark, str(folder)).new_version(label):
            work()
    except ConcurrentWriteError:
        return None
    return label


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    barrier = threading.Barrier(6, timeout=60)
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in range(1, 9):
        labels = [f"run-{version_number}-{writer}" for writer in range(barrier.parties)]
        tasks = [
            functools.partial(commit, spark, tmp_path, label, barrier.wait)
            for label in labels
        ]
        (committed_label,) = filter(None, run_concurrently(spark, tasks))
        assert (folder.count(), folder.latest().label) == (
            version_number,
            committed_label,
        )
        assert [label for label in labels if folder.find(label)] == [committed_label]


def test_commit_does_not_overwrite_concurrent_commit(spark, tmp_path, monkeypatch):
    inject_before_next_call(
        monkeypatch, filesystem, "move", lambda: commit(spark, tmp_path, "quick")
    )
    assert (commit(spark, tmp_path, "slow"), commit(spark, tmp_path, "slow")) == (
        None,
        "slow",
    )
    folder = VersionedFolder(spark, str(tmp_path))
    assert [version.label for version in folder.newest_first()] == ["slow", "quick"]
    assert folder.find("slow") == folder.latest()


def test_failed_commit_raises_and_does_not_block_later_commits(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="Cannot commit"):
        patch.setattr(filesystem, "move", lambda *_: False)
        commit(spark, tmp_path, "first")
    assert (
        commit(spark, tmp_path, "second")
        == VersionedFolder(spark, str(tmp_path)).committed(1).label
    )


def test_compaction_preserves_rows_written_during_planning(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "rows", ["key"])

    def write_row(key: int) -> None:
        with table.folder.new_version() as version:
            table.write(version, create_local_dataframe(spark, [(key,)], "key int"))

    write_row(1)
    write_row(2)
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 1)
    monkeypatch.setattr(keyed_table, "runs_to_merge", len)
    inject_before_next_call(
        monkeypatch, keyed_table, "runs_to_merge", lambda: write_row(3)
    )
    for label in ("run", COMPACTED):
        table.compact_if_due()
        assert_rows_equal(table.read(), [(1,), (2,), (3,)])
        assert table.folder.latest().label == label


def test_rollback_accounts_for_concurrent_promotion(spark, tmp_path, monkeypatch):
    registry = ModelRegistry(spark, str(tmp_path))

    def promote() -> None:
        with registry.folder.new_version() as version:
            registry.point(version, Release(version.number, "candidate", ""))

    promote()
    promote()
    inject_before_next_call(monkeypatch, VersionedFolder, "new_version", promote)
    assert registry.roll_back().number == registry.published().number == 2


def test_concurrent_merges_of_same_batch_are_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    ledger = CustomerLedger(spark, str(tmp_path))
    feed_df = read_table(spark, odd_dir, "invoice_feed")
    ledger.start(read_table(spark, odd_dir, "invoice_lines"))
    inject_before_next_call(
        monkeypatch, VersionedFolder, "new_version", lambda: ledger.merge(feed_df)
    )
    ledger.merge(feed_df)
    assert_matches_sql(ledger.customers(), upkeep_sql.MERGED_MEASURES, odd_dir)


def test_rejects_contact_merge_based_on_stale_read(
    spark, odd_dir, tmp_path, monkeypatch
):
    table = ContactTable(spark, str(tmp_path))
    table.start(read_table(spark, odd_dir, "campaign_contacts"))
    feed_df, outcomes_df = (
        read_table(spark, odd_dir, name)
        for name in ("contact_feed", "contact_outcomes")
    )
    inject_before_next_call(
        monkeypatch,
        VersionedFolder,
        "new_version",
        lambda: table.merge(feed_df, outcomes_df),
    )
    with pytest.raises(ConcurrentWriteError):
        table.merge(feed_df, outcomes_df.limit(0))
    assert_matches_sql(table.contacts(), upkeep_sql.MERGED_CONTACTS, odd_dir)
