"""Check that tables reach the same state regardless of how batches are split, ordered, replayed or interrupted."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from patronage.jobs.contact_table import ContactTable
from patronage.jobs.customer_ledger import INVOICE_KEY, CustomerLedger
from patronage.jobs.invoice_months import MonthlyInvoiceTable
from patronage.operators import rfm
from patronage.operators.invoices import deduplicate_messages
from patronage.operators.joins import IncomingBatch
from patronage.plans import upkeep_sql
from patronage.sources import filesystem, keyed_table, zone_index
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows


@contextmanager
def stopped_before_commit(monkeypatch):
    """Simulate a job failure after all data is written but before the commit."""
    write_text = filesystem.write_text

    def fail_on_commit(spark, path, text):
        if "/_committed/" in path:
            raise InterruptedError
        write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", fail_on_commit)
        yield


def test_ledger_handles_overlapping_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    lines = read_table(spark, odd_dir, "invoice_lines")
    feed = read_table(spark, odd_dir, "invoice_feed")
    ledger = CustomerLedger(spark, str(tmp_path))
    ledger.start(lines)
    ledger.merge(feed.filter("message_id > 250"), "late")
    before = collect_rows(ledger.customers())
    with stopped_before_commit(monkeypatch):
        ledger.merge(feed.filter("message_id < 300"), "early")
    assert_rows_equal(ledger.customers(), before)

    resumed = CustomerLedger(spark, str(tmp_path))
    resumed.start(lines)
    for _ in range(2):
        resumed.merge(feed.filter("message_id < 300"), "early")
    assert resumed.merge(feed, "everything-again").count() == 0
    assert_matches_sql(resumed.customers(), upkeep_sql.MERGED_MEASURES, odd_dir)


def test_late_line_for_existing_invoice_updates_only_spend(spark, tmp_path):
    ledger = CustomerLedger(spark, str(tmp_path))
    ledger.start(
        made_up.make_df(
            spark, "invoice_lines", [made_up.line(), made_up.line(customer_id="B")]
        )
    )
    feed = [
        made_up.message(1, invoice_date="1/1/2010 0:00"),
        made_up.message(2, customer_id="C"),
    ]
    ledger.merge(made_up.make_df(spark, "invoice_feed", feed), "first")
    expected = [
        ("A", 60, 1, 2, "updated"),
        ("B", 60, 1, 1, "unchanged"),
        ("C", 60, 1, 1, "inserted"),
    ]
    assert_rows_equal(ledger.customers(), expected)


def test_postings_are_compacted_with_customer_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    ledger = CustomerLedger(spark, str(tmp_path))
    ledger.start(made_up.make_df(spark, "invoice_lines", [made_up.line()]))
    for message_id in (1, 2, 3, 1):
        ledger.merge(
            made_up.make_df(spark, "invoice_feed", [made_up.message(message_id)])
        )
    postings = keyed_table.KeyedTable(
        spark, str(tmp_path), "customers", ["customer_id"]
    ).log("postings")
    assert {file.split("/")[-3].split(".")[-1] for file in postings.inputFiles()} == {
        keyed_table.COMPACTED
    }
    assert_rows_equal(postings.select("message_id"), [(None,), (1,), (2,), (3,)])
    assert_rows_equal(ledger.customers(), [("A", 60, 1, 4, "updated")])


@pytest.mark.parametrize(
    "keys", [[5, 600_000], list(range(300_000, 301_000))], ids=["scattered", "close"]
)
def test_small_batch_lookup_avoids_full_table_scan(spark, tmp_path, keys):
    table = keyed_table.KeyedTable(spark, str(tmp_path), "rows", ["id"])
    table.upsert(spark.range(800_000).repartition(2))
    matched = table.rows_for(
        IncomingBatch(
            create_local_dataframe(spark, [(key,) for key in keys], "id bigint")
        )
    )
    assert sorted(row.id for row in matched.collect()) == keys
    assert 0 < count_scanned_rows(matched) < 200_000


def test_daily_batch_with_wide_key_range_skips_most_postings(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lines = read_table(spark, data_dir, "invoice_lines")
    feed = read_table(spark, data_dir, "invoice_feed")
    batch = feed.filter("CAST(sent_at AS date) = DATE '2012-02-14'")
    ledger = CustomerLedger(spark, str(tmp_path))
    ledger.start(lines)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), "customers", ["customer_id"], {"postings": INVOICE_KEY}
    )
    stored_keys = [
        row.invoice_no for row in table.log("postings").select("invoice_no").collect()
    ]
    batch_keys = {row.invoice_no for row in batch.collect()}
    min_key = min(batch_keys)
    max_key = max(batch_keys)
    assert sum(min_key <= key <= max_key for key in stored_keys) > 0.5 * len(
        stored_keys
    )

    candidates = table.near(IncomingBatch(batch), "postings").repartition(1)
    assert (
        {row.invoice_no for row in candidates.collect()}
        >= batch_keys.intersection(stored_keys)
        != set()
    )
    assert count_scanned_rows(candidates) < 0.2 * len(stored_keys)
    ledger.merge(batch)
    expected = rfm.history(lines.union(deduplicate_messages(batch).drop("message_id")))
    assert_rows_equal(ledger.customers().drop("status"), collect_rows(expected))


def test_lookup_skips_files_for_new_keys_within_stored_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zone_index, "MIN_INDEXED_BYTES", 0)
    monkeypatch.setattr(zone_index, "MAX_RANGES", 3)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "rows", ["id"])
    table.upsert(spark.range(0, 80_000, 2, 4).selectExpr("nullif(id, 0) AS id"))
    for keys, num_files in [
        ([11, 30_001, 50_001, 70_001], 0),
        ([11, 30_002, 70_001], 1),
        (range(1, 40_000, 999), 2),
    ]:
        batch = IncomingBatch(create_local_dataframe(spark, zip(keys), "id int"))
        assert len(table.near(batch, "rows").inputFiles()) == num_files
        assert_rows_equal(
            table.rows_for(batch), [(key,) for key in keys if key % 2 == 0]
        )
    assert_rows_equal(
        table.rows_for(
            IncomingBatch(create_local_dataframe(spark, [(None,), (4,)], "id int"))
        ),
        [(None,), (4,)],
    )


def test_small_upserts_do_not_rewrite_large_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "rows", ["id"])
    table.upsert(spark.range(200_000).selectExpr("id", "0 AS value"), "history")
    for value in (1, 2, 3, 4):
        table.upsert(
            create_local_dataframe(
                spark, [(7, value), (-value, value)], "id bigint, value int"
            ).coalesce(1)
        )
    runs = sorted({file.split("/")[-3] for file in table.read().inputFiles()})
    assert [run.split(".")[-1] for run in runs] == [
        "history",
        keyed_table.COMPACTED,
        "upsert",
    ]
    assert_rows_equal(
        table.read().filter("value > 0 OR id = 7"),
        [(7, 4), (-1, 1), (-2, 2), (-3, 3), (-4, 4)],
    )
    lookup_keys = IncomingBatch(
        create_local_dataframe(spark, [(7,), (-2,), (150_000,)], "id bigint")
    )
    assert_rows_equal(table.rows_for(lookup_keys), [(7, 4), (-2, 2), (150_000, 0)])


def test_tiered_compaction_keeps_run_count_and_write_amplification_logarithmic():
    run_sizes, rewritten_size = [], 0
    for _ in range(20_000):
        run_sizes.append(1)
        if merge_count := keyed_table.runs_to_merge(run_sizes):
            run_sizes[-merge_count:] = [sum(run_sizes[-merge_count:])]
            rewritten_size += run_sizes[-1]
        assert len(run_sizes) <= keyed_table.COMPACT_AFTER + 12
    assert rewritten_size < 8 * 20_000


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scan of an executed query."""
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    while not plan.nodeName().startswith("Scan parquet"):
        plan = (
            plan.plan() if "QueryStage" in plan.nodeName() else plan.children().head()
        )
    return plan.metrics().apply("numOutputRows").value()


def test_monthly_table_initial_load_is_idempotent_after_interruption(
    spark, tmp_path, monkeypatch
):
    table = MonthlyInvoiceTable(spark, str(tmp_path))
    lines = made_up.make_df(spark, "invoice_lines", [made_up.line()])
    with stopped_before_commit(monkeypatch):
        table.start(lines)
    for _ in range(2):
        table.start(lines)
    assert table.lines().count() == 1


def get_last_physical_plan(spark) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


@pytest.mark.parametrize(
    ("months", "lines_each", "is_shuffled"),
    [(2, 10, False), (62, 1, False), (63, 1, True), (13, 10, True)],
)
def test_initial_load_shuffles_and_sorts_only_when_task_spans_many_months(
    spark, tmp_path, monkeypatch, months, lines_each, is_shuffled
):
    monkeypatch.setattr("patronage.jobs.invoice_months.STRAY_LINES", 5)
    dates = [
        f"1/{1 + month % 12}/{2010 + month // 12} 9:00" for month in range(months)
    ] * lines_each
    lines = [
        made_up.line(invoice_date=date, customer_id=None)
        for date in [*dates, None, "", "soon", "1/1/1970 0:00"]
    ]
    table = MonthlyInvoiceTable(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    table.start(made_up.make_df(spark, "invoice_lines", lines).coalesce(1))

    plan = get_last_physical_plan(spark)
    assert (
        "WriteFiles" in plan and ("Exchange" in plan) == ("Sort" in plan) == is_shuffled
    )
    assert spark.conf.getAll == original_conf
    assert_rows_equal(
        table.lines().drop("month_start"), [(None, *line.values()) for line in lines]
    )
    assert_rows_equal(
        table.report().select("stored_lines"), [(3,), (1,), *[(lines_each,)] * months]
    )


def test_ledger_merge_raises_before_initial_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CustomerLedger(spark, str(tmp_path)).merge(
            made_up.make_df(spark, "invoice_feed", []), "first"
        )


def test_contact_merge_handles_early_and_out_of_order_outcomes(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = read_table(spark, odd_dir, "contact_feed")
    outcomes = read_table(spark, odd_dir, "contact_outcomes")
    table = ContactTable(spark, str(tmp_path))
    table.start(read_table(spark, odd_dir, "campaign_contacts"))
    table.merge(feed.limit(0), outcomes.filter("month(decided_at) >= 3"))
    before = collect_rows(table.contacts())
    with stopped_before_commit(monkeypatch):
        table.merge(feed, outcomes)
    assert_rows_equal(table.contacts(), before)

    for _ in range(2):
        table.merge(feed, outcomes.filter("month(decided_at) < 3"))
        assert_matches_sql(table.contacts(), upkeep_sql.MERGED_CONTACTS, odd_dir)
    unmatched_sql = "SELECT DISTINCT * FROM contact_outcomes WHERE contact_id >= 2900"
    assert_matches_sql(table.unmatched_outcomes(), unmatched_sql, odd_dir)


def test_append_is_idempotent_and_writes_only_affected_partitions(spark, tmp_path):
    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("table/*/lines/*/*.parquet"))

    table = MonthlyInvoiceTable(spark, str(tmp_path / "table"))
    table.start(
        made_up.make_df(
            spark,
            "invoice_lines",
            [made_up.line(), made_up.line(invoice_date="1/2/2010 9:00")],
        )
    )
    files_before = list_data_files()
    messages = [
        made_up.message(1),
        made_up.message(1),
        made_up.message(2),
        made_up.message(3, invoice_date="soon"),
    ]
    table.add(made_up.make_df(spark, "invoice_feed", messages))
    files_after = list_data_files()
    table.add(made_up.make_df(spark, "invoice_feed", messages))

    assert files_before < files_after == list_data_files()
    changed_partitions = {path.parent.name for path in files_after - files_before}
    assert changed_partitions == {
        "month_start=2010-01-01",
        "month_start=__HIVE_DEFAULT_PARTITION__",
    }
    assert_rows_equal(
        table.report().drop("month_start"), [(1, 2, 3), (1, 0, 1), (0, 1, 1)]
    )
