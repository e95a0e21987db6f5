"""Tests for the query plan properties that performance on large tables depends on."""

import re

import pytest

from patronage.plans import (
    contacts,
    customers,
    features,
    files,
    invoices,
    response,
    segments,
)
from patronage.sources.tables import stream_table
from patronage.streaming import invoices as invoice_streams
from patronage.workspace import MAX_ESTIMATE_BITS, materialize

MEASURE_COLUMNS = {
    "invoice_no",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(analysis) -> str:
        analysis(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each table scan in the plan."""
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "analysis", [customers.rfm_history, segments.segment_assign_saved]
)
def test_rfm_uses_one_pruned_scan_and_two_shuffles(plan_of, analysis):
    plan = plan_of(analysis)
    assert get_scanned_columns(plan) == [MEASURE_COLUMNS]
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert operators(plan).count("Exchange") == 2


def test_small_lookup_join_broadcasts_without_shuffle(plan_of):
    plan_operators = operators(plan_of(invoices.lines_with_customer_totals))
    assert "BroadcastHashJoin" in plan_operators
    assert "Exchange" not in plan_operators


def test_large_lookup_join_uses_one_pruned_scan(plan_of, no_broadcast):
    (columns,) = get_scanned_columns(plan_of(invoices.lines_with_customer_totals))
    assert columns.isdisjoint({"description", "country"})


def test_invoice_lines_preview_avoids_global_sort(plan_of):
    plan_operators = operators(plan_of(invoices.invoice_lines_preview))
    assert "TakeOrderedAndProject" in plan_operators
    assert "Exchange" not in plan_operators


@pytest.mark.parametrize(
    "analysis",
    [contacts.contact_sample, contacts.days_since_contact, features.campaign_features],
)
def test_row_level_transforms_use_no_shuffles_or_python_udfs(plan_of, analysis):
    assert [
        name
        for name in operators(plan_of(analysis))
        if re.search("Exchange|Python|Arrow|Pandas", name)
    ] == []


def test_csv_audit_uses_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(files.invoice_csv_audit)
    assert len(get_scanned_columns(plan)) == operators(plan).count("Exchange") == 1


def test_train_test_split_uses_one_scan(plan_of):
    assert len(get_scanned_columns(plan_of(contacts.train_test_split))) == 1


@pytest.mark.parametrize(
    "analysis",
    [
        response.campaign_response_model,
        response.response_cross_validation,
        segments.segment_top_products,
    ],
)
def test_reused_table_is_scanned_once(spark, small_dir, analysis):
    def count_scans() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        recent_runs = (
            executions.apply(i)
            for i in range(max(executions.size() - 200, 0), executions.size())
        )
        return sum(
            small_dir in run.physicalPlanDescription()
            for run in recent_runs
            if run.submissionTime() >= start_ms
        )

    start_ms = spark._jvm.System.currentTimeMillis()
    analysis(spark, small_dir).collect()
    assert count_scans() == 1


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3).coalesce(1)
    for _ in range(9):
        df = materialize(df.join(df, "id"))
        assert (
            df._jdf.queryExecution().analyzed().stats().sizeInBytes()
            < 2**MAX_ESTIMATE_BITS
        )
    assert df.count() == 3


def test_long_category_lists_are_constant_folded(plan_of):
    assert "from_json" not in plan_of(features.campaign_features)


@pytest.mark.parametrize("start", [invoice_streams.ingest, invoice_streams.track_days])
def test_streaming_queries_use_no_python_udfs(
    spark, small_dir, tmp_path, capsys, start
):
    query = start(stream_table(spark, small_dir, "invoice_feed"), str(tmp_path))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and not re.search("Python|Arrow|Pandas", plan)
