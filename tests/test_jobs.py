import logging
import math
from pathlib import Path

import pandas as pd
import pytest

from patronage.functions.months import MONTH_NAMES
from patronage.jobs import loading
from patronage.jobs.campaign_response import train_response_model
from patronage.jobs.country_report import report_countries
from patronage.jobs.outcome_profile import profile_outcomes
from patronage.jobs.segmentation import segment_invoice_files
from patronage.operators import rfm
from patronage.operators.features import CAMPAIGN_FEATURES
from patronage.operators.segments import ScaledCustomers, SegmentModel, elbow
from patronage.plans import files, files_sql, invoices_sql
from patronage.sources.exports import CONTACT_EXPORT
from patronage.sources.tables import read_table
from patronage.sources.versions import VersionedFolder
from tests.brute_force import (
    ReferenceLogisticRegression,
    assert_converged,
    parse_fields,
    query,
    standardize,
    prepare_labelled_contacts,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)


def read_data_lines(data_dir: str, table: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"FROM {table} WHERE line_no != 1").fetchall()


def contact_records(data_dir: str) -> pd.DataFrame:
    parsed = {
        line_id: parse_fields(text, ";")
        for line_id, _, _, text in read_data_lines(data_dir, "contact_files")
    }
    records = pd.DataFrame(
        {"line_id": line_id} | dict(zip(CONTACT_EXPORT.columns, fields, strict=False))
        for line_id, fields in parsed.items()
        if fields is not None
    )
    for name in CONTACT_EXPORT.integers:
        records[name] = (
            records[name]
            .astype("string")
            .str.extract(r"\A *([+-]?[0-9]{1,9}) *\Z")[0]
            .astype(float)
        )
    return records.replace(
        {
            "contact_month": {
                name: str(month_number)
                for month_number, name in enumerate(MONTH_NAMES, 1)
            }
        }
    )


def test_segmentation_of_raw_lines_matches_sql_and_converges(spark, data_dir):
    result_df = files.retail_segmentation_job(spark, data_dir)
    assert_matches_sql(
        result_df.drop("segment"), files_sql.MEASURES_TO_SEGMENT, data_dir
    )
    segments_pdf = result_df.toPandas()
    assert_converged(standardize(segments_pdf), segments_pdf.segment)


def test_segmentation_job_end_to_end(spark, small_dir, invoice_folder, tmp_path):
    run = segment_invoice_files(spark, invoice_folder, str(tmp_path))
    version = VersionedFolder(spark, str(tmp_path)).latest()
    segments_pdf = run.segments.toPandas()
    assert_matches_sql(
        version.read("segments").drop("segment"),
        files_sql.MEASURES_TO_SEGMENT,
        small_dir,
    )
    assert_rows_equal(
        version.read("plot_data"), collect_rows(run.segments.drop("customer_id"))
    )
    segment_stats = (
        segments_pdf.monetary.astype(float)
        .groupby(segments_pdf.segment)
        .agg(["size", "mean"])
    )
    assert collect_rows(
        version.read("summary").select("segment", "customers", "mean_monetary")
    ) == [
        (segment, size, pytest.approx(mean))
        for segment, size, mean in segment_stats.itertuples()
    ]
    model = SegmentModel.load(spark, f"{version.path}/model.json")
    assert_rows_equal(
        model.assign(run.segments.drop("segment")).drop("distance"),
        collect_rows(run.segments),
    )
    assert run.customer_ids == len(
        query(
            small_dir, f"SELECT DISTINCT customer_id FROM ({files_sql.INVOICE_RECORDS})"
        )
    )
    malformed_lines = [
        line
        for line in read_data_lines(small_dir, "invoice_files")
        if parse_fields(line[3], ",") is None
    ]
    assert run.broken_lines == len(malformed_lines) > 0
    assert_rows_equal(
        version.read("quarantine").drop("line_id"),
        [line[1:] for line in malformed_lines],
    )


def test_elbow_method_selects_number_of_segments(spark, invoice_folder, tmp_path):
    run = segment_invoice_files(
        spark, invoice_folder, str(tmp_path), k=5, by_elbow=True
    )
    scaled_customers = ScaledCustomers(run.segments.drop("segment"))
    costs = dict(run.cost_curve.select("k", "cost").collect())
    assert all(costs[k] <= 1.01 * scaled_customers.fit(k).cost for k in range(2, 6))
    assert run.summary.count() == elbow(costs) < 5


def test_elbow_job_outputs_all_clusterings_and_cost_curve(spark, data_dir, tmp_path):
    run = segment_invoice_files(
        spark, f"{data_dir}/invoice_files.parquet", str(tmp_path), k=9, by_elbow=True
    )
    assert_matches_sql(
        run.segments.drop("segments", "chosen_k", "segment"),
        files_sql.MEASURES_TO_SEGMENT,
        data_dir,
    )
    version = VersionedFolder(spark, str(tmp_path)).latest()
    segments_pdf = run.segments.toPandas()
    points = pd.DataFrame(standardize(segments_pdf))
    costs = {}
    for k in range(2, 10):
        assert_converged(points.to_numpy(), segments_pdf.segments.str[k - 2], k)
        costs[k] = (
            (
                (
                    points
                    - points.groupby(segments_pdf.segments.str[k - 2]).transform("mean")
                )
                ** 2
            )
            .sum()
            .sum()
        )
    assert (
        set(segments_pdf.chosen_k) == {elbow(costs)}
        and (segments_pdf.segment == segments_pdf.segments.str[elbow(costs) - 2]).all()
    )
    expected_curve = [
        (k, pytest.approx(cost, rel=0.005, abs=1e-9), k == elbow(costs))
        for k, cost in costs.items()
    ]
    assert collect_rows(version.read("cost_curve").drop("centres")) == expected_curve
    assert collect_rows(
        version.read("summary").select("segment", "customers")
    ) == sorted(segments_pdf.segment.value_counts().items())
    assert_rows_equal(
        version.read("plot_data"),
        collect_rows(run.segments.select(*rfm.MEASURES, "segment")),
    )


def test_elbow_job_rejects_max_k_below_three_and_handles_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="max_k"):
        files.retail_elbow_segmentation_job(spark, empty_dir, max_k=2)
    assert files.retail_elbow_segmentation_job(spark, empty_dir).count() == 0


def test_country_report_registers_queryable_view(spark, small_dir, invoice_folder):
    assert_matches_sql(
        report_countries(spark, invoice_folder, "shop"),
        files_sql.FIRST_COUNTRIES_BY_NAME,
        small_dir,
    )
    records_sql = f"SELECT * EXCLUDE (line_id) FROM ({files_sql.INVOICE_RECORDS})"
    assert_matches_sql(spark.sql("SELECT * FROM shop"), records_sql, small_dir)


def test_folder_audit_matches_sql_audit_of_raw_lines(spark, small_dir, invoice_folder):
    assert_matches_sql(
        loading.audit_invoice_files(spark, invoice_folder),
        files_sql.INVOICE_FILE_AUDIT,
        small_dir,
    )


def test_response_job_scores_for_valid_records_match_reference_model(spark, data_dir):
    labelled_pdf = prepare_labelled_contacts(
        contact_records(data_dir), CAMPAIGN_FEATURES, key="line_id"
    )
    scored_pdf = (
        files.campaign_response_job(spark, data_dir)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    assert abs(scored_pdf.is_test.sum() - len(labelled_pdf) / 4) <= 5 * math.sqrt(
        len(labelled_pdf) * 3 / 16
    )
    assert (scored_pdf.label == labelled_pdf.label).all()
    ReferenceLogisticRegression(
        labelled_pdf[~scored_pdf.is_test], CAMPAIGN_FEATURES
    ).assert_close(labelled_pdf, scored_pdf.probability)


def test_response_job_row_counts_and_metrics_reconcile(
    spark, small_dir, contact_folder, tmp_path
):
    run = train_response_model(spark, contact_folder, str(tmp_path))
    test_pdf = run.scored.where("is_test").toPandas()
    assert run.scored.count() + run.unusable_records + run.broken_lines == len(
        read_data_lines(small_dir, "contact_files")
    )
    confusion_counts = test_pdf.groupby(["label", "prediction"]).size()
    assert_rows_equal(
        run.confusion_matrix,
        [(*cell, count) for cell, count in confusion_counts.items()],
    )
    assert run.metrics.accuracy == pytest.approx(
        (test_pdf.label == test_pdf.prediction).mean()
    )
    assert run.metrics.recall == pytest.approx(
        test_pdf[test_pdf.label == 1].prediction.mean()
    )
    assert set() < {row.line_id for row in run.sample.collect()} < set(test_pdf.line_id)


@pytest.mark.parametrize(
    "job", [files.retail_segmentation_job, files.campaign_response_job]
)
def test_jobs_handle_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_contact_load_quarantines_invalid_lines_with_reason_and_is_idempotent(
    spark, tmp_path
):
    valid_fields = [
        "41",
        *["x"] * 4,
        "-5",
        *["x"] * 3,
        "1",
        "may",
        "60",
        "2",
        "",
        "0",
        "x",
        "yes",
    ]
    lines = [
        "header",
        ";".join(valid_fields),
        "",
        ";".join(valid_fields[:-1]),
        ";".join(["4.1", *valid_fields[1:]]),
        ";".join(valid_fields),
    ]
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "calls.txt").write_text("\n".join(lines))
    for _ in range(2):
        loading.load_contact_files(spark, str(input_dir), str(tmp_path / "out"))
    version = VersionedFolder(spark, str(tmp_path / "out")).latest()
    assert version.read("accepted").columns == ["line_id", *CONTACT_EXPORT.columns]
    assert_rows_equal(version.read("accepted").select("age", "pdays"), [(41, None)] * 2)
    assert_rows_equal(
        version.read("quarantine").drop("line_id"),
        [
            ("calls.txt", line_no, lines[line_no - 1], reason)
            for line_no, reason in [(3, "broken"), (4, "ragged"), (5, "bad_age")]
        ],
    )


def test_validation_preserves_all_input_lines(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "invoice_lines")
    accepted_df, quarantined_df = loading.validate_invoice_lines(
        lines_df, str(tmp_path)
    )
    assert_rows_equal(
        accepted_df.unionByName(quarantined_df).drop("verdict"), collect_rows(lines_df)
    )
    assert_rows_equal(rfm.history(accepted_df), collect_rows(rfm.history(lines_df)))


def test_write_typed_lines_partitions_by_month_and_is_idempotent(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        loading.write_typed_lines(
            read_table(spark, small_dir, "invoice_lines"), str(tmp_path)
        )
    version = VersionedFolder(spark, str(tmp_path)).latest()
    assert_matches_sql(
        version.read("lines").drop("month_start"), invoices_sql.TYPED_LINES, small_dir
    )
    assert Path(version.path, "lines", "month_start=2011-05-01").is_dir()


def test_clients_are_partitioned_by_decision(spark, small_dir, tmp_path):
    loading.write_clients_by_outcome(
        read_table(spark, small_dir, "campaign_contacts"), str(tmp_path)
    )
    assert {path.name for path in tmp_path.glob("*/clients/*=*")} == {
        "decision=yes",
        "decision=no",
    }


def test_profiling_logs_schema_and_eight_sample_rows(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "patronage"):
        profile_outcomes(read_table(spark, small_dir, "campaign_contacts"))
    assert [message.split(":")[0] for message in caplog.messages] == [
        "Schema",
        *["Example"] * 8,
    ]
