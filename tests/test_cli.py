"""End-to-end tests for the CLI commands."""

import pytest

from patronage import cli
from patronage.jobs.invoice_months import MonthlyInvoiceTable
from patronage.plans import invoices_sql, upkeep_sql
from patronage.sources.exports import INVOICE_EXPORT
from patronage.sources.versions import VersionedFolder
from patronage.streaming import contacts
from patronage.streaming.invoices import read_country_totals
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("spark")

DIRTY_TABLES = made_up.make_dirty_tables()


def test_file_commands_print_results(invoice_folder, contact_folder, capsys):
    cli.main(
        [
            "countries",
            invoice_folder,
            "--sql",
            "SELECT max(country) > '' AS has_country FROM invoice_records",
        ]
    )
    cli.main(["profile", contact_folder])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("has_country", "class_size", "rfm_history"))


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("baskets", "lift"),
        ("returns", "monetary"),
        ("return-risk", "weight"),
        ("promote", "squared_error"),
    ],
)
def test_data_dir_commands_write_and_print_results(
    spark, empty_dir, tmp_path, capsys, command, column
):
    cli.main([command, empty_dir, str(tmp_path)])
    assert (
        column in capsys.readouterr().out
        and VersionedFolder(spark, str(tmp_path)).count()
    )


def test_intake_and_infer_commands_print_results(invoice_folder, tmp_path, capsys):
    cli.main(["intake", invoice_folder, str(tmp_path / "once")])
    cli.main(
        [
            "infer",
            invoice_folder,
            "--separator",
            ",",
            "--output",
            str(tmp_path / "typed"),
        ]
    )
    stdout = capsys.readouterr().out.lower()
    assert "original" in stdout and "stockcode" in stdout


def test_run_command_prints_and_writes_analysis(spark, small_dir, tmp_path, capsys):
    cli.main(["run", "retail_overview", small_dir, "--output", str(tmp_path)])
    assert "undated_lines" in capsys.readouterr().out
    overview_df = VersionedFolder(spark, str(tmp_path)).latest().read("retail_overview")
    assert_matches_sql(overview_df, invoices_sql.OVERVIEW, small_dir)


def test_merge_command_loads_new_data_incrementally(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "months")
    made_up.append_table_file(input_dir, "invoice_lines", DIRTY_TABLES["invoice_lines"])
    for offset in (0, 1):
        made_up.append_table_file(
            input_dir, "invoice_feed", DIRTY_TABLES["invoice_feed"][offset::2]
        )
        cli.main(["merge", "invoice_month_refresh", str(input_dir), output_dir])
    assert_matches_sql(
        MonthlyInvoiceTable(spark, output_dir).report(),
        upkeep_sql.LINES_BY_MONTH,
        odd_dir,
    )


def test_restarted_stream_scores_with_saved_model(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "scores")
    for i, decision in enumerate(["yes", "no"]):
        made_up.append_table_file(
            input_dir, "campaign_contacts", [made_up.contact(i, decision)]
        )
        made_up.append_table_file(input_dir, "contact_feed", [made_up.call(10 + i)])
        cli.main(["stream", "stream_contact_scores", str(input_dir), output_dir])
    assert_rows_equal(
        contacts.scores(spark, output_dir),
        [(10, "scored", 1.0, 1), (11, "scored", 1.0, 1)],
    )


def test_watch_command_aggregates_country_totals(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "first.csv").write_text(
        f"{INVOICE_EXPORT.header}\n1,S,TRAY,2,1/1/2011 8:00,1.5,A,X\n"
    )
    cli.main(["watch", str(input_dir), str(tmp_path / "out")])
    assert collect_rows(read_country_totals(spark, str(tmp_path / "out"))) == [
        ("X", 1, 3)
    ]


@pytest.mark.parametrize(
    ("command", "column"),
    [("learn-segments", "centre_recency"), ("learn-response", "intercept")],
)
def test_online_models_are_printed(small_dir, tmp_path, capsys, command, column):
    cli.main([command, small_dir, str(tmp_path)])
    assert column in capsys.readouterr().out


def test_stream_command_rejects_batch_analysis(small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream", "rfm_history", small_dir, str(tmp_path)])
    assert "invalid choice" in capsys.readouterr().err
