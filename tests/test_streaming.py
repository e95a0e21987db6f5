"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patronage.operators.features import CAMPAIGN_FEATURES, FeatureSet
from patronage.operators.logistic import fit_response_model
from patronage.operators.online import OnlineLearner
from patronage.operators.rfm import MEASURES
from patronage.operators.segments import SegmentModel
from patronage.plans import streams_sql, upkeep_sql
from patronage.sources.exports import INVOICE_EXPORT
from patronage.sources.tables import read_table, stream_table
from patronage.streaming import contacts, invoices
from patronage.streaming.online_response import OnlineResponseModel
from patronage.streaming.online_segments import OnlineSegmentModel
from tests import made_up
from tests.brute_force import (
    ReferenceLogisticRegression,
    query,
    prepare_labelled_contacts,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

DIRTY_TABLES = made_up.make_dirty_tables()


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        *commits_dir.glob(str(last_batch_id)),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ):
        path.unlink()


def run_with_restart(
    spark, tmp_path: Path, tables: list[str], start_query: Callable
) -> str:
    """Stream half of each dirty table, simulate a crash, then restart with the remaining rows."""
    output_dir = tmp_path / "out"
    for half in (0, 1):
        for name in tables:
            made_up.append_table_file(
                tmp_path / "in", name, DIRTY_TABLES[name][half::2]
            )
        start_query(
            *(stream_table(spark, str(tmp_path / "in"), name) for name in tables),
            str(output_dir),
        ).awaitTermination()
        if not half:
            delete_last_commit(output_dir)
    return str(output_dir)


def test_ingest_matches_sql_after_restart(spark, odd_dir, tmp_path):
    output_dir = run_with_restart(spark, tmp_path, ["invoice_feed"], invoices.ingest)
    assert_matches_sql(
        invoices.read_ingested(spark, output_dir), streams_sql.TYPED_MESSAGES, odd_dir
    )


def test_customer_tracking_matches_sql_after_restart(spark, odd_dir, tmp_path):
    def start_query(messages, output_dir):
        return invoices.start_customer_tracking(
            messages, SegmentModel.standard(), output_dir
        )

    output_dir = run_with_restart(spark, tmp_path, ["invoice_feed"], start_query)
    assert_matches_sql(
        invoices.tracked_customers(spark, output_dir),
        streams_sql.FEED_CUSTOMER_SEGMENTS,
        odd_dir,
    )


def test_daily_spend_matches_sql_after_restart(spark, odd_dir, tmp_path):
    output_dir = run_with_restart(
        spark, tmp_path, ["invoice_feed"], invoices.track_days
    )
    assert_matches_sql(
        invoices.tracked_days(spark, output_dir),
        streams_sql.DAILY_COUNTRY_SPEND,
        odd_dir,
    )


def test_outcome_join_matches_sql_after_restart(spark, odd_dir, tmp_path):
    output_dir = run_with_restart(
        spark, tmp_path, ["contact_feed", "contact_outcomes"], contacts.pair_outcomes
    )
    assert_matches_sql(
        contacts.pairs(spark, output_dir), streams_sql.CALLS_WITH_DECISIONS, odd_dir
    )


def test_call_scoring_matches_batch_after_restart(spark, odd_dir, tmp_path):
    model = fit_response_model(
        CAMPAIGN_FEATURES.examples(read_table(spark, odd_dir, "campaign_contacts")),
        CAMPAIGN_FEATURES,
    )
    output_dir = run_with_restart(
        spark,
        tmp_path,
        ["contact_feed"],
        lambda calls, path: contacts.start_call_scoring(calls, model, path),
    )
    batch_scores = model.score(
        read_table(spark, odd_dir, "contact_feed").distinct(),
        only=model.layout.is_covered(),
    )
    expected = collect_rows(
        batch_scores.select("contact_id", "probability", "prediction")
    )
    assert_rows_equal(contacts.scores(spark, output_dir).drop("status"), expected)


def test_output_is_empty_before_first_input_file(spark, tmp_path):
    assert invoices.tracked_days(spark, str(tmp_path)).collect() == []
    assert invoices.read_country_totals(spark, str(tmp_path)).collect() == []


def test_files_are_processed_exactly_once_regardless_of_mtime_or_header(
    spark, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    body = '1,S,"TRAY, TIN",2,1/1/2011 8:00,1.5,A,X\n,S,,-1,,1,,X\nbro"ken\n2,S\n'
    (input_dir / "first.csv").write_text(f"{INVOICE_EXPORT.header}\n{body}")
    invoices.start_file_tracking(
        spark, str(input_dir), str(tmp_path / "out")
    ).awaitTermination()
    assert_rows_equal(
        invoices.read_country_totals(spark, str(tmp_path / "out")),
        [("X", 1, 3), (None, 1, 0)],
    )

    delete_last_commit(tmp_path / "out")
    (input_dir / "blank header.csv").write_text(f"\n{body}")
    (input_dir / "no header.csv").write_text(body)
    os.utime(input_dir / "blank header.csv", (0, 0))
    invoices.start_file_tracking(
        spark, str(input_dir), str(tmp_path / "out")
    ).awaitTermination()
    assert_rows_equal(
        invoices.read_country_totals(spark, str(tmp_path / "out")),
        [("X", 2, 6), (None, 3, 0)],
    )


def test_online_centroids_equal_means_of_current_members(spark, odd_dir, tmp_path):
    def start_query(messages, output_dir):
        online = OnlineSegmentModel(spark, output_dir)
        online.start(read_table(spark, odd_dir, "invoice_lines"))
        return online.follow(messages)

    online = OnlineSegmentModel(
        spark, run_with_restart(spark, tmp_path, ["invoice_feed"], start_query)
    )
    measures_sql = f"SELECT * EXCLUDE (status) FROM ({upkeep_sql.MERGED_MEASURES})"
    assert_matches_sql(online.members().drop("segment"), measures_sql, odd_dir)
    members = online.members().toPandas()
    model = online.model()
    history = online.trail().toPandas()
    points = members[list(MEASURES)].astype(float) / model.divisors
    assert np.array(model.centres) == pytest.approx(
        points.groupby(members.segment).mean().to_numpy()
    )
    assert list(history.step) == [0] * 3 + [1] * 3 + [2] * 3
    assert list(history.customers[-3:]) == list(members.groupby("segment").size())


def test_online_segments_initialize_from_first_customers(spark, tmp_path):
    online = OnlineSegmentModel(spark, str(tmp_path))
    online.start(made_up.make_df(spark, "invoice_lines", []))
    batches = [{"A": "1"}, {"B": "100", "C": "1000"}, {"D": "102"}]
    for batch_id, quantities in enumerate(batches):
        messages = [
            made_up.message(ord(name), customer_id=name, quantity=units)
            for name, units in quantities.items()
        ]
        online.update(
            made_up.make_df(spark, "invoice_feed", messages), f"batch-{batch_id}"
        )
    assert_rows_equal(
        online.members().select("customer_id", "segment"),
        [("A", 0), ("B", 1), ("C", 2), ("D", 1)],
    )
    sizes = online.trail().toPandas().groupby("step").customers.apply(list)
    assert sizes.to_dict() == {1: [1], 2: [1, 1, 1], 3: [1, 2, 1]}


def test_incremental_learning_approximates_full_batch_fit(spark, sample_dir):
    examples = CAMPAIGN_FEATURES.examples(
        read_table(spark, sample_dir, "campaign_contacts")
    )
    rows = prepare_labelled_contacts(
        query(sample_dir, "FROM campaign_contacts"), CAMPAIGN_FEATURES
    )
    initial_batch = examples.where("contact_day <= 15 AND job != 'pensioner'")
    learner = OnlineLearner.from_fit(
        fit_response_model(initial_batch, CAMPAIGN_FEATURES), initial_batch
    )
    for predicate in (
        "contact_day <= 15 AND job = 'pensioner'",
        "false",
        "NOT coalesce(contact_day <= 15, false)",
    ):
        learner = learner.learn(examples.where(predicate), CAMPAIGN_FEATURES)
    scores = (
        learner.model.score(examples).toPandas().set_index("contact_id").probability
    )
    assert (
        scores
        - ReferenceLogisticRegression(rows, CAMPAIGN_FEATURES).probabilities(rows)
    ).abs().mean() < 0.002


def test_online_model_scores_then_trains_once_per_call(spark, tmp_path):
    features = FeatureSet((), ("job",))
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    history = [
        made_up.contact(i, "yes" if i < 20 else "no", job="trades") for i in range(100)
    ]
    courier_calls = [made_up.call(i, job="courier") for i in range(100, 300)]
    initial_outcomes = [
        made_up.outcome(i, i, "yes" if i < 260 else "no") for i in range(100, 300)
    ]
    revised_outcomes = [
        made_up.outcome(1000 + i, i, "no", days=9) for i in range(100, 300)
    ]
    batches = [
        (courier_calls[::2], initial_outcomes[1::2]),
        (courier_calls, initial_outcomes + revised_outcomes),
        (
            [
                made_up.call(300, job="courier"),
                made_up.call(301, job=None),
                *courier_calls,
            ],
            revised_outcomes,
        ),
    ]
    online = OnlineResponseModel(spark, str(output_dir), features)
    online.start(made_up.make_df(spark, "campaign_contacts", history))
    for calls, outcomes in batches:
        made_up.append_table_file(input_dir, "contact_feed", calls)
        made_up.append_table_file(input_dir, "contact_outcomes", outcomes)
        streams = (
            stream_table(spark, str(input_dir), name)
            for name in ("contact_feed", "contact_outcomes")
        )
        online.follow(*streams).awaitTermination()
        delete_last_commit(output_dir)

    scores = online.scores().toPandas().set_index("contact_id").sort_index()
    assert list(scores.index) == list(range(100, 302))
    assert list(scores.step) == [1, 2] * 100 + [3, 3]
    assert list(scores.probability.loc[:299]) == pytest.approx([0.2] * 200, abs=1e-4)
    assert list(scores.label.loc[:299]) == [1] * 160 + [0] * 40
    assert scores.probability[300] == pytest.approx(0.8, abs=0.02)
    assert pd.isna(scores.probability[301])
