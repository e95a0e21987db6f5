"""Streaming analyses that process all available feed data and return their output tables.

Pass the ``folder`` of a previous run to resume from its checkpoint. Set ``every`` to a trigger
interval such as ``"1 minute"`` to keep the query running.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.segments import SegmentModel
from patronage.plans.response import load_or_fit_campaign_model
from patronage.sources.tables import stream_table
from patronage.streaming import contacts, invoices
from patronage.workspace import new_scratch_path


def stream_invoice_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each invoice message exactly once and return the typed records."""
    folder = folder or new_scratch_path(spark, "invoice-ingest")
    invoices.ingest(
        stream_table(spark, data_dir, "invoice_feed"), folder, every
    ).awaitTermination()
    return invoices.read_ingested(spark, folder)


def stream_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each customer's RFM metrics from the feed and assign a segment using the standard model."""
    folder = folder or new_scratch_path(spark, "tracked-customers")
    messages_df = stream_table(spark, data_dir, "invoice_feed")
    invoices.start_customer_tracking(
        messages_df, SegmentModel.standard(), folder, every
    ).awaitTermination()
    return invoices.tracked_customers(spark, folder)


def stream_daily_country_spend(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate line count, customer count and spend by sale date and country."""
    folder = folder or new_scratch_path(spark, "tracked-days")
    invoices.track_days(
        stream_table(spark, data_dir, "invoice_feed"), folder, every
    ).awaitTermination()
    return invoices.tracked_days(spark, folder)


def stream_contact_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each logged call with the saved campaign model, or record why it could not be scored."""
    folder = folder or new_scratch_path(spark, "call-scores")
    model = load_or_fit_campaign_model(spark, data_dir, f"{folder}/model")
    contacts.start_call_scoring(
        stream_table(spark, data_dir, "contact_feed"), model, folder, every
    ).awaitTermination()
    return contacts.scores(spark, folder)


def stream_contact_outcomes(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build labelled examples by joining calls to decisions made within the following 30 days."""
    folder = folder or new_scratch_path(spark, "call-outcomes")
    calls_df = stream_table(spark, data_dir, "contact_feed")
    outcomes_df = stream_table(spark, data_dir, "contact_outcomes")
    contacts.pair_outcomes(calls_df, outcomes_df, folder, every).awaitTermination()
    return contacts.pairs(spark, folder)
