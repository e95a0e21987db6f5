"""Incremental updates to stored tables from the feeds.

Given the ``folder`` of a previous run, each job applies only new records and leaves other data unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.contact_table import ContactTable
from patronage.jobs.customer_ledger import CustomerLedger
from patronage.jobs.invoice_months import MonthlyInvoiceTable
from patronage.operators.deliveries import compute_batch_boundaries, batch_index
from patronage.sources.tables import read_table
from patronage.workspace import new_scratch_path


def rfm_incremental_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Merge the invoice feed in batches, oldest first, and return the updated customer RFM metrics."""
    ledger = CustomerLedger(spark, folder or new_scratch_path(spark, "customer-ledger"))
    ledger.start(read_table(spark, data_dir, "invoice_lines"))
    feed_df = read_table(spark, data_dir, "invoice_feed")
    boundaries = compute_batch_boundaries(feed_df, "sent_at", deliveries)
    for batch_id in range(len(boundaries) + 1):
        ledger.merge(feed_df.filter(batch_index("sent_at", boundaries) == batch_id))
    return ledger.customers()


def invoice_month_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add the feed to the stored invoice table and return line counts and total amount per month."""
    table = MonthlyInvoiceTable(
        spark, folder or new_scratch_path(spark, "invoice-months")
    )
    table.start(read_table(spark, data_dir, "invoice_lines"))
    table.add(read_table(spark, data_dir, "invoice_feed"))
    return table.report()


def contact_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert new calls and late-arriving decisions into the stored contact table and return its contents."""
    table = ContactTable(spark, folder or new_scratch_path(spark, "contact-table"))
    table.start(read_table(spark, data_dir, "campaign_contacts"))
    table.merge(
        read_table(spark, data_dir, "contact_feed"),
        read_table(spark, data_dir, "contact_outcomes"),
    )
    return table.contacts()
