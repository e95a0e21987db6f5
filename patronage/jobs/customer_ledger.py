"""Persistent table of customer recency, frequency and monetary (RFM) metrics, updated incrementally per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.values import sum_money
from patronage.operators import rfm
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, filter_purchases
from patronage.operators.joins import IncomingBatch
from patronage.sources.keyed_table import KeyedTable

HISTORY = "history"
# A redelivered message refers to the same invoice, so one lookup in this key order finds known messages and invoices.
INVOICE_KEY = ["invoice_no", "customer_id"]
POSTING_COLUMNS = ["message_id", *INVOICE_KEY, "recency", "amount"]


class CustomerLedger:
    """Customer RFM metrics, with a ``postings`` log of the messages and invoices they include.

    Each batch commits its postings and changed customers atomically, so a merge can safely be
    interrupted or retried at any point. ``status`` is a customer's state relative to the initial load:
    ``unchanged``, ``updated`` or ``inserted``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: InvoiceRules = DEFAULT_RULES
    ):
        self._table = KeyedTable(
            spark, folder, "customers", ["customer_id"], logs={"postings": INVOICE_KEY}
        )
        self._rules = rules

    def start(self, lines: DataFrame) -> None:
        """Run the initial load from historical invoice lines, unless the table is already initialized."""
        if self._table.folder.find(HISTORY):
            return
        invoices = rfm.aggregate_invoices(filter_purchases(lines, self._rules))
        postings = invoices.withColumn("message_id", F.lit(None).cast("bigint")).select(
            *POSTING_COLUMNS
        )
        with self._table.folder.new_version(HISTORY) as version:
            stored_postings = self._table.append(
                version, "postings", postings.repartitionByRange(*INVOICE_KEY)
            )
            self._table.write(
                version,
                rfm.rfm_from_invoices(stored_postings).withColumn(
                    "status", F.lit("unchanged")
                ),
            )

    def merge(self, messages: DataFrame, label: str | None = None) -> DataFrame:
        """Merge new messages and return the changed customer rows.

        A batch whose ``label`` is already committed is not read again. Any other batch is deduplicated against
        earlier messages.
        """
        if label and (committed_version := self._table.folder.find(label)):
            return self._table.changed_in(committed_version)
        batch = IncomingBatch(
            filter_purchases(messages, self._rules).select(*POSTING_COLUMNS).distinct()
        )
        with self._table.folder.new_version(label or "merge") as version:
            existing_postings = self._table.near(batch, "postings")
            new_messages = batch.unseen(
                existing_postings.filter("message_id IS NOT NULL"), ["message_id"]
            )
            new_postings = self._table.append(version, "postings", new_messages)
            new_invoices = batch.unseen(
                existing_postings,
                INVOICE_KEY,
                among=new_postings.select(*INVOICE_KEY).distinct(),
            )
            changed_customers = self._table.write(
                version,
                _accumulate_customer_metrics(
                    self._table.rows_for(batch), new_postings, new_invoices
                ),
            )
        self._table.compact_if_due()
        return changed_customers

    def customers(self) -> DataFrame:
        return self._table.read()


def _accumulate_customer_metrics(
    existing: DataFrame, new_postings: DataFrame, new_invoices: DataFrame
) -> DataFrame:
    """Return updated metrics for customers with ``new_postings``. Only ``new_invoices`` increase the frequency."""
    partial_metrics = existing.unionByName(
        new_postings.selectExpr(
            "customer_id", "recency", "amount AS monetary", "true AS is_fresh"
        ),
        allowMissingColumns=True,
    ).unionByName(
        new_invoices.selectExpr("customer_id", "1L AS frequency"),
        allowMissingColumns=True,
    )
    has_history = F.bool_or(F.col("status") != "inserted")
    return (
        partial_metrics.groupBy("customer_id")
        .agg(
            F.max("recency").alias("recency"),
            F.sum("frequency").alias("frequency"),
            sum_money("monetary").alias("monetary"),
            F.when(has_history, "updated").otherwise("inserted").alias("status"),
            F.bool_or("is_fresh").alias("is_fresh"),
        )
        .filter("is_fresh")
        .drop("is_fresh")
    )
