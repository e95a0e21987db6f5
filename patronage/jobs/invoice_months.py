"""Invoice line table partitioned by invoice month, with incremental appends for new and late-arriving lines.

The table is plain partitioned Parquet inside the single version committed by the initial load.
It is append-only, and files are only added to partitions that receive new lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.values import month_start, sum_money
from patronage.operators.invoices import (
    DEFAULT_RULES,
    InvoiceRules,
    deduplicate_messages,
    with_amounts,
)
from patronage.operators.joins import IncomingBatch
from patronage.sources.tables import INVOICE_COLUMNS, SCHEMAS
from patronage.sources.versions import VersionedFolder
from patronage.workspace import with_session_conf

SCHEMA = f"message_id bigint, {SCHEMAS['invoice_lines']}, month_start date"

# Per-task limits on concurrent file writers, one per month. A writer uses more memory as its file grows, so most
# of them may only receive a small number of lines, such as late-arriving or misdated ones.
MAX_OPEN_MONTHS = 64
MAX_BUSY_MONTHS = 12
STRAY_LINES = 20_000


class MonthlyInvoiceTable:
    """Raw invoice lines partitioned by month. ``message_id`` is null for lines from the initial load."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: InvoiceRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, folder)
        self._month = month_start(rules.invoiced_at()).alias("month_start")

    def start(self, lines: DataFrame) -> None:
        """Run the initial load unless the table already exists. An interrupted load is safe to retry.

        Input that is roughly sorted by time is written without a shuffle. Other input is repartitioned by month.
        """
        if self._folder.count():
            return
        initial_df = lines.select(
            F.lit(None).cast("bigint").alias("message_id"),
            *INVOICE_COLUMNS,
            self._month,
        )
        if self._has_few_months_per_task(lines):
            # Allow one concurrent writer per month; otherwise each task sorts all of its lines before writing.
            initial_df = with_session_conf(
                initial_df,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(MAX_OPEN_MONTHS + 1),
            )
        else:
            initial_df = initial_df.hint("rebalance", "month_start")
        with self._folder.new_version("history") as version:
            version.write("lines", initial_df, partition_by=["month_start"])

    def add(self, feed: DataFrame) -> None:
        """Append messages that are not yet in the table. Idempotent: a retry only writes what is still missing."""
        batch = IncomingBatch(deduplicate_messages(feed).select("*", self._month))
        # A redelivered message has the same date, so prune to the partitions in this batch (at most 2401 months).
        months = [
            row.month_start
            for row in batch.rows.select("month_start").distinct().collect()
        ]
        partition_filter = F.col("month_start").isin(
            [month for month in months if month]
        ) | F.isnull("month_start")
        existing_df = self.lines().filter(partition_filter & F.isnotnull("message_id"))
        new_df = batch.unseen(existing_df, ["message_id"]).hint(
            "rebalance", "month_start"
        )
        new_df.write.partitionBy("month_start").parquet(self._path(), mode="append")

    def lines(self) -> DataFrame:
        return self._spark.read.schema(SCHEMA).parquet(self._path())

    def report(self) -> DataFrame:
        """Return the initial line count, appended line count and total amount for each month."""
        return (
            with_amounts(self.lines())
            .groupBy("month_start")
            .agg(
                F.count_if(F.isnull("message_id")).alias("stored_lines"),
                F.count("message_id").alias("added_lines"),
                sum_money("amount").alias("amount"),
            )
        )

    def _has_few_months_per_task(self, lines: DataFrame) -> bool:
        """Check the per-task writer limits. Reads only the date column and parses each distinct date once per task."""
        date_counts = lines.groupBy(
            F.spark_partition_id().alias("task"), "invoice_date"
        ).count()
        month_counts = date_counts.groupBy("task", self._month).agg(
            F.sum("count").alias("lines")
        )
        exceeds_limit = (F.count("*") > MAX_OPEN_MONTHS) | (
            F.count_if(F.col("lines") > STRAY_LINES) > MAX_BUSY_MONTHS
        )
        return (
            month_counts.groupBy("task")
            .agg(exceeds_limit.alias("too_many"))
            .filter("too_many")
            .isEmpty()
        )

    def _path(self) -> str:
        return f"{self._folder.latest().path}/lines"
