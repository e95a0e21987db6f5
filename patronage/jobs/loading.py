"""Ingestion jobs that load source files and raw tables into stored tables and track rejected records.

Each job that writes output commits one version of its output folder and returns the written tables.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.values import month_start, parse_integer, parse_price
from patronage.operators import invoices
from patronage.operators.contacts import SUBSCRIPTION, Outcome
from patronage.operators.invoices import (
    ACCEPTED,
    DEFAULT_RULES,
    TYPED_COLUMNS,
    InvoiceRules,
)
from patronage.operators.projection import select_leading_columns
from patronage.sources import exports
from patronage.sources.exports import (
    CONTACT_EXPORT,
    INVOICE_EXPORT,
    ValidatedLines,
    ExportFormat,
)
from patronage.sources.text_files import read_text_lines
from patronage.sources.versions import Version, VersionedFolder
from patronage.workspace import run_concurrently

logger = logging.getLogger(__name__)

NUM_CLIENT_ATTRIBUTES = 8


def load_invoice_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> ValidatedLines:
    """Load invoice files as eight string columns and quarantine malformed lines."""
    lines = read_text_lines(spark, input_folder)
    validated = ValidatedLines(
        exports.records(lines, INVOICE_EXPORT),
        exports.broken_lines(lines, INVOICE_EXPORT),
    )
    return _store(validated, output_folder)


def audit_invoice_files(
    spark: SparkSession, input_folder: str, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Report each invoice file's header, malformed and ragged lines, and unparseable values. Writes no output."""
    quality_checks = {
        "bad_quantities": parse_integer(F.col("quantity")).isNull(),
        "bad_dates": rules.invoiced_at().isNull(),
        "bad_prices": parse_price(F.col("unit_price")).isNull(),
        "anonymous_records": F.isnull("customer_id"),
    }
    return exports.audit_files(
        read_text_lines(spark, input_folder), INVOICE_EXPORT, quality_checks
    )


def load_contact_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> ValidatedLines:
    """Load contact records that match the declared schema and quarantine other lines with a rejection reason."""
    return _store(
        exports.validate_lines(read_text_lines(spark, input_folder), CONTACT_EXPORT),
        output_folder,
    )


def load_with_inferred_schema(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    separator: str,
    column_names: Sequence[str] = (),
) -> ValidatedLines:
    """Load delimited files with headers, inferring the narrowest type that fits all values of each column.

    ``column_names`` is applied by position and defaults to the most common header. Malformed lines are quarantined,
    and the record and malformed line counts are written to ``counts.json``.
    """
    lines = read_text_lines(spark, input_folder)
    export_format = (
        ExportFormat(separator, tuple(column_names))
        if column_names
        else exports.infer_export_format(lines, separator)
    )
    validated = ValidatedLines(
        exports.with_inferred_types(lines, export_format),
        exports.broken_lines(lines, export_format),
    )
    with VersionedFolder(spark, output_folder).new_version() as version:
        written = _write_checked_lines(validated, version)
        record_count, malformed_count = run_concurrently(
            spark, [df.count for df in written]
        )
        version.write_json(
            "counts", {"records": record_count, "broken_lines": malformed_count}
        )
    logger.info(
        "%d records loaded; %d broken lines set aside", record_count, malformed_count
    )
    return written


def validate_invoice_lines(
    lines: DataFrame, output_folder: str, rules: InvoiceRules = DEFAULT_RULES
) -> ValidatedLines:
    """Write the lines that are valid for customer metrics and quarantine the rest with their validation status."""
    status_df = invoices.with_validation_status(lines, rules)
    is_accepted = F.col("verdict") == ACCEPTED
    accepted_df = status_df.filter(is_accepted).withColumn("verdict", F.lit(ACCEPTED))
    return _store(
        ValidatedLines(accepted_df, status_df.filter(~is_accepted)), output_folder
    )


def write_typed_lines(
    lines: DataFrame, output_folder: str, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Write all lines with typed columns, recency and amount, partitioned by month (null for undated lines)."""
    typed_df = invoices.typed_lines(lines, rules).select(
        *TYPED_COLUMNS,
        "recency",
        "amount",
        month_start(F.col("invoiced_at")).alias("month_start")
    )
    with VersionedFolder(lines.sparkSession, output_folder).new_version() as version:
        return version.write(
            "lines",
            typed_df.hint("rebalance", "month_start"),
            partition_by=["month_start"],
        )


def write_clients_by_outcome(
    contacts: DataFrame, output_folder: str, outcome: Outcome = SUBSCRIPTION
) -> DataFrame:
    """Write the ID, the client attribute columns that follow it and the outcome, partitioned by outcome."""
    clients = select_leading_columns(
        contacts, 1 + NUM_CLIENT_ATTRIBUTES, outcome.column
    ).filter(outcome.is_decided())
    with VersionedFolder(contacts.sparkSession, output_folder).new_version() as version:
        return version.write("clients", clients, partition_by=clients.columns[-1:])


def _store(validated: ValidatedLines, output_folder: str) -> ValidatedLines:
    with VersionedFolder(
        validated.accepted.sparkSession, output_folder
    ).new_version() as version:
        return _write_checked_lines(validated, version)


def _write_checked_lines(validated: ValidatedLines, version: Version) -> ValidatedLines:
    writes = [
        lambda: version.write("accepted", validated.accepted),
        lambda: version.write("quarantine", validated.quarantined),
    ]
    return ValidatedLines(*run_concurrently(version.spark, writes))
