"""Cleaning and exploratory analysis of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.values import parse_integer, parse_price
from patronage.jobs import loading
from patronage.operators import invoices, profiling, rfm
from patronage.sources.tables import read_table
from patronage.workspace import new_scratch_path


def invoice_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all lines with typed quantity, price, timestamp, recency and amount, partitioned by month."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return loading.write_typed_lines(
        lines_df, new_scratch_path(spark, "typed-lines")
    ).drop("month_start")


def invoice_lines_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined lines separately and return totals by validation status."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    accepted_df, quarantined_df = loading.validate_invoice_lines(
        lines_df, new_scratch_path(spark, "screened-lines")
    )
    return invoices.totals_by_validation_status(accepted_df.unionByName(quarantined_df))


def invoice_lines_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines and count the occurrences of each."""
    return invoices.deduplicate_lines(read_table(spark, data_dir, "invoice_lines"))


def invoice_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest invoice lines with all columns."""
    return invoices.get_earliest_lines(
        read_table(spark, data_dir, "invoice_lines"), count=5
    )


def invoice_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute string and numeric summary statistics for description, quantity and unit price."""
    numeric_exprs = {
        "description": None,
        "quantity": parse_integer(F.col("quantity")),
        "unit_price": parse_price(F.col("unit_price")),
    }
    return profiling.describe_text_columns(
        read_table(spark, data_dir, "invoice_lines"), numeric_exprs
    )


def retail_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, invoice and customer counts and the invoice date range."""
    return invoices.summarize_lines(read_table(spark, data_dir, "invoice_lines"))


def invoice_date_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates that parse as day-first, month-first or year-first, to identify the export's date format."""
    return invoices.count_by_date_order(read_table(spark, data_dir, "invoice_lines"))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, customer and invoice counts and spend per country."""
    return invoices.totals_by_country(read_table(spark, data_dir, "invoice_lines"))


def top_countries_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by distinct customer count."""
    return invoices.countries_with_most_customers(
        read_table(spark, data_dir, "invoice_lines"), count=10
    )


def lines_at_last_purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose timestamp matches any customer's latest invoice timestamp.

    ``own_latest`` flags lines that match their own customer's latest timestamp.
    """
    return rfm.lines_at_latest_times(
        read_table(spark, data_dir, "invoice_lines")
    ).select(
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "customer_id",
        "invoiced_at",
        "own_latest",
    )


def lines_with_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a non-null customer ID, enriched with that customer's line count and total spend."""
    return invoices.with_customer_totals(
        read_table(spark, data_dir, "invoice_lines")
    ).select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "amount",
        "customer_lines",
        "customer_spend",
    )
