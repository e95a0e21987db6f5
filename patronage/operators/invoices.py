"""Parse, validate and aggregate invoice lines, which arrive as eight string columns."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.values import (
    MONEY_TYPE,
    safe_divide,
    parse_integer,
    parse_price,
    parse_timestamp,
    seconds_between,
    sum_money,
)
from patronage.operators.copies import deduplicate_with_counts
from patronage.operators.joins import lookup_join
from patronage.operators.projection import with_columns_evaluated_once
from patronage.operators.ranking import top_n
from patronage.sources.tables import INVOICE_COLUMNS

TYPED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "invoiced_at",
    "customer_id",
    "country",
)
ACCEPTED = "accepted"
DATE_ORDERS = {"day_first": "dmy", "month_first": "mdy", "year_first": "ymd"}


@dataclass(frozen=True)
class InvoiceRules:
    """Settings for an invoice export: date field order, recency origin and exclusive upper limit on quantity."""

    date_order: str = "dmy"
    origin: datetime = datetime(2010, 1, 12, 8, 26)
    quantity_limit: int = 50_000

    def invoiced_at(self) -> Column:
        return parse_timestamp(F.col("invoice_date"), self.date_order)

    def recency(self, timestamp: Column) -> Column:
        """Return the seconds since ``origin``. A larger value means a more recent purchase."""
        return seconds_between(
            F.lit(self.origin.isoformat()).cast("timestamp_ntz"), timestamp
        )

    def is_sale(self) -> Column:
        """Check that the parsed quantity is neither negative (a return) nor implausibly large."""
        return F.col("quantity").between(0, self.quantity_limit - 1)


DEFAULT_RULES = InvoiceRules()


def with_amounts(lines: DataFrame) -> DataFrame:
    """Parse ``quantity`` and ``unit_price``, and add their exact product as ``amount``."""
    parsed_lines = with_columns_evaluated_once(
        lines,
        quantity=parse_integer(F.col("quantity")),
        unit_price=parse_price(F.col("unit_price")),
    )
    return parsed_lines.withColumn(
        "amount", (F.col("quantity") * F.col("unit_price")).cast(MONEY_TYPE)
    )


def with_timestamps(lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES) -> DataFrame:
    """Add ``invoiced_at`` and ``recency``. Both are null if the date cannot be parsed."""
    dated_lines = with_columns_evaluated_once(lines, invoiced_at=rules.invoiced_at())
    return dated_lines.withColumn("recency", rules.recency(F.col("invoiced_at")))


def typed_lines(lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES) -> DataFrame:
    """Return all lines with typed quantity, price, timestamp, recency and amount columns."""
    return with_timestamps(with_amounts(lines), rules)


def sales(lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES) -> DataFrame:
    """Return the typed lines with a valid date and an in-range quantity, including those without a customer ID."""
    return with_timestamps(with_amounts(lines).filter(rules.is_sale()), rules).filter(
        "invoiced_at IS NOT NULL"
    )


def filter_purchases(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sales that have a customer ID. All lifetime customer metrics are based on exactly these lines."""
    return sales(lines.filter("customer_id IS NOT NULL"), rules)


def with_validation_status(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``verdict``: the first purchase validation rule the line fails, or ``accepted``. Other columns are unchanged."""
    quantity = F.col("_quantity")
    status = (
        F.when(quantity.isNull(), "bad_quantity")
        .when(quantity < 0, "negative_quantity")
        .when(quantity >= rules.quantity_limit, "oversized_quantity")
        .when(rules.invoiced_at().isNull(), "bad_date")
        .when(F.isnull("customer_id"), "no_customer")
        .otherwise(ACCEPTED)
    )
    parsed_lines = with_columns_evaluated_once(
        lines, _quantity=parse_integer(F.col("quantity"))
    )
    return parsed_lines.withColumn("verdict", status).drop("_quantity")


def totals_by_validation_status(validated_lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_validation_status`` into line count, invoice count and amount per ``verdict``."""
    return (
        with_amounts(validated_lines)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoice_no").alias("invoices"),
            sum_money("amount").alias("amount"),
        )
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Return one row per message. Redeliveries are exact duplicates, so partial aggregation drops them before the shuffle."""
    return feed.select("message_id", *INVOICE_COLUMNS).distinct()


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its occurrence count in ``copies``."""
    return deduplicate_with_counts(lines.select(*INVOICE_COLUMNS))


def get_earliest_lines(
    lines: DataFrame, count: int, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest ``count`` lines. Undated lines sort last, and ties are broken by the raw string columns."""
    sort_keys = [F.asc_nulls_last("_time"), *map(F.asc_nulls_first, INVOICE_COLUMNS)]
    return top_n(lines.withColumn("_time", rules.invoiced_at()), sort_keys, count).drop(
        "_time"
    )


def summarize_lines(lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with line, invoice and customer counts and the date range."""
    # Invoices have many lines, so pre-aggregating by invoice makes the two distinct counts much cheaper.
    invoices = (
        with_timestamps(lines, rules)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("invoiced_at")).alias("undated"),
            F.min("invoiced_at").alias("first_at"),
            F.max("invoiced_at").alias("last_at"),
        )
    )
    customer_count = F.count_distinct("customer_id")
    return invoices.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
        F.count_distinct("invoice_no").alias("invoices"),
        (customer_count + (F.count_if(F.isnull("customer_id")) > 0).cast("int")).alias(
            "customers_with_null"
        ),
        customer_count.alias("customers"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.coalesce(F.sum("undated"), F.lit(0)).alias("undated_lines"),
    )


def count_by_date_order(lines: DataFrame) -> DataFrame:
    """Count lines by which date field orders can parse their date, with an example date for each group.

    Parsing an export with the wrong order silently swaps day and month on many lines. The correct
    order is the one with the fewest parse failures.
    """
    parse_flags = [
        parse_timestamp(F.col("invoice_date"), order).isNotNull().alias(name)
        for name, order in DATE_ORDERS.items()
    ]
    return (
        lines.groupBy("invoice_date")
        .count()
        .groupBy(*parse_flags)
        .agg(F.sum("count").alias("line_count"), F.min("invoice_date").alias("example"))
    )


def totals_by_country(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Count lines, customers and invoices per country, and sum the spend on priced lines with an in-range quantity."""
    invoices = (
        with_amounts(lines)
        .withColumn("amount", F.when(rules.is_sale(), F.col("amount")))
        .groupBy("country", "customer_id", "invoice_no")
        .agg(
            F.count("*").alias("lines"),
            F.count("amount").alias("priced"),
            F.sum("amount").alias("spend"),
        )
    )
    return invoices.groupBy("country").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(F.isnotnull("customer_id"), F.col("lines")).otherwise(0)).alias(
            "identified_lines"
        ),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("spend").alias("spend"),
        safe_divide(F.sum("spend"), F.sum("priced")).alias("mean_line_amount"),
    )


def countries_with_most_customers(lines: DataFrame, count: int) -> DataFrame:
    counts_by_country = lines.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return top_n(
        counts_by_country, [F.desc("customers"), F.asc_nulls_first("country")], count
    )


def returns_by_customer(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute gross spend, returns and net spend per customer. A return is a line with a negative quantity."""
    is_return = F.col("quantity") < 0
    amount = F.col("amount")
    gross = F.col("gross")
    returned = F.col("returned")
    return (
        with_amounts(lines.filter("customer_id IS NOT NULL"))
        .filter(F.isnotnull("unit_price") & (F.abs("quantity") < rules.quantity_limit))
        .groupBy("customer_id")
        .agg(
            sum_money(F.when(~is_return, amount)).alias("gross"),
            F.count_if(is_return).alias("return_lines"),
            sum_money(F.when(is_return, -amount)).alias("returned"),
        )
        .withColumns(
            {
                "net": (gross - returned).cast(MONEY_TYPE),
                "return_share": F.when(gross > 0, safe_divide(returned, gross)),
            }
        )
    )


def with_customer_totals(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines that have a customer ID, joined with that customer's dated line count and total spend.

    ``amount`` is null for returns and oversized quantities, so those lines do not contribute to the spend.
    """
    priced_lines = with_amounts(lines.filter("customer_id IS NOT NULL"))
    priced_lines = priced_lines.withColumn(
        "amount", F.when(rules.is_sale(), F.col("amount"))
    )
    totals = priced_lines.groupBy("customer_id").agg(
        F.count("invoice_date").alias("customer_lines"),
        F.sum("amount").alias("customer_spend"),
        F.count("*").alias("all_lines"),
    )
    return lookup_join(priced_lines, totals, ["customer_id"], row_count="all_lines")
