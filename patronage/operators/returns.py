"""Match returned units to the earlier sales they cancel.

For each customer and product, lines are ordered by time, invoice number and price. Returns are processed in order and
matched last in, first out (LIFO) to sales at or before the return time. Each sold unit is cancelled at most once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.values import MONEY_TYPE, PRICE_TYPE
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, typed_lines
from patronage.operators.sieve import split_by_bloom_filter
from patronage.operators.stacks import BLOCK_MOVES, match_lifo
from patronage.workspace import materialize

ARTICLE_KEY = ["customer_id", "stock_code"]


class ReturnMatches(NamedTuple):
    """Result of matching returns to sales.

    Attributes:
        matches: Returned ``units`` and their ``amount`` at sale prices, per customer, product and invoice pair.
            Units with no matching sale have a null ``sale_invoice`` and ``amount``.
        sales: Every sale line, with its ``remaining`` units and their ``amount``.
        usable: All lines eligible for matching.
        non_sales: The eligible lines that are returns or have zero quantity.
    """

    matches: DataFrame
    sales: DataFrame
    usable: DataFrame
    non_sales: DataFrame


def match_returns(
    lines: DataFrame,
    rules: InvoiceRules = DEFAULT_RULES,
    block_lines: int = BLOCK_MOVES,
) -> ReturnMatches:
    """Match returns to sales among lines with a customer, product, date and valid quantity, keeping duplicates.

    A negative quantity marks a return regardless of the invoice number, and an unparseable price is treated as 0. Each
    task processes at most ``block_lines`` lines per customer and product at a time. Most customer-product pairs have
    no returns, and their lines are neither shuffled nor materialized.
    """
    # A plain cast is cheaper than the strict parser and accepts a superset of its inputs.
    candidate_lines, no_return_lines = split_by_bloom_filter(
        lines, lines.filter(F.col("quantity").try_cast("int") <= 0), ARTICLE_KEY
    )
    sequenced_df = _with_event_sequence(_filter_matchable_lines(candidate_lines, rules))
    returns = sequenced_df.filter("quantity < 0")
    sales = sequenced_df.filter("quantity > 0")
    events = sequenced_df.withColumnRenamed("quantity", "units")
    allocations = materialize(match_lifo(events, ARTICLE_KEY, block_lines))

    return_details = returns.selectExpr(
        "move AS taker", *ARTICLE_KEY, "invoice_no AS return_invoice"
    )
    sale_details = sales.selectExpr(
        "move AS source", "invoice_no AS sale_invoice", "unit_price"
    )
    unmatched_df = allocations.filter("source IS NULL")
    matches = (
        allocations.join(sale_details, "source")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .join(return_details, "taker")
        .groupBy(*ARTICLE_KEY, "return_invoice", "sale_invoice")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("unit_price"))
            .cast(MONEY_TYPE)
            .alias("amount"),
        )
    )
    cancelled_units = allocations.groupBy(F.col("source").alias("move")).agg(
        F.sum("units").alias("cancelled")
    )
    remaining = (F.col("quantity") - F.coalesce("cancelled", F.lit(0))).cast("int")
    net_columns = {
        "remaining": remaining,
        "amount": (remaining * F.col("unit_price")).cast(MONEY_TYPE),
    }
    no_return_sales = _filter_matchable_lines(no_return_lines, rules).filter(
        "quantity > 0"
    )
    all_sales = sales.join(cancelled_units, "move", "left").unionByName(
        no_return_sales, allowMissingColumns=True
    )
    net_sales = all_sales.withColumns(net_columns).drop("move", "cancelled")
    return ReturnMatches(
        matches,
        net_sales,
        _filter_matchable_lines(lines, rules),
        sequenced_df.filter("quantity <= 0").drop("move"),
    )


def _filter_matchable_lines(lines: DataFrame, rules: InvoiceRules) -> DataFrame:
    typed_df = typed_lines(lines.dropna(subset=ARTICLE_KEY), rules)
    return typed_df.filter(
        F.isnotnull("invoiced_at") & (F.abs("quantity") < rules.quantity_limit)
    ).select(
        "invoice_no",
        *ARTICLE_KEY,
        "country",
        "invoiced_at",
        "recency",
        "quantity",
        F.coalesce("unit_price", F.lit(0)).cast(PRICE_TYPE).alias("unit_price"),
    )


def _with_event_sequence(lines: DataFrame) -> DataFrame:
    """Add ``move``, an ID that increases in event order. Sales sort before returns with the same timestamp."""
    # Salt with the source partition ID to spread duplicate lines across range partitions.
    # Materialize first because sampling the range boundaries takes an extra pass.
    lines = materialize(lines.withColumn("origin", F.spark_partition_id()))
    is_return = F.col("quantity") < 0
    sort_keys = [
        *ARTICLE_KEY,
        "recency",
        is_return,
        "invoice_no",
        "unit_price",
        "quantity",
        "country",
        "origin",
    ]
    sorted_df = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.withColumn("move", F.monotonically_increasing_id()).drop("origin")
    )
