"""Customer recency, frequency and monetary value (RFM) measures.

Lines are always pre-aggregated by invoice or timestamp before being aggregated by customer. This mitigates
skew: a very large account's lines are spread across the cluster, and only partial aggregates are merged.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.values import MONEY_TYPE, month_start, safe_divide, sum_money
from patronage.operators.invoices import (
    DEFAULT_RULES,
    InvoiceRules,
    filter_purchases,
    typed_lines,
    with_timestamps,
)
from patronage.operators.joins import lookup_join
from patronage.operators.ranking import exact_quantiles, compute_running_totals
from patronage.workspace import materialize

MEASURES = ("recency", "frequency", "monetary")


def aggregate_invoices(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``filter_purchases`` output to one row per customer and invoice, with ``recency`` and ``amount``."""
    return purchases.groupBy(*by, "customer_id", "invoice_no").agg(
        F.max("recency").alias("recency"), sum_money("amount").alias("amount")
    )


def rfm_from_invoices(invoices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``aggregate_invoices`` output to one row per customer."""
    return invoices.groupBy(*by, "customer_id").agg(
        F.max("recency").alias("recency"),
        F.count("*").alias("frequency"),
        sum_money("amount").alias("monetary"),
    )


def history(
    lines: DataFrame, by: Sequence[str] = (), rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's latest purchase time, invoice count and total spend within each ``by`` group."""
    return rfm_from_invoices(aggregate_invoices(filter_purchases(lines, rules), by), by)


def monthly_snapshots(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's RFM measures as of the end of every month in which they made a purchase."""
    purchases = filter_purchases(lines, rules).withColumn(
        "month_start", month_start(F.col("invoiced_at"))
    )
    # Partitions of both windows hold at most one row per calendar month.
    first_month = F.min("month_start").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        aggregate_invoices(purchases, by=["month_start"])
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("customer_id", "month_start")
        .agg(
            F.max("recency").alias("recency"),
            F.count_if("is_new").alias("new"),
            F.sum("amount").alias("spend"),
        )
        .select(
            "customer_id",
            "month_start",
            "recency",
            F.sum("new").over(cumulative_window).alias("frequency"),
            F.sum("spend").over(cumulative_window).alias("monetary"),
        )
    )


def cohort_retention(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute active customers, spend and retention by first-purchase month and ``months_since`` that month."""
    monthly_spend = (
        filter_purchases(lines, rules)
        .groupBy("customer_id", month_start(F.col("invoiced_at")).alias("month"))
        .agg(sum_money("amount").alias("spend"))
    )
    # Partitions of both windows hold at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    months_since = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        monthly_spend.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("spend").alias("spend"))
        .withColumn("retention", F.col("customers") / cohort_size)
    )


def aggregate_by_customer_time(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate all lines to one row per customer and recency, keeping nulls in either grouping key.

    ``lines`` counts all lines in the group, ``sales`` counts those with a valid sale quantity, and ``amount`` is
    the total of those sales.
    """
    return (
        typed_lines(lines, rules)
        .groupBy("customer_id", "recency")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(rules.is_sale()).alias("sales"),
            F.sum(F.when(rules.is_sale(), F.col("amount"))).alias("amount"),
        )
    )


def rfm_at_latest_times(customer_times: DataFrame) -> DataFrame:
    """Compute RFM measures from the ``aggregate_by_customer_time`` rows at *any* customer's latest timestamp.

    Returns one row per customer and matching timestamp with a sale. Frequency (the line count, including returns)
    and monetary value cover all of the customer's matching rows. ``customer_times`` is scanned several times.
    """
    dated_df = customer_times.filter("recency IS NOT NULL")
    latest_times = (
        dated_df.groupBy("customer_id")
        .agg(F.max("recency").alias("recency"))
        .select("recency")
        .distinct()
    )
    matched_df = lookup_join(
        dated_df.filter("customer_id IS NOT NULL"),
        latest_times,
        ["recency"],
        "left_semi",
    )
    totals = matched_df.groupBy("customer_id").agg(
        F.sum("lines").alias("frequency"), F.sum("amount").alias("monetary")
    )
    return lookup_join(
        matched_df.filter("sales > 0").select("customer_id", "recency"),
        totals,
        ["customer_id"],
    )


def lines_at_latest_times(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines at any customer's latest timestamp; ``own_latest`` flags those at their own customer's."""
    dated_df = with_timestamps(lines, rules).filter("invoiced_at IS NOT NULL")
    latest_by_customer = materialize(
        dated_df.groupBy("customer_id").agg(
            F.max("invoiced_at").alias("_latest"), F.count("*").alias("_lines")
        )
    )
    latest_times = latest_by_customer.select(
        F.col("_latest").alias("invoiced_at")
    ).distinct()
    matched_df = lookup_join(dated_df, latest_times, ["invoiced_at"], "left_semi")
    joined_df = lookup_join(
        matched_df, latest_by_customer, ["customer_id"], row_count="_lines"
    )
    return joined_df.withColumn(
        "own_latest", F.col("invoiced_at") == F.col("_latest")
    ).drop("_latest")


def spend_ranking(lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES) -> DataFrame:
    """Rank customers by descending spend, with the running total and its share of overall spend."""
    spend = (
        filter_purchases(lines, rules)
        .groupBy("customer_id")
        .agg(sum_money("amount").alias("monetary"))
    )
    ranked_df, totals = compute_running_totals(
        spend,
        [F.desc("monetary"), F.asc("customer_id")],
        {"position": F.lit(1), "running_monetary": F.col("monetary")},
    )
    running_total = F.col("running_monetary").cast(MONEY_TYPE)
    return ranked_df.withColumns(
        {
            "running_monetary": running_total,
            "running_share": safe_divide(
                running_total, F.lit(totals["running_monetary"])
            ),
        }
    )


def with_quantile_scores(customers: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each measure from 1 to ``num_buckets`` by the fraction of customers with a smaller value.

    A value scores above ``j`` if and only if it exceeds the ``j / num_buckets`` quantile. Comparing against a few
    exact cutoffs avoids ranking every customer and ensures that equal values get equal scores.
    """
    customers = materialize(customers)
    cutoffs = exact_quantiles(
        customers,
        MEASURES,
        [Fraction(bucket, num_buckets) for bucket in range(1, num_buckets)],
    )
    scores = {
        f"{measure[0]}_score": sum(
            ((F.col(measure) > cutoff).cast("int") for cutoff in values), F.lit(1)
        )
        for measure, values in cutoffs.items()
    }
    return customers.withColumns(scores).withColumn(
        "rfm_cell", F.concat_ws("", *scores)
    )


def with_outlier_flag(
    customers: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Flag customers whose frequency or spend exceeds the given ``quantile`` across all customers."""
    customers = materialize(customers)
    cutoffs = exact_quantiles(customers, ["frequency", "monetary"], [quantile])
    is_frequency_outlier, is_monetary_outlier = (
        F.col(measure) > cutoff for measure, (cutoff,) in cutoffs.items()
    )
    return customers.withColumn(
        "is_outlier", is_frequency_outlier | is_monetary_outlier
    )
