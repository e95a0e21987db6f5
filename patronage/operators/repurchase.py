"""Recency, frequency and monetary value (RFM) features and labels for repurchase prediction."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.values import sum_money
from patronage.operators.contacts import Outcome
from patronage.operators.features import FeatureSet
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, filter_purchases
from patronage.workspace import materialize

logger = logging.getLogger(__name__)

# RFM metrics are long-tailed, so the model uses them on a logarithmic (asinh) scale.
REPURCHASE_FEATURES = FeatureSet(
    ("idle_scale", "frequency_scale", "monetary_scale"), (), Outcome("bought_again")
)

_SECONDS_PER_DAY = 86_400


def customers_at_cutoff(
    invoice_lines: DataFrame,
    holdout_days: int,
    until: datetime | None = None,
    rules: InvoiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's RFM metrics before the last ``holdout_days``, and whether they ``bought_again`` in that window.

    The history ends at the latest sale, or at ``until`` if given, in which case later sales are excluded and their
    count is logged. Customers with no purchase by the cutoff are dropped. The result includes ``REPURCHASE_FEATURES``.
    """
    grouped_purchases = filter_purchases(invoice_lines, rules).groupBy(
        "customer_id", "invoice_no", "recency"
    )
    sales_df = materialize(grouped_purchases.agg(sum_money("amount").alias("amount")))
    if until is None:
        history_end = sales_df.agg(F.max("recency")).first()[0] or 0
    else:
        history_end = int((until - rules.origin).total_seconds())
        logger.warning(
            "%d sales after %s are left out",
            sales_df.filter(F.col("recency") > history_end).count(),
            until,
        )
    cutoff = history_end - holdout_days * _SECONDS_PER_DAY
    is_before_cutoff = F.col("recency") <= cutoff
    return (
        sales_df.filter(F.col("recency") <= history_end)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(is_before_cutoff, F.col("recency"))).alias("recency"),
            F.count_distinct(F.when(is_before_cutoff, F.col("invoice_no"))).alias(
                "frequency"
            ),
            sum_money(F.when(is_before_cutoff, F.col("amount"))).alias("monetary"),
            F.when(F.bool_or(~is_before_cutoff), "yes")
            .otherwise("no")
            .alias("bought_again"),
        )
        .filter("frequency > 0")
        .withColumns(
            {
                "idle_scale": F.asinh((cutoff - F.col("recency")) / _SECONDS_PER_DAY),
                "frequency_scale": F.asinh("frequency"),
                "monetary_scale": F.asinh("monetary"),
            }
        )
    )
