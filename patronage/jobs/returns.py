"""Compute customer RFM metrics from invoice lines, net of returns."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronage.operators import rfm
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules
from patronage.operators.returns import match_returns
from patronage.sources.versions import VersionedFolder
from patronage.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReturnsRun:
    matches: DataFrame
    sales: DataFrame
    customers: DataFrame
    unusable_lines: int


def net_out_returns(
    lines: DataFrame, output_folder: str, rules: InvoiceRules = DEFAULT_RULES
) -> ReturnsRun:
    """Offset returned units against earlier sales (see ``match_returns``) and compute RFM metrics on the remainder.

    Commits one version of ``output_folder`` with the ``matches``, all ``sales`` with their remaining units, the
    lifetime metrics of ``customers`` with remaining units, and ``counts.json`` with the number of invalid lines.
    """
    spark = lines.sparkSession
    match_result = match_returns(lines, rules)
    with VersionedFolder(spark, output_folder).new_version() as version:
        matches, sales, sale_or_invalid_count = run_concurrently(
            spark,
            [
                lambda: version.write("matches", match_result.matches),
                lambda: version.write("sales", match_result.sales),
                lambda: lines.count() - match_result.non_sales.count(),
            ],
        )
        # Count the written sales table to avoid parsing the raw lines a second time.
        invalid_count = sale_or_invalid_count - sales.count()
        customers = version.write(
            "customers",
            rfm.rfm_from_invoices(
                rfm.aggregate_invoices(sales.filter("remaining > 0"))
            ),
        )
        version.write_json("counts", {"unusable_lines": invalid_count})
    logger.info(
        "%d lines lack a customer, an article, a date or a plausible quantity",
        invalid_count,
    )
    return ReturnsRun(matches, sales, customers, invalid_count)
