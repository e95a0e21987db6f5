"""Market basket analysis of invoice lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronage.operators import baskets
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, with_amounts
from patronage.sources.versions import VersionedFolder


@dataclass(frozen=True)
class BasketRun:
    sets: DataFrame
    rules: DataFrame
    all_baskets: int


def mine_baskets(
    lines: DataFrame,
    output_folder: str,
    min_baskets: int = baskets.MIN_BASKETS,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
    invoice_rules: InvoiceRules = DEFAULT_RULES,
) -> BasketRun:
    """Mine frequent itemsets and association rules for product recommendations.

    A basket is the set of products sold on one invoice in a valid quantity, regardless of customer, date or price.
    Commits one version of ``output_folder`` with the tables ``sets`` and ``rules``.
    """
    sales = with_amounts(lines).filter(invoice_rules.is_sale())
    itemsets = baskets.find_frequent_itemsets(
        sales, "invoice_no", "stock_code", min_baskets, min_support
    )
    with VersionedFolder(lines.sparkSession, output_folder).new_version() as version:
        stored_itemsets = itemsets._replace(sets=version.write("sets", itemsets.sets))
        rules = version.write(
            "rules", baskets.association_rules(stored_itemsets, min_confidence)
        )
    return BasketRun(stored_itemsets.sets, rules, stored_itemsets.all_baskets)
