"""Single-pass approximate aggregations using bounded-size sketches, where exact results would need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.values import MONEY_TYPE, month_start
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, with_timestamps
from patronage.sources.local import create_local_dataframe
from patronage.workspace import materialize

# 2 ** 14 registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_MERGE_BUCKETS = 128
# Below this limit, a double can distinguish all amounts with three decimal places.
_MAX_EXACT_DOUBLE = 10**12


def customer_sketches(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return a line count and a HyperLogLog sketch of customer IDs for each country and month.

    Lines without a customer ID or a valid date are excluded.
    """
    dated_lines = with_timestamps(
        lines.filter("customer_id IS NOT NULL"), rules
    ).filter("invoiced_at IS NOT NULL")
    # Hash the ID first because the sketch ignores empty strings, which are valid IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_REGISTER_BITS)
    return dated_lines.groupBy(
        "country", month_start(F.col("invoiced_at")).alias("month_start")
    ).agg(F.count("*").alias("line_count"), sketch.alias("sketch"))


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by country and month, by country, by month, and overall.

    ``sketches`` is the output of ``customer_sketches`` for one or more batches.
    """
    grain = F.get(
        F.lit(["country_month", "country", "month", "all"]), F.grouping_id().cast("int")
    )
    merged = sketches.cube("country", "month_start").agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on input order; a self-union makes it order-independent.
    customer_count = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select(
        "grain",
        "country",
        "month_start",
        "line_count",
        customer_count.alias("customers"),
    )


def estimate_frequent_values(
    df: DataFrame, attributes: Sequence[str], share: float
) -> DataFrame:
    """Find the heavy hitters: values that occur in at least ``share`` of an attribute's non-null rows.

    Values with a frequency below ``share / 2`` are never returned. The count error is at most ``share / 8`` of the
    non-null rows, regardless of row order.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1, not at {share}")
    # A frequent-items sketch with m counters has an error below 3.5 / m of the row count.
    num_counters = math.ceil(3.5 * 8 / share)
    max_items = math.ceil(2 / share)
    values = df.unpivot([], list(attributes), "attribute", "value").filter(
        "value IS NOT NULL"
    )
    # Merge the per-partition sketches in two stages so that no single task has to read them all.
    partial_sketches = (
        values.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("attribute", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("attribute").agg(
        F.sum("rows").alias("total_lines"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.select(
            "attribute",
            "total_lines",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")),
        )
        .filter(F.col("count") >= 0.75 * share * F.col("total_lines"))
        .selectExpr(
            "attribute", "item AS key_value", "count AS estimated_lines", "total_lines"
        )
    )


def estimate_quantiles(
    df: DataFrame, measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of integer or money columns. Each ``estimate`` is a value present in the input."""
    df = materialize(df.select(*(F.col(name).cast(MONEY_TYPE) for name in measures)))
    quantiles = [percent / 100 for percent in percents]
    row_count, *estimates_by_measure = df.agg(
        F.count("*"),
        *(F.percentile_approx(name, quantiles, QUANTILE_ACCURACY) for name in measures),
    ).first()

    def find_nearest_value(measure: str, estimate):
        # The sketch stores doubles, which lose precision on very large amounts.
        if abs(estimate) < _MAX_EXACT_DOUBLE:
            return estimate
        return df.agg(F.min_by(measure, F.abs(F.col(measure) - estimate))).first()[0]

    rows = [
        (measure, percent, find_nearest_value(measure, estimate), row_count)
        for measure, estimates in zip(measures, estimates_by_measure, strict=True)
        for percent, estimate in zip(percents, estimates or (), strict=False)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        f"measure string, pct int, estimate {MONEY_TYPE}, customers bigint",
    )
