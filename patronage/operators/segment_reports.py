"""Segment reports: profiles, plot data, migration between segments and top products."""

import itertools
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.literals import double_matrix, double_sql_literal
from patronage.functions.values import sum_money
from patronage.operators import rfm
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, filter_purchases
from patronage.operators.joins import lookup_join
from patronage.operators.ranking import exact_quantiles, top_n_per_group
from patronage.operators.rfm import MEASURES
from patronage.operators.sampling import DEFAULT_SEED, sample_per_group
from patronage.operators.segments import (
    DEFAULT_NUM_SEGMENTS,
    ScaledCustomers,
    SegmentModel,
)
from patronage.workspace import materialize


def profile(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's customer count and mean unscaled measures, ordered by segment."""
    means = (
        F.avg(F.col(measure).cast("double")).alias(f"mean_{measure}")
        for measure in MEASURES
    )
    return (
        segmented_df.groupBy("segment")
        .agg(F.count("*").alias("customers"), *means)
        .orderBy("segment")
    )


def sample_plot_points(
    customers: DataFrame,
    per_segment: int,
    k: int = DEFAULT_NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit segments and sample ``per_segment`` customers from each, adding the segment's ``centre`` and total size."""
    population = ScaledCustomers(customers)
    segmentation = population.fit(k, seed)
    assigned_df = segmentation.model.assign(population.customers).drop("distance")
    sizes = F.lit([cluster.size for cluster in segmentation.clusters]).cast(
        "array<bigint>"
    )
    return sample_per_group(
        assigned_df, "customer_id", ["segment"], per_segment, seed
    ).withColumns(
        {
            "centre": F.get(double_matrix(segmentation.model.centres), "segment"),
            "segment_size": F.get(sizes, "segment"),
        }
    )


def build_density_grid(segmented_df: DataFrame, bins: int) -> DataFrame:
    """Build a ``bins`` by ``bins`` histogram of customers per segment for each pair of measures.

    Each axis spans the measure's 1st to 99th percentile, with out-of-range values clamped to the edge bins.
    ``x_from`` and ``y_from`` are a cell's lower bounds.
    """
    segmented_df = materialize(segmented_df.select(*MEASURES, "segment"))
    bounds = exact_quantiles(
        segmented_df, MEASURES, [Fraction(1, 100), Fraction(99, 100)]
    )

    def build_axis_sql(axis: str, measure: str) -> str:
        low, high = (bound or 0 for bound in bounds[measure])
        raw_bin = (
            f"{bins} * ({measure} - {low}) DIV {high - low}" if high > low else "0"
        )
        bin_index = f"CAST(least(greatest({raw_bin}, 0), {bins - 1}) AS int)"
        lower_edge = f"{double_sql_literal(low)} + {bin_index} * {double_sql_literal((high - low) / bins)}"
        return f"'{measure}' AS {axis}_measure, {bin_index} AS {axis}_bin, {lower_edge} AS {axis}_from"

    pairs = (
        f"struct({build_axis_sql('x', x)}, {build_axis_sql('y', y)})"
        for x, y in itertools.combinations(MEASURES, 2)
    )
    cells = segmented_df.selectExpr(f"inline(array({', '.join(pairs)}))", "segment")
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("customers"))


def compute_segment_migration(
    existing_lines: DataFrame,
    new_lines: DataFrame,
    model: SegmentModel,
    rules: InvoiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers by their segment before and after appending ``new_lines`` to ``existing_lines``."""
    tagged_df = existing_lines.withColumn("is_stored", F.lit(True)).unionByName(
        new_lines.withColumn("is_stored", F.lit(False))
    )
    is_stored = F.col("is_stored")
    customers = (
        filter_purchases(tagged_df, rules)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.max(F.when(is_stored, F.col("recency"))).alias("old_recency"),
            F.max("recency").alias("new_recency"),
            F.sum(F.when(is_stored, F.col("amount"))).alias("old_amount"),
            F.sum(F.when(~is_stored, F.col("amount"))).alias("added_amount"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("old_recency").alias("recency"),
            F.count("old_recency").alias("frequency"),
            sum_money("old_amount").alias("monetary"),
            F.max("new_recency").alias("new_recency"),
            F.count("*").alias("new_frequency"),
            sum_money("added_amount").alias("added"),
        )
    )
    updated_customers = model.assign(customers).select(
        F.col("segment").alias("segment_before"),
        F.col("new_recency").alias("recency"),
        F.col("new_frequency").alias("frequency"),
        (F.col("monetary") + F.col("added")).alias("monetary"),
        "added",
    )
    return (
        model.assign(updated_customers)
        .groupBy("segment_before", F.col("segment").alias("segment_after"))
        .agg(
            F.count("*").alias("customers"), sum_money("added").alias("added_monetary")
        )
    )


def top_products(
    lines: DataFrame,
    model: SegmentModel,
    count: int,
    rules: InvoiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each segment's top ``count`` products by spend, with the number of distinct ``buyers``."""
    purchases = materialize(
        filter_purchases(lines, rules).select(
            "customer_id", "invoice_no", "stock_code", "recency", "amount"
        )
    )
    segments = model.assign(
        rfm.rfm_from_invoices(rfm.aggregate_invoices(purchases))
    ).select("customer_id", "segment")
    segment_purchases = lookup_join(
        purchases.filter("stock_code IS NOT NULL"), segments, ["customer_id"]
    )
    spend = segment_purchases.groupBy("segment", "stock_code").agg(
        sum_money("amount").alias("spend")
    )
    top_df = materialize(
        top_n_per_group(
            spend, ["segment"], [F.desc("spend"), F.asc("stock_code")], count
        )
    )
    # Count distinct buyers for the top products only, to avoid shuffling nearly the whole table.
    top_stock_codes = [row.stock_code for row in top_df.select("stock_code").collect()]
    buyer_counts = (
        segment_purchases.filter(F.col("stock_code").isin(top_stock_codes))
        .groupBy("segment", "stock_code")
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )
    return top_df.join(buyer_counts, ["segment", "stock_code"]).select(
        "segment", "position", "stock_code", "spend", "buyers"
    )
