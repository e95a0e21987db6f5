"""Ranks, running totals and exact quantiles that avoid sorting a whole table in a single partition."""

import decimal
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.values import MONEY_TYPE
from patronage.sources.local import create_local_dataframe
from patronage.workspace import materialize

_PRECISION = 40


class RunningTotals(NamedTuple):
    rows: DataFrame
    grand_totals: dict[str, int | decimal.Decimal]


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column], sum_exprs: Mapping[str, Column]
) -> RunningTotals:
    """Add an inclusive cumulative sum column for each entry of ``sum_exprs``, whose values must be non-null.

    ``order_by`` must have no ties. Rows are range-partitioned, and each partition is summed in its own task and
    offset by the totals of the preceding partitions. The output is sorted by ``order_by``.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(expr).alias(f"_{name}") for name, expr in sum_exprs.items())
    )

    # Safe to collect: there is one row per partition, regardless of partition size.
    offsets, totals, num_partitions = [], [0] * len(sum_exprs), 1
    with decimal.localcontext(prec=_PRECISION):
        for partition_id, *subtotals in sorted(subtotals_df.collect()):
            offsets.append((partition_id, *totals))
            totals = [
                total + subtotal
                for total, subtotal in zip(totals, subtotals, strict=True)
            ]
            num_partitions = partition_id + 1

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = (
        partitioned_df.join(
            F.broadcast(
                create_local_dataframe(df.sparkSession, offsets, subtotals_df.schema)
            ),
            "_range",
        )
        .repartitionById(num_partitions, "_range")
        .withColumns(
            {
                name: F.sum(expr).over(running_window) + F.col(f"_{name}")
                for name, expr in sum_exprs.items()
            }
        )
        .drop(*subtotals_df.columns)
    )
    return RunningTotals(result_df, dict(zip(sum_exprs, totals, strict=True)))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[decimal.Decimal | None]]:
    """Return nearest-rank quantiles per column: the smallest value whose empirical CDF reaches each probability.

    Columns must hold non-null integers or monetary amounts. Every quantile of an empty table is ``None``.
    """
    values = F.array(*(F.col(name).cast(MONEY_TYPE) for name in columns))
    counts_df = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    ranked_df, totals = compute_running_totals(
        counts_df, [F.col("place"), F.col("value")], {"rank": F.col("count")}
    )
    num_rows = totals["rank"] // len(columns)
    target_ranks = {
        name: [
            column_index * num_rows + max(1, math.ceil(probability * num_rows))
            for probability in probabilities
        ]
        for column_index, name in enumerate(columns)
    }
    all_ranks = F.lit(
        [rank for column_ranks in target_ranks.values() for rank in column_ranks]
    )
    matched_ranks = F.filter(
        all_ranks,
        lambda rank: (rank > F.col("rank") - F.col("count")) & (rank <= F.col("rank")),
    )
    value_by_rank = dict(ranked_df.select(F.explode(matched_ranks), "value").collect())
    return {
        name: [value_by_rank.get(rank) for rank in column_ranks]
        for name, column_ranks in target_ranks.items()
    }


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a leading 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based ``position`` column.

    Each input partition is first limited to ``n`` rows per group, so a large group is never shuffled whole into
    one task. Spark does this automatically up to ``windowGroupLimitThreshold``.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("position", position).filter(F.col("position") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_part", F.spark_partition_id()), *group_cols, "_part"
        ).drop("_part")
    return limit_per_group(df, *group_cols)
