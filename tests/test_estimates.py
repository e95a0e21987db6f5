from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.operators import estimates
from patronage.operators.rfm import MEASURES
from patronage.plans import estimates as plans
from patronage.plans.customers_sql import WHOLE_HISTORY_MEASURES
from patronage.plans.estimates_sql import EXACT_ACTIVE_CUSTOMERS
from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def make_customer_lines(spark, start: int, end: int):
    return spark.range(start, end, 1, 1).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit("1/1/2011 8:00").alias("invoice_date"),
        F.lit("X").alias("country"),
    )


def test_customer_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    actual = {
        row[:4]: row[4]
        for row in collect_rows(plans.approx_active_customers(spark, data_dir))
    }
    expected = {
        row[:4]: row[4] for row in run_exact_query(data_dir, EXACT_ACTIVE_CUSTOMERS)
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - exact) <= max(2, 0.05 * exact)
        for group, exact in expected.items()
    )


def test_merged_sketches_of_overlapping_batches_match_single_pass(spark):
    expected_df = estimates.estimate_active_customers(
        estimates.customer_sketches(make_customer_lines(spark, 0, 90_000))
    )
    descending_df = make_customer_lines(spark, 30_000, 90_000).orderBy(
        F.desc("customer_id")
    )
    batches = [descending_df, make_customer_lines(spark, 0, 60_000)]
    first_df, second_df = map(estimates.customer_sketches, batches)
    assert_rows_equal(
        estimates.estimate_active_customers(first_df.union(second_df)).drop(
            "line_count"
        ),
        collect_rows(expected_df.drop("line_count")),
    )
    assert expected_df.first().customers == pytest.approx(90_000, rel=0.03)


def assert_frequent_items(actual: list[tuple], values: list[str]) -> None:
    counts, total = Counter(values), len(values)
    assert {value for value, count in counts.items() if count >= 0.002 * total} <= {
        value for value, _, _ in actual
    }
    for value, estimate, line_count in actual:
        assert counts[value] >= 0.001 * total
        assert abs(estimate - counts[value]) <= 0.001 * total
        assert line_count == total


def test_frequent_key_estimates_are_within_error_bounds(spark, data_dir):
    actual = collect_rows(plans.approx_frequent_keys(spark, data_dir))
    for attribute in ("customer_id", "stock_code"):
        values = [
            value
            for (value,) in run_exact_query(
                data_dir, f"SELECT {attribute} FROM invoice_lines"
            )
            if value is not None
        ]
        assert_frequent_items(
            [row[1:] for row in actual if row[0] == attribute], values
        )


@pytest.mark.parametrize("partitions", [1, 6])
def test_frequent_keys_are_detected_among_many_rare_keys(spark, partitions):
    values = [f"early {i % 40}" for i in range(40 * 610)]
    values += [f"under {i % 9}" for i in range(9 * 290)]
    values += [f"rare {i}" for i in range(300_000 - len(values))]
    df = create_local_dataframe(
        spark, [(value,) for value in values], "key string"
    ).coalesce(1)
    result_df = estimates.estimate_frequent_values(
        df if partitions == 1 else df.repartition(partitions), ["key"], 0.002
    )
    assert_frequent_items(collect_rows(result_df.drop("attribute")), values)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    customers = run_exact_query(data_dir, WHOLE_HISTORY_MEASURES)
    sorted_values = {
        name: sorted(row[i] for row in customers)
        for i, name in enumerate(MEASURES, start=1)
    }
    actual = collect_rows(plans.approx_rfm_quantiles(spark, data_dir))
    assert len(actual) == 21
    for measure, percent, estimate, row_count in actual:
        target_rank = row_count * percent / 100
        tolerance = 0.001 * row_count + 1
        assert row_count == len(customers)
        assert estimate in sorted_values[measure]
        assert bisect_left(sorted_values[measure], estimate) <= target_rank + tolerance
        assert bisect_right(sorted_values[measure], estimate) >= target_rank - tolerance


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amount = Decimal("49998999999950001.001")
    df = create_local_dataframe(
        spark, [(Decimal(1),), (amount,)], "monetary decimal(38,3)"
    )
    assert_rows_equal(
        estimates.estimate_quantiles(df, ["monetary"], [1, 99]),
        [("monetary", 1, 1, 2), ("monetary", 99, amount, 2)],
    )


@pytest.mark.parametrize(
    "analysis",
    [
        plans.approx_active_customers,
        plans.approx_frequent_keys,
        plans.approx_rfm_quantiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, analysis):
    assert analysis(spark, empty_dir).collect() == []
