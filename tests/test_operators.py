import itertools
import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronage.operators import features, profiling, ranking, rfm, sampling
from patronage.operators.features import (
    CLIENT_FEATURES,
    FeatureSet,
    FeatureLayout,
    CategoryOrder,
)
from patronage.operators.invoices import InvoiceRules, count_by_date_order
from patronage.operators.joins import fits_broadcast, lookup_join, summary_join
from patronage.operators.projection import select_leading_columns
from patronage.plans import features as feature_plans
from patronage.plans import features_sql
from patronage.sources.local import create_local_dataframe
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

# Customer A has one return, and one purchase with the same timestamp as B's latest purchase.
SAMPLE_INVOICE_LINES = [
    made_up.line(
        invoice_no=invoice_no,
        quantity=quantity,
        invoice_date=date,
        unit_price=price,
        customer_id=customer,
    )
    for invoice_no, quantity, date, price, customer in [
        ("1", "10", "12/1/2010 8:26", "1.00", "A"),
        ("2", "1", "12/1/2010 8:27", "5.00", "A"),
        ("3", "2", "12/1/2010 8:30", "3.00", "A"),
        ("3", "-1", "12/1/2010 8:30", "3.00", "A"),
        ("4", "4", "12/1/2010 8:27", "2.50", "B"),
        ("4", "0", "12/1/2010 8:27", "9.00", "B"),
        ("5", "50000", "12/1/2010 8:31", "1.00", "C"),
        ("6", "1", "12/1/2010 8:32", "1.00", None),
        ("7", "1", "12/25/2010 8:26", "1.00", "D"),
    ]
]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rfm_over_full_history(spark):
    assert_rows_equal(
        rfm.history(made_up.make_df(spark, "invoice_lines", SAMPLE_INVOICE_LINES)),
        [("A", 240, 3, 21), ("B", 60, 1, 10)],
    )


def test_rfm_at_latest_times_includes_other_customers_timestamps(spark):
    rfm_df = rfm.rfm_at_latest_times(
        rfm.aggregate_by_customer_time(
            made_up.make_df(spark, "invoice_lines", SAMPLE_INVOICE_LINES)
        )
    )
    assert_rows_equal(rfm_df, [("A", 60, 3, 11), ("A", 240, 3, 11), ("B", 60, 2, 10)])


def test_invoice_rules_configure_date_order_origin_and_quantity_limit(spark):
    rules = InvoiceRules("mdy", datetime(2010, 12, 1, 8, 30), quantity_limit=50_001)
    customers_df = rfm.history(
        made_up.make_df(spark, "invoice_lines", SAMPLE_INVOICE_LINES), rules=rules
    )
    assert_rows_equal(
        customers_df.filter("customer_id >= 'C'"),
        [("C", 60, 1, 50000), ("D", 24 * 86400 - 240, 1, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_exact_when_hot_keys_are_salted(spark, no_broadcast, how):
    keys = (
        ["hot"] * 3000 + [None] * 2000 + ["lost"] * 500 + [str(i) for i in range(4000)]
    )
    lookup = {"hot": 1, None: 2} | {str(i): i for i in range(0, 5000, 2)}
    df = create_local_dataframe(
        spark, [(key,) for key in keys], "key string"
    ).repartition(3)
    expected = {
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "left": [(key, lookup.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in lookup],
        "left_anti": [(key,) for key in keys if key not in lookup],
    }
    lookup_df = create_local_dataframe(spark, lookup.items(), "key string, value int")
    assert_rows_equal(lookup_join(df, lookup_df, ["key"], how), expected[how])


@pytest.mark.parametrize("row_count", [None, "rows"])
def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast, many_partitions, row_count
):
    df = spark.range(0, 9000, 1, 30).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = df.groupBy(F.col("key").cast("int").alias("key")).agg(
        F.count("*").alias("rows")
    )
    joined_df = lookup_join(df, lookup_df.hint("merge"), ["key"], row_count=row_count)
    hot_key_counts = Counter(
        partition
        for key, partition in collect_rows(
            joined_df.select("key", F.spark_partition_id())
        )
        if key == 0
    )
    assert hot_key_counts.total() == 3000
    assert max(hot_key_counts.values()) < 1000


def test_summary_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, many_partitions
):
    df = spark.range(0, 9000, 1, 30).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    joined_df = summary_join(df.hint("merge"), df.groupBy("key").count(), ["key"])
    rows = collect_rows(joined_df.select("key", "count", F.spark_partition_id()))
    assert Counter(count for _, count, _ in rows) == {3000: 3000, 1: 6000}
    assert (
        max(Counter(partition for key, _, partition in rows if key == 0).values())
        < 1000
    )


def test_few_rows_with_large_values_exceed_broadcast_limit(spark):
    text_df = spark.range(100).select(F.repeat(F.lit("x"), 1024**2).alias("text"))
    assert fits_broadcast(text_df.limit(10))
    assert not fits_broadcast(text_df)
    assert not fits_broadcast(text_df.select(F.array("text")))


def test_running_totals_are_exact_and_ordered_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    amounts = [
        rng.choice([Decimal(7), Decimal(f"{rng.randrange(-(10**29), 10**29)}.001")])
        for _ in range(900)
    ]
    df = create_local_dataframe(
        spark, enumerate(amounts), "id int, amount decimal(38,3)"
    ).repartition(5)
    order_by = [F.desc("amount"), F.asc("id")]
    sum_exprs = {"place": F.lit(1), "sum": F.col("amount")}
    ranked_df, totals = ranking.compute_running_totals(df, order_by, sum_exprs)
    sorted_rows = sorted(
        enumerate(amounts), key=lambda row: (-Fraction(row[1]), row[0])
    )
    running_sums = list(
        itertools.accumulate(Fraction(amount) for _, amount in sorted_rows)
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_rows(ranked_df) == [
        (*row, i + 1, running_sums[i]) for i, row in enumerate(sorted_rows)
    ]
    assert totals == {"place": 900, "sum": running_sums[-1]}


def test_exact_quantiles_with_many_ties(spark, many_partitions):
    columns = {
        "a": [0] * 333 + list(range(-300, 368)),
        "b": [i**2 % 1013 for i in range(1001)],
    }
    probabilities = [
        Fraction(0),
        Fraction(1, 5),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    df = create_local_dataframe(
        spark, zip(*columns.values(), strict=True), "a int, b int"
    )
    quantiles = ranking.exact_quantiles(df, list(columns), probabilities)
    assert quantiles == {
        name: [
            sorted(values)[max(0, math.ceil(probability * 1001) - 1)]
            for probability in probabilities
        ]
        for name, values in columns.items()
    }


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group_with_small_and_large_n(spark, count):
    df = spark.range(0, 6000, 1, 4).select("id", (F.col("id") < 5000).alias("is_early"))
    expected = [(4999 - n, True, n + 1) for n in range(count)]
    expected += [(5999 - n, False, n + 1) for n in range(min(count, 1000))]
    assert_rows_equal(
        ranking.top_n_per_group(df, ["is_early"], [F.desc("id")], count), expected
    )


def test_split_is_complete_disjoint_and_independent_of_partitioning(spark):
    weights = {"a": 6, "none": 0, "b": 3, "c": 1}
    splits = [
        {
            name: set(collect_rows(split_df))
            for name, split_df in sampling.split(df, "id", weights).items()
        }
        for df in (
            spark.range(20_000, numPartitions=1),
            spark.range(20_000, numPartitions=5),
        )
    ]
    assert splits[0] == splits[1]
    assert (
        sum(map(len, splits[0].values()))
        == len(set.union(*splits[0].values()))
        == 20_000
    )
    for name, weight in weights.items():
        assert abs(len(splits[0][name]) - 2000 * weight) <= 5 * math.sqrt(
            200 * weight * (10 - weight)
        )


def test_sample_depends_on_seed_and_is_independent_of_split(spark):
    df = spark.range(40_000).withColumn("side", sampling.assign_split("id"))
    first_sample, second_sample = (
        collect_rows(sampling.sample(df, "id", 0.05, seed)) for seed in (42, 43)
    )
    assert abs(len(first_sample) - 2000) < 220
    assert abs(Counter(split for _, split in first_sample)["test"] - 500) < 110
    assert len(set(first_sample) & set(second_sample)) < 160


def test_rejects_invalid_fractions_and_weights(spark):
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample(spark.range(1), "id", 1.5)
    with pytest.raises(ValueError, match="Weights"):
        sampling.assign_split("id", {"train": 2, "test": -1})


@pytest.mark.parametrize("label", ["decision", "Decision", "label"])
def test_rejects_label_as_feature(label):
    with pytest.raises(ValueError, match="label cannot be a feature"):
        FeatureSet(CLIENT_FEATURES.numbers, (*CLIENT_FEATURES.categories, label))


def test_encoding_breaks_frequency_ties_alphabetically_and_drops_last_category(spark):
    df = create_local_dataframe(
        spark,
        [(value, "only") for value in ("b", "a", "c", "c", None)],
        "x string, y string",
    )
    indexed_df = features.with_category_indexes(df, ["x"], CategoryOrder.FREQUENCY)
    encoded_df = features.with_one_hot(indexed_df, ["x", "y"]).drop("y").distinct()
    expected = [
        ("c", 0, [1.0, 0.0], []),
        ("a", 1, [0.0, 1.0], []),
        ("b", 2, [0.0, 0.0], []),
        (None, None, None, []),
    ]
    assert_rows_equal(encoded_df, expected)


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (feature_plans.category_index_by_frequency, features_sql.INDEXES_BY_FREQUENCY),
        (feature_plans.category_index_alphabetical, features_sql.INDEXES_BY_TEXT),
    ],
    ids=["by frequency", "by text"],
)
def test_high_cardinality_indexing_falls_back_to_joins(
    spark, odd_dir, monkeypatch, analysis, sql
):
    monkeypatch.setattr(features, "MAX_LISTED_CATEGORIES", 3)
    assert_matches_sql(analysis(spark, odd_dir), sql, odd_dir)


def test_feature_layout_supports_high_cardinality(spark):
    jobs_df = spark.range(12_000).select(
        "id", F.format_string("é%05d", "id").alias("job")
    )
    layout = FeatureLayout.learn(
        jobs_df, FeatureSet((), ("job",)), features.CategoryOrder.TEXT
    )
    unseen_df = create_local_dataframe(
        spark, [(None, "é"), (None, None)], "id bigint, job string"
    )
    assert (
        jobs_df.union(unseen_df)
        .filter(~layout.index("job").eqNullSafe(F.col("id")))
        .count()
        == 0
    )
    encoded_df = features.with_one_hot(jobs_df, ["job"]).filter(
        "id IN (0, 7000, 11999)"
    )
    actual_df = encoded_df.selectExpr("size(job_vec)", "array_position(job_vec, 1D)")
    assert_rows_equal(actual_df, [(11_999, 1), (11_999, 7001), (11_999, 0)])


def test_flags_label_leakage(spark):
    rows = [("p", "x", 1), ("q", "x", 0), ("q", "y", 0), ("r", "y", 1), (None, None, 1)]
    examples_df = create_local_dataframe(
        spark, rows, "leak string, noise string, label int"
    )
    association_df = profiling.association_with_outcome(examples_df, ["leak", "noise"])
    assert_rows_equal(
        association_df,
        [("leak", 4, 3, 4.0, 1.0, True), ("noise", 4, 2, 0.0, 0.0, False)],
    )


def test_selects_columns_by_position_and_label_by_case_insensitive_name(spark):
    df = create_local_dataframe(spark, [], "a int, b int, c int, DECISION string")
    assert select_leading_columns(df, 2, "decision").columns == ["a", "b", "DECISION"]
    with pytest.raises(ValueError, match="one column named"):
        select_leading_columns(df, 2, "outcome")


def test_counts_dates_by_parseable_date_order(spark):
    dates = [
        "5/6/2011 8:00",
        "5/6/2011 8:00",
        "25/6/2011 8:00",
        "6/25/2011 8:00",
        "2011/6/25 8:00",
        "soon",
        None,
    ]
    lines_df = made_up.make_df(
        spark,
        "invoice_lines",
        [made_up.line(invoice_date=date_str) for date_str in dates],
    )
    expected = [
        (True, True, False, 2, "5/6/2011 8:00"),
        (True, False, False, 1, "25/6/2011 8:00"),
        (False, True, False, 1, "6/25/2011 8:00"),
        (False, False, True, 1, "2011/6/25 8:00"),
        (False, False, False, 2, "soon"),
    ]
    assert_rows_equal(count_by_date_order(lines_df), expected)


def test_cohort_retention_across_year_boundary(spark):
    purchases = [
        ("A", "1/12/2010"),
        ("A", "9/12/2010"),
        ("B", "2/12/2010"),
        ("A", "1/2/2011"),
        ("C", "3/2/2011"),
    ]
    lines = [
        made_up.line(customer_id=customer, invoice_date=f"{day} 9:00")
        for customer, day in purchases
    ]
    december = date(2010, 12, 1)
    february = date(2011, 2, 1)
    expected = [
        (december, 0, 2, 3, 1.0),
        (december, 2, 1, 1, 0.5),
        (february, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(
        rfm.cohort_retention(made_up.make_df(spark, "invoice_lines", lines)), expected
    )
