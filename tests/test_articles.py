"""Test basket mining and return matching against brute-force references that enumerate every subset and unit."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from patronage.jobs.baskets import mine_baskets
from patronage.jobs.returns import net_out_returns
from patronage.operators import baskets
from patronage.operators.returns import match_returns
from patronage.operators.stacks import match_lifo
from patronage.plans import articles
from patronage.plans.values_sql import QUANTITY, RECENCY, UNIT_PRICE
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import read_table
from patronage.sources.versions import VersionedFolder
from patronage.workspace import materialize
from tests import made_up
from tests.comparing import assert_rows_equal, connect_duckdb, shuffled_bytes


def compute_expected_matches(data_dir: str) -> list[tuple]:
    typed_lines_sql = f"""SELECT customer_id, stock_code, {RECENCY} AS at_time, invoice_no, coalesce({UNIT_PRICE}, 0),
                {QUANTITY} AS n FROM invoice_lines WHERE abs(n) < 50000"""
    groups = defaultdict(list)
    totals = defaultdict(lambda: [0, 0])
    with connect_duckdb(data_dir) as connection:
        for row in connection.sql(typed_lines_sql).fetchall():
            if None not in row:
                groups[row[:2]].append(list(row[2:]))
    for key, lines in groups.items():
        lines.sort()
        for time, invoice, _, units in [line for line in lines if line[3] < 0]:
            for sale in [
                *(line for line in reversed(lines) if line[0] <= time),
                [time, None, 0, -units],
            ]:
                if (matched_units := min(-units, sale[3])) > 0:
                    sale[3], units = sale[3] - matched_units, units + matched_units
                    total = totals[*key, invoice, sale[1]]
                    total[:] = (
                        total[0] + matched_units,
                        total[1] + matched_units * sale[2],
                    )
    return [
        (*key, units, None if key[3] is None else amount)
        for key, (units, amount) in totals.items()
    ]


def test_mines_itemsets_of_any_size_and_association_rules(spark, tmp_path):
    rng = random.Random(1)
    items = ["a", "A", "a ", "é", "\uff5e", "\U0001f600", ""]
    transactions = [rng.sample(items, rng.choice([1, 2, 3, 6, 7])) for _ in range(99)]
    transactions.append([*items, *map(str, range(900))])
    lines = [
        made_up.line(invoice_no=str(n), stock_code=item)
        for n, basket in enumerate(transactions)
        for item in basket * 2
    ]
    lines += [
        made_up.line(invoice_no="x", stock_code=None),
        made_up.line(invoice_no="y", quantity="-1"),
    ]
    run = mine_baskets(
        made_up.make_df(spark, "invoice_lines", lines), str(tmp_path), 2, 0.07, 0.75
    )

    itemsets = (
        itemset
        for size in range(1, 8)
        for itemset in itertools.combinations(sorted(items), size)
    )
    counts = {
        itemset: sum(set(itemset) <= set(basket) for basket in transactions)
        for itemset in itemsets
    }
    rules = []
    for itemset, count in counts.items():
        for consequent in itemset if itemset[1:] else ():
            antecedent = [item for item in itemset if item != consequent]
            if (confidence := count / counts[*antecedent]) >= 0.75:
                rules.append(
                    (
                        antecedent,
                        consequent,
                        count,
                        confidence,
                        confidence * 100 / counts[consequent,],
                    )
                )
    version = VersionedFolder(spark, str(tmp_path)).latest()
    assert run.all_baskets == 100 and min(counts.values()) >= 7
    assert_rows_equal(
        version.read("sets"),
        [(list(itemset), count) for itemset, count in counts.items()],
    )
    assert_rows_equal(version.read("rules"), rules)


def test_min_support_threshold_is_inclusive(spark):
    rows = [
        (cart, "seven" if cart < 7 else "six" if cart < 13 else str(cart))
        for cart in range(100)
    ]
    result = baskets.find_frequent_itemsets(
        create_local_dataframe(spark, rows, "cart int, thing string"),
        "cart",
        "thing",
        1,
        0.07,
    )
    assert_rows_equal(result.sets, [(["seven"], 7)])


def test_infrequent_pair_counts_are_not_shuffled(spark, monkeypatch):
    captured_dfs, rng = [], random.Random(3)
    monkeypatch.setattr(
        baskets, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    rows = [
        (cart, item) for cart in range(6_000) for item in rng.sample(range(1_000), 20)
    ]
    result = baskets.find_frequent_itemsets(
        create_local_dataframe(spark, rows, "cart int, thing int"),
        "cart",
        "thing",
        1,
        0.01,
    )
    assert_rows_equal(
        result.sets,
        [([item], count) for item, count in Counter(item for _, item in rows).items()],
    )
    assert 0 < sum(map(shuffled_bytes, captured_dfs)) < 32 * len(rows)


@pytest.mark.parametrize("candidates_fit", [True, False])
def test_partitioned_mining_finds_all_frequent_pairs_and_ignores_duplicate_rows(
    spark, monkeypatch, candidates_fit
):
    monkeypatch.setattr(baskets, "BASKETS_PER_PART", 100)
    monkeypatch.setattr(baskets, "fits_broadcast", lambda _: candidates_fit)
    rng = random.Random(4)
    items = ["", " ", *map(str, range(8))]
    transactions = [sorted(rng.sample(items, 2)) for _ in range(400)]
    rows = [
        (cart, item)
        for cart, basket in enumerate(transactions)
        for item in [*basket, *basket, None]
    ]
    rows += [(None, ""), (None, " "), (400, None), (0, "in one basket")] * 200
    result = baskets.find_frequent_itemsets(
        create_local_dataframe(spark, rows, "cart int, thing string"),
        "cart",
        "thing",
        9,
        0,
    )

    counts = Counter(
        itemset
        for basket in transactions
        for size in (1, 2)
        for itemset in itertools.combinations(basket, size)
    )
    assert result.all_baskets == 400 and {8, 9} <= set(counts.values())
    assert_rows_equal(
        result.sets,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 9],
    )


def test_large_baskets_excluded_from_partitions_still_count_towards_support(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "BASKETS_PER_PART", 10)
    monkeypatch.setattr(baskets, "LARGE_BASKET_ITEMS", 2)
    transactions = ["ab"] * 8 + ["bc"] * 7 + ["c"] + ["abc"] * 3
    rows = [(cart, item) for cart, basket in enumerate(transactions) for item in basket]
    result = baskets.find_frequent_itemsets(
        create_local_dataframe(spark, rows, "cart int, thing string"),
        "cart",
        "thing",
        11,
        0,
    )
    assert_rows_equal(
        result.sets, [(["a"], 11), (["b"], 18), (["c"], 11), (["a", "b"], 11)]
    )


@pytest.mark.parametrize("block_moves", [1, 16, 10**6])
def test_lifo_matching_is_independent_of_block_size(spark, block_moves):
    rng = random.Random(2)
    stacks = defaultdict(list)
    expected = Counter()
    quantities = [-40, -3, -2, -1, 0, *[1, 2, 3, 9] * 3]
    moves = [
        (rng.choice(["hot"] * 6 + ["a", None]), move, rng.choice(quantities))
        for move in range(900)
    ]
    for key, move, units in moves:
        stacks[key] += [move] * units
        expected.update(
            (move, stacks[key].pop() if stacks[key] else None) for _ in range(-units)
        )
    matches_df = match_lifo(
        create_local_dataframe(spark, moves, "key string, move long, units int"),
        ["key"],
        block_moves,
    )
    assert_rows_equal(matches_df, [(*pair, units) for pair, units in expected.items()])


def test_returns_match_sales_in_lifo_order(spark, data_dir):
    matches_df = articles.return_matching_job(spark, data_dir)
    assert matches_df.dtypes[-2:] == [("units", "bigint"), ("amount", "decimal(38,3)")]
    assert_rows_equal(matches_df, compute_expected_matches(data_dir))


def test_return_matching_with_small_blocks_and_broadcast_disabled(
    spark, odd_dir, no_broadcast
):
    result = match_returns(read_table(spark, odd_dir, "invoice_lines"), block_lines=2)
    assert_rows_equal(result.matches, compute_expected_matches(odd_dir))


def test_returns_are_netted_out_of_sales_and_customer_measures(spark, tmp_path):
    later_date = "12/1/2010 8:30"
    lines = [
        made_up.line(invoice_no="1", quantity="5", unit_price="2"),
        made_up.line(
            invoice_no="Z", quantity="2", unit_price="n/a", invoice_date=later_date
        ),
        made_up.line(invoice_no="C", quantity="-3", invoice_date=later_date),
        made_up.line(invoice_no="C", quantity="-4", customer_id="B"),
        made_up.line(invoice_no="2", customer_id="B"),
        made_up.line(quantity="0"),
        made_up.line(quantity="-50000"),
        made_up.line(stock_code=None),
    ]
    run = net_out_returns(made_up.make_df(spark, "invoice_lines", lines), str(tmp_path))
    expected_matches = [
        ("A", "Z", 2, 0),
        ("A", "1", 1, 2),
        ("B", "2", 1, 1),
        ("B", None, 3, None),
    ]
    assert_rows_equal(
        run.matches.drop("stock_code", "return_invoice"), expected_matches
    )
    version = VersionedFolder(spark, str(tmp_path)).latest()
    assert_rows_equal(
        version.read("sales").select("invoice_no", "remaining"),
        [("1", 4), ("Z", 0), ("2", 0)],
    )
    assert_rows_equal(version.read("customers"), [("A", 60, 1, 8)])
    assert (
        version.read_json("counts")
        == {"unusable_lines": run.unusable_lines}
        == {"unusable_lines": 2}
    )


def test_only_lines_of_returned_items_are_sorted_and_materialized(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((df := materialize(df)).count())
        return df

    monkeypatch.setattr(
        "patronage.operators.returns.materialize", materialize_and_count
    )
    lines = [made_up.line(stock_code=str(n % 500), quantity="2") for n in range(1_000)]
    result = match_returns(
        made_up.make_df(
            spark,
            "invoice_lines",
            [*lines, made_up.line(stock_code="7", quantity="-3")],
        )
    )
    assert max(row_counts) == 3
    assert_rows_equal(
        result.sales.groupBy("remaining").count(), [(2, 998), (1, 1), (0, 1)]
    )


def test_return_matching_is_unchanged_when_prefilter_is_saturated(
    spark, sample_dir, monkeypatch
):
    lines_df = read_table(spark, sample_dir, "invoice_lines")
    baseline_sales_df = match_returns(lines_df).sales
    monkeypatch.setattr("patronage.operators.sieve.FILTER_WORDS", 1)
    result = match_returns(lines_df)
    assert_rows_equal(result.matches, compute_expected_matches(sample_dir))
    assert Counter(result.sales.collect()) == Counter(baseline_sales_df.collect())
