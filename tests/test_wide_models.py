"""High-cardinality models are fitted exactly, and the driver collects only a few values per feature slot."""

from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from patronage.jobs.return_risk import RISK_FEATURES, train_return_risk_model
from patronage.operators import likelihood
from patronage.operators.features import FeatureSet
from patronage.operators.logistic import fit_response_model
from patronage.operators.sparse import SparseLayout, SparseModel
from patronage.plans.articles import return_risk_model_job
from patronage.plans.values_sql import QUANTITY
from patronage.sources.local import create_local_dataframe
from patronage.sources.versions import VersionedFolder
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal


@contextmanager
def rows_collected(spark, monkeypatch):
    """Record the row count of each result collected to the driver within the context."""
    row_counts, df_class = [], type(spark.range(0))
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow"):

            def collect_and_count(df, original_method=getattr(df_class, name)):
                row_counts.append(len(result := original_method(df)))
                return result

            patch.setattr(df_class, name, collect_and_count)
        yield row_counts


def fit_by_backfitting(
    pdf: pd.DataFrame, columns, is_training: np.ndarray, penalty: float
) -> np.ndarray:
    """Return reference probabilities, fitted with damped Newton steps on one column's weights at a time."""
    codes = [pd.factorize(pdf[column], use_na_sentinel=False)[0] for column in columns]
    weights = [np.zeros(col_codes.max() + 1) for col_codes in codes]
    log_odds = np.zeros(len(pdf))
    for _ in range(400):
        for col_codes, col_weights in zip(codes, weights, strict=True):
            probs = 1 / (1 + np.exp(-log_odds))
            score = np.bincount(col_codes, is_training * (pdf.label.to_numpy() - probs))
            hessian = np.bincount(col_codes, is_training * probs * (1 - probs))
            raw_step = (score - penalty * col_weights) / (hessian + penalty)
            coupling = hessian / (hessian + penalty)
            intercept_step = (
                (score.sum() - hessian @ raw_step) / (hessian @ (1 - coupling))
                if penalty
                else 0
            )
            step = raw_step - coupling * intercept_step
            damping = max(1, np.abs(step + intercept_step).max())
            col_weights += step / damping
            log_odds += (step[col_codes] + intercept_step) / damping
    return 1 / (1 + np.exp(-log_odds))


@pytest.mark.parametrize("filled", [0.15, 0.9], ids=["thin rows", "full rows"])
def test_hessian_matches_dense_formula(spark, filled):
    rng = np.random.default_rng(2)
    core_mask = np.arange(13) % 4 > 0
    matrix = rng.normal(size=(700, 12)) * (rng.random((700, 12)) < filled)
    rows = [
        (n % 2, 2.0, (np.flatnonzero(row).tolist(), row[row != 0].tolist()))
        for n, row in enumerate(matrix)
    ]
    schema = "label int, weight double, features struct<indices: array<int>, values: array<double>>"
    params = rng.normal(size=13)
    design = np.insert(matrix, 0, 1, axis=1)
    actual = likelihood.compute_derivatives(
        params, spark.createDataFrame(rows, schema).coalesce(1), core_mask
    ).curvature
    probs = 1 / (1 + np.exp(-design @ params))
    expected = (
        (design.T * 2 * probs * (1 - probs))
        @ design
        * (np.outer(core_mask, core_mask) | np.eye(13, dtype=bool))
    )
    assert np.array(
        [actual @ unit_vector for unit_vector in np.eye(13)]
    ) == pytest.approx(expected)


def test_collected_rows_are_bounded_by_slot_count_with_two_high_cardinality_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(likelihood, "WIDE_CORE_SIZE", 24)
    rng = np.random.default_rng(1)
    features = FeatureSet((), ("shop", "agent"))
    n_rows = 60_000
    shops, agents = rng.integers(0, 500, (2, n_rows))
    labels = (rng.logistic(size=n_rows) < np.sin(shops) + np.cos(agents) / 2).astype(
        int
    )
    pdf = pd.DataFrame(
        {
            "row": range(n_rows),
            "label": labels,
            "shop": shops.astype(str),
            "agent": agents.astype(str),
        }
    )
    examples_df = spark.createDataFrame(pdf)
    with rows_collected(spark, monkeypatch) as row_counts:
        model = fit_response_model(examples_df, features)
    assert (
        max(row_counts)
        <= 2 * 1001 + likelihood.WIDE_CORE_SIZE**2
        < len(pdf.drop_duplicates(["shop", "agent"])) / 20
    )
    actual = model.score(examples_df).orderBy("row").toPandas().probability
    assert (
        np.abs(
            actual - fit_by_backfitting(pdf, features.categories, np.ones(n_rows), 0)
        ).max()
        < 1e-4
    )


def test_distributed_hessian_vector_product_matches_full_hessian(spark):
    rng = np.random.default_rng(2)
    design, labels = rng.normal(size=(700, 5)) * (
        rng.random((700, 5)) < 0.5
    ), rng.integers(0, 2, 700)
    rows = [
        (label, 2.0, (np.flatnonzero(row), row[row != 0]))
        for label, row in zip(labels, design, strict=True)
    ]
    schema = "label int, weight double, features struct<indices: array<int>, values: array<double>>"
    examples_df, (params, direction) = create_local_dataframe(
        spark, rows, schema
    ).coalesce(1), rng.normal(size=(2, 6))
    design = np.column_stack([np.ones(700), design])
    probs = 1 / (1 + np.exp(-design @ params))
    full_hessian = (design.T * 2 * probs * (1 - probs)) @ design
    core_mask = np.arange(6) < 3
    assert likelihood.hessian_vector_product(
        params, direction, examples_df
    ) == pytest.approx(full_hessian @ direction)
    derivatives = likelihood.compute_derivatives(params, examples_df, core_mask)
    assert derivatives.gradient == pytest.approx(2 * (probs - labels) @ design)
    masked_hessian = full_hessian * (
        np.outer(core_mask, core_mask) | np.eye(6, dtype=bool)
    )
    assert derivatives.curvature @ direction == pytest.approx(
        masked_hessian @ direction
    )


def test_return_risks_match_exact_penalised_fit(spark, data_dir):
    scored_df = return_risk_model_job(spark, data_dir)
    query = f"""SELECT invoice_no, customer_id, stock_code, country, md5('42:' || invoice_no) >= 'c' AS is_test,
                       CAST({QUANTITY} < 0 AS INT) AS label FROM invoice_lines WHERE label IS NOT NULL"""
    assert_matches_sql(scored_df.drop("probability"), query, data_dir)
    pdf = scored_df.toArrow().to_pandas()
    assert (
        np.abs(
            pdf.probability
            - fit_by_backfitting(pdf, RISK_FEATURES, ~pdf.is_test.to_numpy(), 1)
        ).max()
        < 0.001
    )


@pytest.mark.parametrize("invoices", [0, 20])
def test_probabilities_are_null_without_both_classes_in_training_set(
    spark, tmp_path, invoices
):
    lines = [
        made_up.line(
            invoice_no=str(n), quantity="-1" if made_up.is_test_key(n) else "1"
        )
        for n in range(invoices)
    ]
    run = train_return_risk_model(
        made_up.make_df(spark, "invoice_lines", lines), str(tmp_path)
    )
    assert_rows_equal(run.scored.select("probability"), [(None,)] * invoices)
    latest_version = VersionedFolder(spark, str(tmp_path)).latest()
    assert_rows_equal(
        latest_version.read("features").select("features.*"),
        [([0, 1, 2], [1.0] * 3)] * invoices,
    )
    assert latest_version.read_json("metrics")["positives"] == sum(
        map(made_up.is_test_key, range(invoices))
    )


def test_sparse_encoding_stores_only_nonzero_slots(spark):
    schema = "size double, colour string, shop int"
    train_df = create_local_dataframe(
        spark, [(1.0, "red", 1), (1.0, None, 2), (1.0, "", 2)], schema
    )
    layout = SparseLayout.learn(train_df, ["shop", "colour"], ["size"])
    encoded_df = layout.encode(
        create_local_dataframe(
            spark, [(2.5, "red", 2), (0.0, None, 9), (None, "new", None)], schema
        )
    )
    assert_rows_equal(
        encoded_df.select("features.*"),
        [([0, 2, 5], [2.5, 1.0, 1.0]), ([3], [1.0]), ([], [])],
    )
    vector = (
        encoded_df.where("shop = 2")
        .select(layout.as_vector(F.col("features")))
        .first()[0]
    )
    assert isinstance(vector, SparseVector) and vector == SparseVector(
        6, [0, 2, 5], [2.5, 1, 1]
    )


def test_encodes_and_scores_a_million_categories_without_collecting_them(
    spark, monkeypatch
):
    df = spark.range(1_500_000).select(
        F.lpad(F.least("id", F.lit(999_999)).cast("string"), 6, "0").alias("customer")
    )
    with rows_collected(spark, monkeypatch) as row_counts:
        layout = SparseLayout.learn(df, ["customer"])
        weights_df = layout.table.withColumn("weight", F.col("slot") / 1e6)
        scored_df = SparseModel(
            SparseLayout((), ("customer",), weights_df, layout.size), -1.0, ()
        ).score(layout.encode(df))
        slot = F.col("customer").cast("int")
        n_correct = scored_df.where(
            (F.col("features.indices")[0] == slot)
            & (F.col("log_odds") == slot / 1e6 - 1)
        ).count()
    assert (layout.size, n_correct) == (1_000_000, 1_500_000) and sum(row_counts) < 100


def test_highest_cardinality_column_weights_are_exact_and_never_collected(
    spark, monkeypatch
):
    monkeypatch.setattr(likelihood, "MAX_OWNED_ROWS", 100, raising=False)
    rng = np.random.default_rng(3)
    columns = ["shop", "customer", "article"]
    n_rows = 60_000
    customers = rng.integers(0, 20_000, n_rows) * (rng.random(n_rows) < 0.9)
    shops = customers % 3
    articles = rng.integers(0, 20, n_rows)
    labels = (
        rng.logistic(size=n_rows) < 2 * np.sin(customers) + np.cos(articles) - shops
    ).astype(int)
    pdf = pd.DataFrame(
        {"row": range(n_rows), "label": labels, "shop": shops, "customer": customers}
    )
    examples_df = spark.createDataFrame(pdf := pdf.assign(article=articles))
    layout = SparseLayout.learn(examples_df, columns)
    with rows_collected(spark, monkeypatch) as row_counts:
        model = SparseModel.fit(layout.encode(examples_df.where("row % 4 > 0")), layout)
    assert sum(row_counts) < pdf.customer.nunique() / 2
    assert model.layout.table.where("weight IS NOT NULL").count() == layout.size
    actual = model.score(examples_df).orderBy("row").toPandas().probability
    assert (
        np.abs(
            actual - fit_by_backfitting(pdf, columns, pdf.row.to_numpy() % 4 > 0, 1)
        ).max()
        < 0.001
    )


@pytest.mark.parametrize("articles", [4, 400], ids=["whole curvature", "products"])
def test_penalised_fit_with_numeric_feature_converges_to_zero_gradient(spark, articles):
    rng = np.random.default_rng(4)
    n_rows = 3_000
    penalty = 0.1
    pdf = pd.DataFrame(
        {"size": rng.normal(size=n_rows) * 50, "customer": rng.integers(0, 900, n_rows)}
    )
    pdf["article"] = rng.integers(0, articles, n_rows)
    pdf["label"] = (
        rng.logistic(size=n_rows) < pdf["size"] / 40 + np.sin(pdf.customer)
    ).astype(int)
    examples_df = spark.createDataFrame(pdf)
    layout = SparseLayout.learn(
        examples_df.where("customer > 20"), ["customer", "article"], ["size"]
    )
    model = SparseModel.fit(layout.encode(examples_df), layout, penalty)
    scored_pdf = model.score(examples_df).toPandas().eval("pull = label - probability")
    residual_sums = {
        name: scored_pdf.groupby(name).pull.sum() for name in layout.categories
    }
    for row in model.layout.table.collect():
        assert residual_sums[row.feature][int(row.category)] == pytest.approx(
            penalty * row.weight, abs=0.02
        )
    assert scored_pdf.pull.sum() == pytest.approx(0, abs=0.05)
    assert scored_pdf.pull @ scored_pdf["size"] == pytest.approx(
        penalty * model.slopes[0], abs=2
    )
