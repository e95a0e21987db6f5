import functools
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from patronage.operators import evaluation, likelihood, response, vectors
from patronage.operators.features import (
    CAMPAIGN_FEATURES,
    CLIENT_FEATURES,
    PRE_CALL_FEATURES,
    FeatureSet,
    FeatureLayout,
)
from patronage.operators.logistic import fit_response_model
from patronage.operators.online import OnlineLearner
from patronage.operators.repurchase import REPURCHASE_FEATURES, customers_at_cutoff
from patronage.operators.response_model import ResponseModel
from patronage.operators.significance import chi_square_p_value, run_wald_tests
from patronage.plans import contacts_sql, customers_sql
from patronage.plans import response as plans
from patronage.plans.customers import customer_repurchase_model
from patronage.plans.streams import stream_contact_scores
from patronage.sources.local import create_local_dataframe
from patronage.sources.versions import VersionedFolder
from tests import made_up
from tests.brute_force import (
    ReferenceLogisticRegression,
    fit_shared_slope,
    query,
    prepare_labelled_contacts,
)
from tests.comparing import assert_rows_equal, collect_rows

LATEST_DECISIONS_SQL = """
SELECT contact_id, first(decision ORDER BY decided_at DESC, outcome_id DESC) AS decision
FROM contact_outcomes WHERE decision IN ('yes', 'no') GROUP BY contact_id
"""


class Expected(NamedTuple):
    rows: pd.DataFrame
    test: pd.DataFrame
    on_training_rows: ReferenceLogisticRegression
    on_all_rows: ReferenceLogisticRegression


@functools.cache
def expected_for(data_dir: str, features: FeatureSet = CAMPAIGN_FEATURES) -> Expected:
    rows = prepare_labelled_contacts(
        query(data_dir, "FROM campaign_contacts"), features
    )
    return Expected(
        rows,
        rows[rows.is_test],
        ReferenceLogisticRegression(rows[~rows.is_test], features),
        ReferenceLogisticRegression(rows, features),
    )


def get_scorable_calls(data_dir: str) -> pd.DataFrame:
    """Return feed calls that have no null features or unseen categories, joined to their latest decision."""
    sql = f"FROM (SELECT DISTINCT * FROM contact_feed) LEFT JOIN ({LATEST_DECISIONS_SQL}) USING (contact_id)"
    calls = query(data_dir, sql)
    calls = calls.dropna(subset=list(CAMPAIGN_FEATURES.columns)).set_index("contact_id")
    return calls[expected_for(data_dir).on_all_rows.rarest_count(calls) > 0]


def to_pandas_by_contact(df) -> pd.DataFrame:
    return df.toPandas().set_index("contact_id").sort_index()


def assert_metrics(
    reference: ReferenceLogisticRegression,
    rows: pd.DataFrame,
    accuracy: float,
    recall: float | None,
) -> None:
    positives = rows[rows.decision == "yes"]
    negatives = rows[rows.decision == "no"]
    (min_tp, max_tp), (min_fp, max_fp) = reference.count_bounds(
        positives
    ), reference.count_bounds(negatives)
    assert (
        min_tp + len(negatives) - max_fp
        <= round(accuracy * len(rows))
        <= max_tp + len(negatives) - min_fp
    )
    assert (
        min_tp <= round(recall * len(positives)) <= max_tp
        if len(positives)
        else recall is None
    )


@pytest.mark.parametrize(
    ("analysis", "features"),
    [
        (plans.client_response_model, CLIENT_FEATURES),
        (plans.campaign_response_model, CAMPAIGN_FEATURES),
    ],
)
def test_probabilities_match_reference_model(spark, data_dir, analysis, features):
    scored = to_pandas_by_contact(analysis(spark, data_dir))
    expected = expected_for(data_dir, features)
    expected.on_training_rows.assert_close(expected.rows, scored.probability)
    assert (scored.is_test == expected.rows.is_test).all()
    assert (scored.label == expected.rows.label).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_balanced_probabilities_match_weighted_reference_model(spark, data_dir):
    expected = expected_for(data_dir)
    reference = ReferenceLogisticRegression(
        expected.rows[~expected.rows.is_test], CAMPAIGN_FEATURES, balanced=True
    )
    reference.assert_close(
        expected.test,
        to_pandas_by_contact(
            plans.balanced_response_model(spark, data_dir)
        ).probability,
    )


@pytest.mark.parametrize(("stride", "balanced"), [(1, False), (1, True), (10, False)])
def test_outliers_do_not_cause_premature_convergence(
    spark, sample_dir, stride, balanced
):
    rows = (
        expected_for(sample_dir)
        .rows[["label", *CAMPAIGN_FEATURES.columns]]
        .iloc[::stride]
        .copy()
    )
    pos_ids = rows.index[rows.label == 1]
    neg_ids = rows.index[rows.label == 0]
    for contact_id, name in [
        (pos_ids[0], "balance"),
        (pos_ids[1], "duration"),
        (pos_ids[2], "age"),
        (neg_ids[0], "campaign"),
    ]:
        rows.loc[contact_id, name] = 2**31 - 1
    examples_df = spark.createDataFrame(rows.reset_index())
    scored = to_pandas_by_contact(
        fit_response_model(examples_df, CAMPAIGN_FEATURES, balanced).score(examples_df)
    )
    reference = ReferenceLogisticRegression(rows, CAMPAIGN_FEATURES, balanced)
    reference.assert_close(rows, scored.probability)
    if not balanced:
        assembled_df = examples_df.withColumn(
            "features", FeatureLayout.learn(examples_df, CAMPAIGN_FEATURES).vector()
        )
        reference.assert_close(
            rows,
            to_pandas_by_contact(
                vectors.train_and_test(assembled_df, assembled_df).test
            ).probability,
        )


def test_wide_model_with_outliers_matches_reference_model(spark):
    rng = np.random.default_rng(1)
    features = FeatureSet(("balance",), ("job",))
    jobs = np.arange(22_000) % 1100
    balances = rng.integers(-500, 500, 22_000)
    labels = (rng.logistic(size=22_000) < balances / 300 + np.sin(jobs) / 2).astype(int)
    balances[np.flatnonzero(labels)[:2]] = 2**31 - 1
    rows = pd.DataFrame(
        {"label": labels, "balance": balances, "job": jobs.astype(str)}
    ).rename_axis("contact_id")
    examples_df = spark.createDataFrame(rows.reset_index())
    scored = to_pandas_by_contact(
        fit_response_model(examples_df, features).score(examples_df)
    )
    assert (
        np.abs(scored.probability - fit_shared_slope(jobs, balances, labels)).max()
        < 0.005
    )


def test_high_cardinality_fit_scoring_wald_test_and_online_learning(spark):
    def make_calls(first_job: int, num_jobs: int):
        """Build four calls per job, with one positive label for even job numbers and three for odd ones."""
        job = F.floor(F.col("id") / 4)
        call_index = F.col("id") % 4
        df = spark.range(4 * first_job, 4 * (first_job + num_jobs))
        return df.select(
            job.cast("string").alias("job"),
            (call_index <= 2 * (job % 2)).cast("int").alias("label"),
        )

    features = FeatureSet((), ("job",))
    examples_df = make_calls(0, 12_000)
    model = fit_response_model(examples_df, features)
    error = F.abs(F.col("probability") - 0.25 - F.col("job").cast("int") % 2 / 2)
    assert model.score(examples_df).agg(F.max(error)).first()[0] < 1e-4
    (wald,) = run_wald_tests(model, examples_df).collect()
    assert (wald.degrees_of_freedom, wald.chi_square) == (
        11_999,
        pytest.approx(12_000 * 0.75 * np.log(3) ** 2, 1e-3),
    )
    learner = OnlineLearner.from_dict(
        OnlineLearner.from_fit(model, examples_df).to_dict()
    )
    updated_model = learner.learn(make_calls(12_000, 1500), features).model
    assert len(updated_model.weights) == 13_500
    even, odd = (
        updated_model.score(make_calls(13_000, 2))
        .groupBy("job")
        .avg("probability")
        .orderBy("job")
        .collect()
    )
    assert even[1] + 0.1 < odd[1]


def test_unconverged_fit_raises_convergence_error(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(likelihood, "MAX_STEPS", 0)
    with pytest.raises(likelihood.ConvergenceError):
        plans.client_response_model(spark, sample_dir)


def test_persists_test_set_metrics(spark, odd_dir, tmp_path):
    test_df = plans.client_response_model(spark, odd_dir, str(tmp_path)).where(
        "is_test"
    )
    saved_metrics = VersionedFolder(spark, str(tmp_path)).latest().read_json("metrics")
    assert saved_metrics == evaluation.compute_binary_metrics(test_df).first().asDict()


def test_last_day_purchase_counts_as_repurchase_unless_history_ends_earlier(spark):
    early_lines = [
        made_up.line(customer_id=str(i), invoice_date="1/3/2011 9:00")
        for i in range(300)
    ]
    late_lines = [
        ("0", "31/12/2011 9:00"),
        ("1", "1/11/2011 9:00"),
        ("new", "1/12/2011 9:00"),
    ]
    late_lines = [
        made_up.line(customer_id=customer, invoice_date=date, invoice_no="9")
        for customer, date in late_lines
    ]
    lines_df = made_up.make_df(spark, "invoice_lines", early_lines + late_lines)
    for history_end, expected_ids in [
        (None, ["0", "1"]),
        (datetime(2011, 12, 1), ["1"]),
    ]:
        customers_df = customers_at_cutoff(lines_df, 90, history_end)
        assert_rows_equal(
            customers_df.where("bought_again = 'yes'").select("customer_id"),
            [(customer_id,) for customer_id in expected_ids],
        )
        assert_rows_equal(customers_df.groupBy("frequency").count(), [(1, 300)])


def test_feature_vector_model_matches_reference_model(spark, data_dir):
    rows = prepare_labelled_contacts(
        query(data_dir, contacts_sql.CURRENT_CAMPAIGN), CAMPAIGN_FEATURES
    )
    test_rows = rows[rows.is_test]
    scored = to_pandas_by_contact(plans.feature_vector_model(spark, data_dir))
    ReferenceLogisticRegression(rows[~rows.is_test], CAMPAIGN_FEATURES).assert_close(
        test_rows, scored.probability
    )
    assert (scored.label == test_rows.label).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_accepts_mllib_vectors_with_custom_column_names(spark):
    rows = [(1, 1.0)] * 3 + [(1, 0.0)] + [(0, 1.0)] * 2 + [(0, 0.0)] * 8
    df = create_local_dataframe(spark, rows, "is_long int, subscribed double")
    assembled_df = VectorAssembler(inputCols=["is_long"], outputCol="inputs").transform(
        df
    )
    result = vectors.train_and_test(
        assembled_df, assembled_df.where("subscribed = 1"), "inputs", "subscribed"
    )
    rates = dict(result.train.select("is_long", "probability").distinct().collect())
    assert rates == pytest.approx({1: 0.75, 0: 0.2}, abs=1e-6)
    assert_rows_equal(result.confusion_matrix(), [(1, 1, 3), (1, 0, 2)])
    assert_rows_equal(result.metrics().select("accuracy", "recall"), [(0.6, 0.6)])
    untrained_result = vectors.train_and_test(
        assembled_df.limit(0), assembled_df, "inputs", "subscribed"
    )
    assert_rows_equal(
        untrained_result.test.select("probability", "prediction").distinct(), [(0.5, 0)]
    )


def test_repurchase_model_uses_only_pre_cutoff_rfm(spark, data_dir):
    customers = query(data_dir, customers_sql.MEASURES_BEFORE_LAST_90_DAYS)
    raw_features = [
        (customers.cutoff - customers.recency) / 86_400,
        customers.frequency,
        customers.monetary,
    ]
    customers[list(REPURCHASE_FEATURES.numbers)] = np.arcsinh(
        np.column_stack(raw_features)
    )
    rows = prepare_labelled_contacts(customers, REPURCHASE_FEATURES, key="customer_id")
    scored = (
        customer_repurchase_model(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    compared_columns = ["recency", "frequency", "monetary", "is_test", "label"]
    pd.testing.assert_frame_equal(
        scored[compared_columns].astype(float), rows[compared_columns].astype(float)
    )
    reference = ReferenceLogisticRegression(rows[~rows.is_test], REPURCHASE_FEATURES)
    assert list(scored.probability) == pytest.approx(
        list(reference.probabilities(rows)), abs=1e-4
    )


def test_coefficients_minimize_log_loss(spark, data_dir):
    coefficient_rows = collect_rows(plans.campaign_model_coefficients(spark, data_dir))
    coefficients = {
        (feature, category): value for feature, category, value in coefficient_rows
    }
    rows, _, _, reference = expected_for(data_dir)
    one_hot_keys = {
        (name, category)
        for name in CAMPAIGN_FEATURES.categories
        for category in sorted(set(rows[name]))[:-1]
    }
    assert set(coefficients) == one_hot_keys | {
        (name, None) for name in ("intercept", *CAMPAIGN_FEATURES.numbers)
    }
    log_odds = coefficients["intercept", None]
    log_odds += sum(
        rows[name].astype(float) * coefficients[name, None]
        for name in CAMPAIGN_FEATURES.numbers
    )
    log_odds += sum(
        (rows[name] == category) * coefficients[name, category]
        for name, category in one_hot_keys
    )
    assert np.logaddexp(0, (1 - 2 * rows.label) * log_odds).mean() == pytest.approx(
        reference.loss, abs=1e-6
    )


def test_feature_significance_matches_likelihood_ratio_tests(spark, odd_dir):
    rows, _, _, reference = expected_for(odd_dir)
    results = {
        row.feature: row
        for row in plans.campaign_feature_significance(spark, odd_dir).collect()
    }
    assert list(results) == list(CAMPAIGN_FEATURES.columns)
    for name in ("age", "marital", "education", "contact_month"):
        feature_groups = (CAMPAIGN_FEATURES.numbers, CAMPAIGN_FEATURES.categories)
        reduced_groups = (
            [feature for feature in group if feature != name]
            for group in feature_groups
        )
        likelihood_ratio = (
            2
            * len(rows)
            * (
                ReferenceLogisticRegression(
                    rows, FeatureSet(*map(tuple, reduced_groups))
                ).loss
                - reference.loss
            )
        )
        assert results[name].chi_square == pytest.approx(
            likelihood_ratio, rel=0.05, abs=0.02
        )
        assert results[name].degrees_of_freedom == (
            1 if name == "age" else rows[name].nunique() - 1
        )
    assert results["duration"].p_value < 1e-20
    assert [results[name].p_value for name in ("in_default", "housing", "loan")] == [
        None
    ] * 3


@pytest.mark.parametrize(
    ("statistic", "freedom"),
    [(3.841459, 1), (5.991465, 2), (11.070498, 5), (124.342113, 100)],
)
def test_chi_square_p_value_at_five_percent_critical_values(statistic, freedom):
    assert chi_square_p_value(statistic, freedom) == pytest.approx(0.05, abs=1e-6)


def test_metrics_cover_train_and_test_splits(spark, odd_dir):
    rows, _, reference, _ = expected_for(odd_dir)
    for metrics in plans.campaign_model_metrics(spark, odd_dir).collect():
        split_rows = rows[rows.is_test == (metrics.side == "test")]
        assert (metrics.contacts, metrics.positives) == (
            len(split_rows),
            split_rows.label.sum(),
        )
        assert (metrics.tp + metrics.fn, metrics.tn + metrics.fp) == (
            metrics.positives,
            metrics.contacts - metrics.positives,
        )
        assert_metrics(reference, split_rows, metrics.accuracy, metrics.recall)


def test_true_positives_are_subscribers_scored_above_threshold(spark, odd_dir):
    _, test_rows, reference, _ = expected_for(odd_dir)
    actual, (lower, upper) = to_pandas_by_contact(
        plans.true_positive_scores(spark, odd_dir)
    ), reference.bounds(test_rows[test_rows.label == 1])
    assert (
        set(lower[lower > 0.5].index)
        <= set(actual.index)
        <= set(upper[upper > 0.5].index)
    )
    reference.assert_close(test_rows.loc[actual.index], actual.probability)


def test_threshold_sweep_counts_test_rows_above_each_threshold(spark, odd_dir):
    _, test_rows, reference, _ = expected_for(odd_dir)
    sweep = plans.response_threshold_sweep(spark, odd_dir).collect()
    assert [row.threshold_pct for row in sweep] == list(range(5, 100, 5))
    for row in sweep:
        for label, num_above, num_below in ((1, row.tp, row.fn), (0, row.fp, row.tn)):
            min_count, max_count = reference.count_bounds(
                test_rows[test_rows.label == label], row.threshold_pct / 100
            )
            assert min_count <= num_above <= max_count
            assert num_above + num_below == (test_rows.label == label).sum()


@pytest.mark.parametrize(
    ("analysis", "features"),
    [
        (plans.response_gains_deciles, CAMPAIGN_FEATURES),
        (plans.pre_call_gains_deciles, PRE_CALL_FEATURES),
    ],
)
def test_decile_gains_match_reference_ranking(spark, sample_dir, analysis, features):
    _, test_rows, reference, _ = expected_for(sample_dir, features)
    gains = analysis(spark, sample_dir).toPandas().sort_values("decile")
    ranked = reference.probabilities(test_rows).sort_values(ascending=False)
    assert list(gains.mean_probability) == pytest.approx(
        list(ranked.groupby(10 * np.arange(len(ranked)) // len(ranked)).mean()),
        abs=0.005,
    )
    assert list(gains.captured) == pytest.approx(
        list(gains.subscribers.cumsum() / test_rows.label.sum())
    )


def test_campaign_model_outperforms_client_model_on_same_test_set(spark, sample_dir):
    rows, test_rows, _, _ = expected_for(sample_dir)
    metrics = {
        row.model: row
        for row in plans.hypothesis_comparison(spark, sample_dir).collect()
    }
    for name, features in {
        "client": CLIENT_FEATURES,
        "campaign": CAMPAIGN_FEATURES,
    }.items():
        reference = ReferenceLogisticRegression(rows[~rows.is_test], features)
        pos_scores, neg_scores = (
            reference.probabilities(test_rows[test_rows.label == label]).to_numpy()
            for label in (1, 0)
        )
        assert metrics[name].test_rows == len(test_rows)
        assert metrics[name].train_log_loss == pytest.approx(reference.loss, abs=1e-6)
        assert metrics[name].auc == pytest.approx(
            np.sign(pos_scores[:, None] - neg_scores).mean() / 2 + 0.5, abs=0.002
        )
        assert_metrics(
            reference, test_rows, metrics[name].accuracy, metrics[name].recall
        )
    assert metrics["client"].recall < metrics["campaign"].recall < 1


def test_each_fold_is_scored_by_model_trained_on_other_folds(spark, odd_dir):
    rows = expected_for(odd_dir).rows
    folds = plans.response_cross_validation(spark, odd_dir).collect()
    assert sorted(fold.fold for fold in folds) == [0, 1, 2, 3]
    for fold in folds:
        fold_rows = rows[rows.fold == fold.fold]
        assert (fold.contacts, fold.positives) == (
            len(fold_rows),
            fold_rows.label.sum(),
        )
        assert_metrics(
            ReferenceLogisticRegression(
                rows[rows.fold != fold.fold], CAMPAIGN_FEATURES
            ),
            fold_rows,
            fold.accuracy,
            fold.recall,
        )


def test_follow_up_list_contains_top_scoring_undecided_calls(spark, data_dir):
    reference = expected_for(data_dir).on_all_rows
    calls = get_scorable_calls(data_dir)
    candidates = calls[calls.decision.isna()]
    follow_ups = (
        plans.follow_up_list(spark, data_dir)
        .toPandas()
        .set_index("contact_id")
        .sort_values("position")
    )
    assert list(follow_ups.position) == list(range(1, min(100, len(candidates)) + 1))
    assert follow_ups.probability.is_monotonic_decreasing
    reference.assert_close(candidates.loc[follow_ups.index], follow_ups.probability)
    assert (
        reference.bounds(candidates.drop(follow_ups.index))[0]
        <= follow_ups.probability.min()
    ).all()


def test_monitoring_reports_monthly_metrics_for_decided_calls(spark, data_dir):
    calls = get_scorable_calls(data_dir).dropna(subset="decision")
    calls_by_month = {
        start.date(): rows
        for start, rows in calls.groupby(
            calls.logged_at.dt.to_period("M").dt.start_time
        )
    }
    report = plans.model_monitoring(spark, data_dir).collect()
    assert {row.month_start for row in report} == set(calls_by_month)
    for row in report:
        month_calls = calls_by_month[row.month_start]
        assert (row.contacts, row.positives) == (
            len(month_calls),
            (month_calls.decision == "yes").sum(),
        )
        assert_metrics(
            expected_for(data_dir).on_all_rows, month_calls, row.accuracy, row.recall
        )


def test_streamed_calls_are_scored_once_or_flagged_with_reason(spark, odd_dir):
    scores = to_pandas_by_contact(stream_contact_scores(spark, odd_dir))
    scorable_calls = get_scorable_calls(odd_dir)
    calls = (
        query(odd_dir, "SELECT DISTINCT * FROM contact_feed")
        .set_index("contact_id")
        .sort_index()
    )
    has_nulls = calls[list(CAMPAIGN_FEATURES.columns)].isna().any(axis=1)
    expected = np.select(
        [has_nulls, calls.index.isin(scorable_calls.index)],
        ["missing", "scored"],
        "unseen",
    )
    assert list(scores.status) == list(expected)
    assert set(scores.status) == {"missing", "scored", "unseen"}
    assert (scores.prediction.notna() == (scores.status == "scored")).all()
    expected_for(odd_dir).on_all_rows.assert_close(
        scorable_calls, scores.probability.dropna()
    )


def test_single_categorical_feature_model_predicts_category_rates_and_round_trips(
    spark, tmp_path
):
    features = FeatureSet((), ("job",))
    rates = {"": 0.1, "it's": 0.75, "\U0001f600": 0.5}
    rows = [
        made_up.contact(0, "yes" if n < 20 * rate else "no", job=job)
        for job, rate in rates.items()
        for n in range(20)
    ]
    examples_df = features.examples(made_up.make_df(spark, "campaign_contacts", rows))
    model = fit_response_model(examples_df, features)
    model.save(spark, str(tmp_path / "model.json"))
    assert ResponseModel.load(spark, str(tmp_path / "model.json")) == model
    predicted_rates = dict(
        model.score(examples_df).select("job", "probability").distinct().collect()
    )
    assert predicted_rates == pytest.approx(rates, abs=1e-6)


@pytest.mark.parametrize("decision", ["yes", "no"])
def test_single_class_data_yields_finite_constant_model(spark, decision):
    contacts_df = made_up.make_df(
        spark,
        "campaign_contacts",
        [made_up.contact(n, decision, age=n) for n in range(30)],
    )
    scored_df = response.train_and_score(
        response.split_examples(contacts_df, CLIENT_FEATURES, "contact_id"),
        CLIENT_FEATURES,
    )
    assert_rows_equal(
        scored_df.select("probability").distinct(), [(float(decision == "yes"),)]
    )


def test_perfectly_separable_classes_yield_finite_weights(spark):
    features = FeatureSet(("age",), ())
    rows = [made_up.contact(n, "yes" if n >= 30 else "no", age=n) for n in range(60)]
    examples_df = features.examples(made_up.make_df(spark, "campaign_contacts", rows))
    assert (
        fit_response_model(examples_df, features)
        .score(examples_df)
        .agg({"log_odds": "max"})
        .first()[0]
        < np.inf
    )
    assert (
        fit_response_model(examples_df, features)
        .score(examples_df)
        .select(evaluation.log_loss())
        .toPandas()
        .max()
        .max()
        < 1e-5
    )


@pytest.mark.parametrize(
    ("analysis", "rows"),
    [
        (plans.campaign_response_model, 0),
        (plans.balanced_response_model, 0),
        (plans.feature_vector_model, 0),
        (plans.campaign_model_metrics, 2),
        (plans.response_threshold_sweep, 19),
        (plans.response_gains_deciles, 0),
        (plans.hypothesis_comparison, 2),
        (plans.response_cross_validation, 4),
        (plans.campaign_model_coefficients, 5),
        (plans.campaign_feature_significance, 11),
        (plans.follow_up_list, 0),
        (plans.model_monitoring, 0),
        (plans.pre_call_gains_deciles, 0),
        (customer_repurchase_model, 0),
    ],
)
def test_handles_empty_tables(spark, empty_dir, analysis, rows):
    assert len(analysis(spark, empty_dir).collect()) == rows


def test_binary_metrics_match_known_confusion_matrix(spark):
    rows = [(1, 1)] * 3 + [(0, 0)] * 4 + [(0, 1)] + [(1, 0)] * 2
    scored_df = create_local_dataframe(spark, rows, "label int, prediction int")
    assert_rows_equal(
        evaluation.compute_binary_metrics(scored_df), [(10, 5, 3, 4, 1, 2, 0.7, 0.6)]
    )
    assert_rows_equal(
        evaluation.compute_binary_metrics(scored_df.where("label + prediction = 0")),
        [(4, 0, 0, 4, 0, 0, 1.0, None)],
    )


def test_ranking_metrics_with_tied_scores(spark):
    rows = [
        (n, int(n in (0, 2, 3)), probability)
        for n, probability in enumerate([0.9, 0.5, 0.5, 0.5, 0.1])
    ]
    scored_df = create_local_dataframe(
        spark, rows, "id int, label int, probability double"
    )
    assert evaluation.area_under_roc(scored_df) == pytest.approx(5 / 6)
    assert evaluation.area_under_roc(scored_df.where("label = 1")) is None
    assert_rows_equal(
        evaluation.compute_decile_gains(scored_df, "id"),
        [
            (1, 1, 1, 0.9, 1 / 3),
            (3, 1, 0, 0.5, 1 / 3),
            (5, 1, 1, 0.5, 2 / 3),
            (7, 1, 1, 0.5, 1.0),
            (9, 1, 0, 0.1, 1.0),
        ],
    )
    sweep_df = evaluation.sweep_thresholds(scored_df, [50, 95])
    assert_rows_equal(
        sweep_df, [(50, 1, 2, 0, 2, 1.0, 1 / 3), (95, 0, 2, 0, 3, None, 0.0)]
    )
