"""Train and evaluate response models on a train/test split that is stable across runs and models."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.values import month_start
from patronage.operators import evaluation
from patronage.operators.contacts import (
    SUBSCRIPTION,
    deduplicate_calls,
    get_latest_decisions,
)
from patronage.operators.features import FeatureSet
from patronage.operators.logistic import fit_each, fit_response_model
from patronage.operators.ranking import top_n
from patronage.operators.response_model import ResponseModel, with_scores
from patronage.operators.sampling import DEFAULT_SEED, assign_fold, assign_split
from patronage.sources.local import create_local_dataframe
from patronage.workspace import run_concurrently, materialize


def split_examples(
    contacts: DataFrame, features: FeatureSet, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the valid contacts with their ``label`` and an ``is_test`` flag marking a 25% holdout set."""
    return features.examples(contacts).withColumn(
        "is_test", assign_split(key, seed=seed) == "test"
    )


def materialize_split(
    contacts: DataFrame, features: FeatureSet, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Materialize the ``split_examples`` columns a model needs, so the input is read and split only once."""
    return materialize(
        split_examples(contacts, features, key, seed).select(
            key, "is_test", "label", *features.columns
        )
    )


def train_and_score(
    examples: DataFrame, features: FeatureSet, balanced: bool = False
) -> DataFrame:
    """Fit the feature layout and model on the training rows of ``split_examples``, then score all rows."""
    return fit_response_model(examples.filter("NOT is_test"), features, balanced).score(
        examples
    )


def metrics_by_split(scored_df: DataFrame) -> DataFrame:
    splits_df = create_local_dataframe(
        scored_df.sparkSession, [("train",), ("test",)], "side string"
    )
    tagged_df = scored_df.withColumn(
        "side", F.when(F.col("is_test"), "test").otherwise("train")
    )
    return evaluation.compute_binary_metrics(tagged_df, ["side"], splits_df)


def compare_models(
    examples: DataFrame, candidates: Mapping[str, FeatureSet]
) -> DataFrame:
    """Fit each feature set on the same ``split_examples`` output and report training loss and test metrics."""

    def evaluate_candidate(name: str) -> tuple:
        scored_df = train_and_score(examples, candidates[name])
        test_df = scored_df.filter("is_test")
        loss, metrics, auc = run_concurrently(
            examples.sparkSession,
            [
                scored_df.filter("NOT is_test").agg(F.avg(evaluation.log_loss())).first,
                evaluation.compute_binary_metrics(test_df).first,
                lambda: evaluation.area_under_roc(test_df),
            ],
        )
        return name, metrics.contacts, loss[0], metrics.accuracy, metrics.recall, auc

    rows = run_concurrently(
        examples.sparkSession,
        [functools.partial(evaluate_candidate, name) for name in candidates],
    )
    schema = "model string, test_rows bigint, train_log_loss double, accuracy double, recall double, auc double"
    return create_local_dataframe(examples.sparkSession, rows, schema)


def cross_validate(
    contacts: DataFrame,
    features: FeatureSet,
    key: str,
    num_folds: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return the metrics for each held-out fold."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    spark, fold = contacts.sparkSession, F.col("fold")
    examples = features.examples(contacts).withColumn(
        "fold", assign_fold(key, num_folds, seed)
    )
    examples = materialize(examples.select("fold", "label", *features.columns))
    models = fit_each(
        examples, features, [fold != fold_id for fold_id in range(num_folds)]
    )
    log_odds = F.coalesce(
        *(
            F.when(fold == fold_id, model.log_odds())
            for fold_id, model in enumerate(models)
        )
    )
    folds_df = create_local_dataframe(
        spark, [(fold_id,) for fold_id in range(num_folds)], "fold int"
    )
    return evaluation.compute_binary_metrics(
        with_scores(examples, log_odds), ["fold"], folds_df
    )


def top_calls_by_probability(
    model: ResponseModel, feed: DataFrame, outcomes: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` undecided calls by predicted probability, highest first."""
    decided_ids = get_latest_decisions(outcomes).select("contact_id")
    undecided_df = _score_calls(model, feed, "probability").join(
        decided_ids, "contact_id", "left_anti"
    )
    return top_n(undecided_df, [F.desc("probability"), F.asc("contact_id")], count)


def metrics_by_month(
    model: ResponseModel, feed: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Evaluate the model on decided calls, grouped by the month in which each call was logged."""
    labels = SUBSCRIPTION.examples(get_latest_decisions(outcomes)).select(
        "contact_id", "label"
    )
    calls = _score_calls(model, feed, "logged_at", "prediction").join(
        labels, "contact_id"
    )
    return evaluation.compute_binary_metrics(
        calls.withColumn("month_start", month_start(F.col("logged_at"))),
        ["month_start"],
    )


def _score_calls(model: ResponseModel, feed: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_calls(
        model.score(feed.filter(model.layout.is_covered())).select(
            "contact_id", *columns
        )
    )
