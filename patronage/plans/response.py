"""Training, scoring and evaluation of subscription response models.

Model analyses that take a ``folder`` commit their test metrics there as ``metrics.json``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs.promotion import PromotionRun, Safeguards, retrain_and_promote
from patronage.operators import evaluation, response, sampling, vectors
from patronage.operators.contacts import SUBSCRIPTION
from patronage.operators.features import (
    CAMPAIGN_FEATURES,
    CLIENT_FEATURES,
    PRE_CALL_FEATURES,
    FeatureSet,
)
from patronage.operators.logistic import fit_response_model
from patronage.operators.response_model import ResponseModel
from patronage.operators.significance import run_wald_tests
from patronage.plans.features import campaign_features
from patronage.sources.tables import read_table
from patronage.sources.versions import VersionedFolder
from patronage.workspace import materialize, new_scratch_path

LONG_CALL_SECONDS = 750
STRICT_SAFEGUARDS = Safeguards(margin=2.0, harm=3.0)

_SCORE_COLUMNS = ("contact_id", "is_test", "label", "probability", "prediction")


def client_response_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score all valid contacts using client features only."""
    scored_df = _score_contacts(spark, data_dir, CLIENT_FEATURES)
    evaluation.commit_metrics(
        scored_df.filter("is_test"), "Client model on test rows", folder
    )
    return scored_df.select(*_SCORE_COLUMNS)


def campaign_response_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score all valid contacts using client and campaign features."""
    scored_df = _score_contacts(spark, data_dir)
    evaluation.commit_metrics(
        scored_df.filter("is_test"), "Campaign model on test rows", folder
    )
    return scored_df.select(*_SCORE_COLUMNS)


def balanced_response_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the test set using a campaign model trained with balanced class weights."""
    test_df = _score_contacts(spark, data_dir, balanced=True).filter("is_test")
    evaluation.commit_metrics(test_df, "Balanced model on test rows", folder)
    return test_df.select("contact_id", "label", "probability", "prediction")


def feature_vector_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the test set using a model trained on the feature vectors from ``campaign_features``."""
    splits = sampling.split(
        materialize(campaign_features(spark, data_dir)), "contact_id"
    )
    test_df = vectors.train_and_test(splits["train"], splits["test"]).test
    evaluation.commit_metrics(test_df, "Vector model on test rows", folder)
    return test_df.select("contact_id", "label", "probability", "prediction")


def campaign_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign model's confusion counts, accuracy and recall on the training and test sets."""
    return response.metrics_by_split(_score_contacts(spark, data_dir))


def true_positive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign model's true positives on the test set, with their predicted probabilities."""
    true_positives_df = _score_contacts(spark, data_dir).filter(
        "is_test AND label = 1 AND prediction = 1"
    )
    return true_positives_df.select("contact_id", "label", "prediction", "probability")


def response_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign model's precision and recall on the test set at thresholds from 5% to 95%."""
    return evaluation.sweep_thresholds(
        _score_contacts(spark, data_dir).filter("is_test"), range(5, 100, 5)
    )


def response_gains_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers in each decile of the test set, ranked by campaign model score."""
    return evaluation.compute_decile_gains(
        _score_contacts(spark, data_dir).filter("is_test"), "contact_id"
    )


def hypothesis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the client and campaign models on the same rows and split to test whether campaign features help."""
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    examples_df = response.materialize_split(
        contacts_df, CAMPAIGN_FEATURES, "contact_id"
    )
    return response.compare_models(
        examples_df, {"client": CLIENT_FEATURES, "campaign": CAMPAIGN_FEATURES}
    )


def pre_call_gains_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers in each score decile of the test set, using only features available before the call."""
    return evaluation.compute_decile_gains(
        _score_contacts(spark, data_dir, PRE_CALL_FEATURES).filter("is_test"),
        "contact_id",
    )


def response_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation of the campaign model and return accuracy and recall per fold."""
    metrics_df = response.cross_validate(
        read_table(spark, data_dir, "campaign_contacts"),
        CAMPAIGN_FEATURES,
        "contact_id",
    )
    return metrics_df.drop(*evaluation.CONFUSION_CELLS)


def campaign_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the campaign model on all valid contacts, save it and return its coefficients."""
    return load_or_fit_campaign_model(spark, data_dir).coefficients(spark)


def campaign_feature_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wald test of each client and campaign feature's effect on subscription, controlling for the others."""
    examples_df = CAMPAIGN_FEATURES.examples(
        read_table(spark, data_dir, "campaign_contacts")
    )
    return run_wald_tests(
        fit_response_model(examples_df, CAMPAIGN_FEATURES), examples_df
    )


def follow_up_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 undecided calls by predicted subscription probability."""
    feed_df = read_table(spark, data_dir, "contact_feed")
    outcomes_df = read_table(spark, data_dir, "contact_outcomes")
    return response.top_calls_by_probability(
        load_or_fit_campaign_model(spark, data_dir), feed_df, outcomes_df, count=100
    )


def model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign model's accuracy and recall on new calls, grouped by the month they were logged."""
    feed_df = read_table(spark, data_dir, "contact_feed")
    outcomes_df = read_table(spark, data_dir, "contact_outcomes")
    return response.metrics_by_month(
        load_or_fit_campaign_model(spark, data_dir), feed_df, outcomes_df
    ).drop(*evaluation.CONFUSION_CELLS)


def response_model_promotion_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score held-out new calls with the current and retrained models, and flag whether the latter was promoted."""
    run = _run_promotion(spark, data_dir, folder, Safeguards())
    return run.scored.withColumn("promoted", F.lit(run.promoted))


def guarded_promotion_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the improvement from retraining for each category of new calls.

    The retrained model is promoted only if it improves significantly with no significant regression in any category.
    """
    run = _run_promotion(spark, data_dir, folder, STRICT_SAFEGUARDS)
    return run.categories.withColumn("promoted", F.lit(run.promoted))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for a baseline that predicts a subscription for long calls."""
    examples_df = SUBSCRIPTION.examples(
        read_table(spark, data_dir, "campaign_contacts")
    )
    prediction = (F.col("duration") >= LONG_CALL_SECONDS).cast("int")
    return evaluation.confusion_matrix(examples_df.withColumn("prediction", prediction))


def baseline_metrics_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by ``job`` for a baseline that predicts previous subscribers will subscribe again."""
    examples_df = SUBSCRIPTION.examples(
        read_table(spark, data_dir, "campaign_contacts")
    )
    prediction = F.col("poutcome").eqNullSafe("success").cast("int")
    metrics_df = evaluation.compute_binary_metrics(
        examples_df.withColumn("prediction", prediction), ["job"]
    )
    return metrics_df.drop("contacts", "positives")


def load_or_fit_campaign_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> ResponseModel:
    """Load the latest campaign model from ``folder``. If none exists, fit one on all valid contacts and save it."""
    model_store = VersionedFolder(
        spark, folder or new_scratch_path(spark, "campaign-model")
    )
    if not model_store.count():
        examples_df = CAMPAIGN_FEATURES.examples(
            read_table(spark, data_dir, "campaign_contacts")
        )
        with model_store.new_version() as version:
            fit_response_model(examples_df, CAMPAIGN_FEATURES).save(
                spark, f"{version.path}/model.json"
            )
    return ResponseModel.load(spark, f"{model_store.latest().path}/model.json")


def _score_contacts(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSet = CAMPAIGN_FEATURES,
    balanced: bool = False,
) -> DataFrame:
    examples_df = response.materialize_split(
        read_table(spark, data_dir, "campaign_contacts"), features, "contact_id"
    )
    return response.train_and_score(examples_df, features, balanced)


def _run_promotion(
    spark: SparkSession, data_dir: str, folder: str | None, criteria: Safeguards
) -> PromotionRun:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("campaign_contacts", "contact_feed", "contact_outcomes")
    )
    return retrain_and_promote(
        *tables,
        folder or new_scratch_path(spark, "model-registry"),
        safeguards=criteria,
    )
