"""Retrain the campaign model on newly labelled calls and promote it only if it outperforms the current model."""

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.operators import evaluation
from patronage.operators.comparison import paired_errors, paired_errors_by_category
from patronage.operators.contacts import deduplicate_calls, get_latest_decisions
from patronage.operators.features import CAMPAIGN_FEATURES, FeatureSet
from patronage.operators.logistic import fit_response_model
from patronage.operators.response import materialize_split
from patronage.operators.response_model import THRESHOLD, ResponseModel
from patronage.operators.sampling import DEFAULT_SEED
from patronage.sources.local import create_local_dataframe
from patronage.sources.model_registry import ModelRegistry
from patronage.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)

CURRENT, CANDIDATE = "current", "candidate"
# Bounds memory when joining to find new calls: each task holds several sort and aggregation buffers at once.
MAX_JOINED_ROWS_PER_TASK = 250_000
_PROBABILITY_COLUMNS = (f"{CURRENT}_probability", f"{CANDIDATE}_probability")


@dataclass(frozen=True)
class Safeguards:
    """Promotion thresholds, in standard errors of the candidate's gain. The defaults only require a lower error.

    The overall gain must exceed ``margin``. If ``harm`` is set, no category with at least ``min_contacts`` calls may
    regress by more than that. Because of multiple comparisons, a ``harm`` below 3 often rejects a model by chance.
    """

    margin: float = 0.0
    harm: float | None = None
    min_contacts: int = 30

    def __post_init__(self):
        if self.margin < 0 or (self.harm or 0) < 0 or self.min_contacts < 2:
            raise ValueError(
                f"Bounds cannot be negative, and a standard error takes two calls: {self}"
            )

    def is_convincing(self, overall_stats: Row) -> bool:
        if overall_stats.contacts < (self.min_contacts if self.margin else 1):
            return False
        return overall_stats.gain > self.margin * (overall_stats.standard_error or 0)

    def is_harmed(self) -> Column:
        if self.harm is None:
            return F.lit(False)
        return (F.col("contacts") >= self.min_contacts) & (
            F.col("gain") < -self.harm * F.col("standard_error")
        )


@dataclass(frozen=True)
class PromotionRun:
    scored: DataFrame
    metrics: DataFrame
    categories: DataFrame
    unscorable_calls: int
    promoted: bool


def retrain_and_promote(
    contacts: DataFrame,
    feed: DataFrame,
    outcomes: DataFrame,
    registry_folder: str,
    features: FeatureSet = CAMPAIGN_FEATURES,
    seed: int = DEFAULT_SEED,
    safeguards: Safeguards = Safeguards(),
) -> PromotionRun:
    """Publish a candidate if its mean squared error on held-out new calls is strictly below the current model's.

    New calls are the labelled calls in ``feed`` that are not in ``contacts``. A quarter of them are held out by ID
    hash, so runs with the same seed never train on them. The candidate is trained on ``contacts`` and the remaining new
    calls. The current model is the published one; an empty ``ModelRegistry`` is initialized with a baseline trained on
    ``contacts`` alone. ``safeguards`` can reject a gain that is not significant or that regresses a client category.

    Commits one version with ``current.json`` and ``candidate.json``, the ``scored`` calls, both models' ``metrics``,
    the gain overall (``evidence.json``) and per category (``categories``), and ``decision.json``. Held-out calls with a
    category unseen by the current model are counted but excluded from the comparison. A run that fails before its
    commit does not affect consumers of the published model.
    """
    spark = contacts.sparkSession
    columns = ["contact_id", "label", *features.columns]
    registry = ModelRegistry(spark, registry_folder)
    new_calls = materialize_split(
        _get_new_labelled_calls(contacts, feed, outcomes, features),
        features,
        "contact_id",
        seed,
    )
    history_df = features.examples(contacts).select(columns)
    train_df = materialize(
        history_df.union(new_calls.filter("NOT is_test").select(columns))
    )
    train_fingerprint, retrained_model, _ = run_concurrently(
        spark,
        [
            lambda: _fingerprint(train_df),
            lambda: fit_response_model(train_df, features),
            lambda: registry.published()
            or _publish_baseline(registry, history_df, features),
        ],
    )
    with registry.folder.new_version("comparison") as version:
        current_release = registry.published()
        current_model = registry.model()
        # Reuse the current model if the training data is unchanged, so rounding noise cannot trigger a promotion.
        models = {
            CURRENT: current_model,
            CANDIDATE: (
                current_model
                if train_fingerprint == current_release.trained_on
                else retrained_model
            ),
        }
        test_df = new_calls.filter("is_test")
        is_scorable = current_model.layout.is_covered()
        registry.save(version, CURRENT, current_model, current_release.trained_on)
        candidate_release = registry.save(
            version, CANDIDATE, models[CANDIDATE], train_fingerprint
        )
        predictions = _score_with_models(test_df.filter(is_scorable), models)
        scored_df = version.write(
            "scored",
            predictions.select(
                "contact_id", "label", *_PROBABILITY_COLUMNS, *features.categories
            ),
        )
        category_gains = paired_errors_by_category(
            scored_df, CURRENT, CANDIDATE, features.categories
        )
        metrics, categories, overall_stats, unscorable_count = run_concurrently(
            spark,
            [
                lambda: version.write("metrics", _compute_metrics(scored_df)),
                lambda: version.write(
                    "categories",
                    category_gains.withColumn("harmed", safeguards.is_harmed()),
                ),
                paired_errors(scored_df, CURRENT, CANDIDATE).first,
                test_df.filter(~is_scorable).count,
            ],
        )
        promoted = (
            safeguards.is_convincing(overall_stats)
            and categories.filter("harmed").isEmpty()
        )
        version.write_json("evidence", overall_stats.asDict() | asdict(safeguards))
        version.write_json(
            "decision", {"promoted": promoted, "unscorable_calls": unscorable_count}
        )
        registry.point(version, candidate_release if promoted else current_release)
    logger.info(
        "%s; %s; %d calls unscorable; promoted: %s",
        metrics.collect(),
        overall_stats,
        unscorable_count,
        promoted,
    )
    return PromotionRun(
        scored_df.drop(*features.categories),
        metrics,
        categories,
        unscorable_count,
        promoted,
    )


def _get_new_labelled_calls(
    contacts: DataFrame, feed: DataFrame, outcomes: DataFrame, features: FeatureSet
) -> DataFrame:
    # Partition by row count. Spark plans by compressed size, so it would either broadcast many millions of IDs or
    # assign millions of rows to one task.
    total_rows = sum(df.count() for df in (contacts, feed, outcomes))
    num_partitions = max(
        contacts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / MAX_JOINED_ROWS_PER_TASK),
    )
    existing_ids, feed_calls, latest_outcomes = (
        df.repartition(num_partitions, "contact_id")
        for df in (
            contacts.select("contact_id"),
            feed.select("contact_id", *features.columns),
            get_latest_decisions(outcomes, features.outcome),
        )
    )
    new_calls = deduplicate_calls(feed_calls).join(
        existing_ids.hint("merge"), "contact_id", "left_anti"
    )
    return new_calls.join(latest_outcomes.hint("merge"), "contact_id")


def _publish_baseline(
    registry: ModelRegistry, history_df: DataFrame, features: FeatureSet
) -> None:
    with registry.folder.new_version("baseline") as version:
        registry.point(
            version,
            registry.save(
                version,
                CURRENT,
                fit_response_model(history_df, features),
                _fingerprint(history_df),
            ),
        )


def _fingerprint(examples: DataFrame) -> str:
    return "{}:{}".format(
        *examples.agg(F.count("*"), F.bit_xor(F.xxhash64(*examples.columns))).first()
    )


def _score_with_models(calls: DataFrame, models: dict[str, ResponseModel]) -> DataFrame:
    for name, model in models.items():
        calls = model.score(calls).withColumnRenamed(
            "probability", f"{name}_probability"
        )
    return calls


def _compute_metrics(scored_df: DataFrame) -> DataFrame:
    """Return the confusion matrix counts, accuracy, recall and mean ``squared_error`` for each ``model``."""
    model_names = create_local_dataframe(
        scored_df.sparkSession, [(CURRENT,), (CANDIDATE,)], "model string"
    )
    renamed_df = scored_df.withColumnsRenamed(
        {f"{name}_probability": name for name in (CURRENT, CANDIDATE)}
    )
    unpivoted_df = renamed_df.unpivot(
        "label", [CURRENT, CANDIDATE], "model", "probability"
    )
    predictions = unpivoted_df.withColumn(
        "prediction", (F.col("probability") > THRESHOLD).cast("int")
    )
    mse_df = unpivoted_df.groupBy("model").agg(
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("squared_error")
    )
    return evaluation.compute_binary_metrics(predictions, ["model"], model_names).join(
        mse_df, "model", "left"
    )
