"""Train and evaluate a subscription model on a folder of contact files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.operators import evaluation, response, sampling
from patronage.operators.contacts import with_month_numbers
from patronage.operators.features import CAMPAIGN_FEATURES, FeatureSet
from patronage.operators.logistic import fit_response_model
from patronage.sources import exports
from patronage.sources.exports import CONTACT_EXPORT
from patronage.sources.text_files import read_text_lines
from patronage.sources.versions import VersionedFolder
from patronage.workspace import run_concurrently

logger = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.05


@dataclass(frozen=True)
class ResponseRun:
    scored: DataFrame
    confusion_matrix: DataFrame
    sample: DataFrame
    metrics: Row
    broken_lines: int
    unusable_records: int


def train_response_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    features: FeatureSet = CAMPAIGN_FEATURES,
    seed: int = sampling.DEFAULT_SEED,
) -> ResponseRun:
    """Train and evaluate the model on a 75/25 train/test split of the usable records.

    Commits one version of ``output_folder`` with the fitted ``model.json`` and the tables ``records``,
    ``quarantine`` (malformed lines), ``unusable`` (unlabelled or incomplete records) and ``scored``, plus
    the test set's ``confusion_matrix``, 5% ``sample`` and ``metrics.json``.
    """
    lines = read_text_lines(spark, input_folder)
    typed_records = exports.cast_integer_columns(
        exports.records(lines, CONTACT_EXPORT), CONTACT_EXPORT
    )
    with VersionedFolder(spark, output_folder).new_version() as version:
        records, malformed_count = run_concurrently(
            spark,
            [
                lambda: version.write("records", with_month_numbers(typed_records)),
                lambda: version.write(
                    "quarantine", exports.broken_lines(lines, CONTACT_EXPORT)
                ).count(),
            ],
        )
        is_usable = F.coalesce(
            features.is_complete() & features.outcome.is_decided(), F.lit(False)
        )
        examples = response.materialize_split(records, features, "line_id", seed)
        model, unusable_count = run_concurrently(
            spark,
            [
                lambda: fit_response_model(examples.filter("NOT is_test"), features),
                lambda: version.write("unusable", records.filter(~is_usable)).count(),
            ],
        )
        logger.info(
            "%d broken lines and %d unusable records set aside",
            malformed_count,
            unusable_count,
        )

        model.save(spark, f"{version.path}/model.json")
        scored = model.score(examples).select(
            "line_id", "is_test", "label", "probability", "prediction"
        )
        scored = version.write("scored", scored)
        test_df = scored.filter("is_test")
        confusion_matrix, sample, metrics = run_concurrently(
            spark,
            [
                lambda: version.write(
                    "confusion_matrix", evaluation.confusion_matrix(test_df)
                ),
                lambda: version.write(
                    "sample", sampling.sample(test_df, "line_id", SAMPLE_FRACTION, seed)
                ),
                lambda: evaluation.report_metrics(test_df, "Test rows", version),
            ],
        )
    return ResponseRun(
        scored, confusion_matrix, sample, metrics, malformed_count, unusable_count
    )
