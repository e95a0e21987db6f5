"""Train a model that predicts return risk from the customer, product and country."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.functions.values import parse_integer
from patronage.operators import evaluation
from patronage.operators.projection import with_columns_evaluated_once
from patronage.operators.sampling import DEFAULT_SEED, assign_split
from patronage.operators.sparse import SparseLayout, SparseModel
from patronage.sources.versions import VersionedFolder
from patronage.workspace import run_concurrently

RISK_FEATURES = ("customer_id", "stock_code", "country")


@dataclass(frozen=True)
class ReturnRiskRun:
    scored: DataFrame
    model: SparseModel
    confusion_matrix: DataFrame
    metrics: Row


def train_return_risk_model(
    lines: DataFrame,
    output_folder: str,
    features: Sequence[str] = RISK_FEATURES,
    penalty: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> ReturnRiskRun:
    """Train on one-hot encoded ``features`` using 75% of the invoices, and score every line.

    Lines with an unparseable quantity are dropped, and ``label`` is 1 for a negative quantity. The train/test split is
    grouped by invoice. ``penalty`` is the regularization strength, which shrinks the weights of rare values towards 0.

    Commits one version of ``output_folder`` with the lines' sparse ``features``, the ``weights`` and ``model.json``
    read by ``SparseModel.load``, the ``scored`` lines, and the test set's ``confusion_matrix`` and
    ``metrics.json``.
    """
    spark = lines.sparkSession
    is_test = assign_split("invoice_no", seed=seed) == "test"
    labelled_df = with_columns_evaluated_once(
        lines, label=(parse_integer(F.col("quantity")) < 0).cast("int")
    ).filter("label IS NOT NULL")
    examples = labelled_df.select(
        "invoice_no", *features, is_test.alias("is_test"), "label"
    )
    layout = SparseLayout.learn(examples.filter("NOT is_test"), features)
    with VersionedFolder(spark, output_folder).new_version() as version:
        encoded_df = version.write("features", layout.encode(examples))
        SparseModel.fit(encoded_df.filter("NOT is_test"), layout, penalty).save(version)
        model = SparseModel.load(version)
        scored_df = version.write(
            "scored", model.score(encoded_df.drop("features")).drop("log_odds")
        )
        test_df = scored_df.filter("is_test")
        confusion_matrix, metrics = run_concurrently(
            spark,
            [
                lambda: version.write(
                    "confusion_matrix", evaluation.confusion_matrix(test_df)
                ),
                lambda: evaluation.report_metrics(test_df, "Test lines", version),
            ],
        )
    return ReturnRiskRun(scored_df, model, confusion_matrix, metrics)
