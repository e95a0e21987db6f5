"""Training and evaluation of a response model on caller-supplied feature vectors."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.literals import double_array
from patronage.operators import evaluation
from patronage.operators.likelihood import fit_unpenalised
from patronage.operators.response_model import with_scores
from patronage.workspace import materialize


@dataclass(frozen=True)
class TrainTestResult:
    """Fitted coefficients, plus the train and test sets with ``label``, ``probability`` and ``prediction``."""

    intercept: float
    weights: tuple[float, ...]
    train: DataFrame
    test: DataFrame

    def confusion_matrix(self) -> DataFrame:
        return evaluation.confusion_matrix(self.test)

    def metrics(self) -> DataFrame:
        return evaluation.compute_binary_metrics(self.test)


def train_and_test(
    train_df: DataFrame,
    test_df: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
) -> TrainTestResult:
    """Fit unpenalised logistic regression on ``train_df`` and score the train and test sets.

    ``features_col`` must hold MLlib vectors or arrays, and ``label_col`` must hold 0 or 1. If the training set is
    empty, every probability is 0.5.
    """
    is_vector = isinstance(train_df.select(features_col).schema[0].dataType, VectorUDT)
    vector = F.col(features_col) if is_vector else array_to_vector(features_col)
    examples_df = materialize(
        train_df.select(vector.alias("features"), F.col(label_col).alias("label"))
    )
    first_row = examples_df.first()
    intercept, *weights = fit_unpenalised(
        examples_df, len(first_row.features) if first_row else 0
    ).tolist()

    values = vector_to_array(features_col) if is_vector else F.col(features_col)
    terms = F.zip_with(
        values,
        double_array(weights),
        lambda value, weight: F.coalesce(value * weight, F.lit(0.0)),
    )
    log_odds = F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
    scored_dfs = (
        with_scores(df.withColumn("label", F.col(label_col).cast("int")), log_odds)
        for df in (train_df, test_df)
    )
    return TrainTestResult(
        intercept, tuple(weights), *(df.drop("log_odds") for df in scored_dfs)
    )
