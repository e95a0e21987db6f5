"""``ResponseModel`` training: learn the feature layout, encode the examples, and fit by maximum likelihood."""

import functools
from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.features import FeatureSet, FeatureLayout
from patronage.operators.likelihood import fit_unpenalised
from patronage.operators.response_model import ResponseModel
from patronage.workspace import run_concurrently, materialize


def fit_response_model(
    examples: DataFrame, features: FeatureSet, balanced: bool = False
) -> ResponseModel:
    """Fit a model by unpenalised maximum likelihood on rows from ``features.examples``.

    With ``balanced``, rows are weighted so that both classes count equally.
    """
    return fit_each(examples, features, [F.lit(True)], balanced)[0]


def fit_each(
    examples: DataFrame,
    features: FeatureSet,
    subset_filters: Sequence[Column],
    balanced: bool = False,
) -> list[ResponseModel]:
    """Encode ``examples`` once, and fit one model on the rows matching each of ``subset_filters``."""
    subset_flags = {
        f"_subset_{index}": condition for index, condition in enumerate(subset_filters)
    }
    layout = FeatureLayout.learn(examples, features)
    vectors_df = materialize_vectors(
        examples.withColumns(subset_flags), layout, list(subset_flags)
    )

    def fit_subset(flag_col: str) -> ResponseModel:
        return ResponseModel.from_parameters(
            layout,
            fit_unpenalised(vectors_df.filter(flag_col), layout.slots(), balanced),
        )

    return run_concurrently(
        examples.sparkSession,
        [functools.partial(fit_subset, flag_col) for flag_col in subset_flags],
    )


def materialize_vectors(
    examples: DataFrame, layout: FeatureLayout, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``label``, a ``weight`` of 1, ``passthrough_cols`` and sparse ``features`` with categories one-hot encoded.

    Keeping every category gives the solver a better conditioned problem than dropping one per column. The result is
    materialized because a fit reads it many times.
    """
    # A column has no categories only when there are no examples.
    cardinalities = {
        column: max(len(categories), 1)
        for column, categories in layout.categories.items()
    }
    index_cols = (
        layout.index(column).alias(
            column, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
        )
        for column, cardinality in cardinalities.items()
    )
    encoded_df = examples.select(
        "label", *passthrough_cols, *layout.numbers, *index_cols
    )
    one_hot_cols = [f"_slots_{column}" for column in cardinalities]
    if one_hot_cols:
        encoder = OneHotEncoder(
            inputCols=list(cardinalities), outputCols=one_hot_cols, dropLast=False
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembled_df = VectorAssembler(
        inputCols=[*layout.numbers, *one_hot_cols], outputCol="features"
    ).transform(encoded_df)
    # Drop the per-feature names from the metadata, as they would be serialized with every task.
    features_col = F.col("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": layout.slots()}}
    )
    return materialize(
        assembled_df.select(
            "label", F.lit(1.0).alias("weight"), *passthrough_cols, features_col
        )
    )
