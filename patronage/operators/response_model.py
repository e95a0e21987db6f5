"""A fitted binary logistic regression model, consisting of a feature layout and its coefficients.

Scoring uses a plain column expression, so it works in both batch and streaming jobs and does not require
feature vectors.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import double_array
from patronage.operators.features import FeatureLayout
from patronage.operators.projection import with_columns_evaluated_once
from patronage.sources import filesystem
from patronage.sources.local import create_local_dataframe

THRESHOLD = 0.5


def with_scores(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add ``log_odds``, ``probability`` and ``prediction`` columns."""
    return (
        with_columns_evaluated_once(df, log_odds=log_odds)
        .withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
        .withColumn("prediction", (F.col("probability") > THRESHOLD).cast("int"))
    )


@dataclass(frozen=True)
class ResponseModel:
    """Logistic model with an intercept and one weight per numeric feature and category, in ``layout`` order.

    Each column's first (most frequent) category is the reference level and has weight 0, as do unseen categories.
    """

    layout: FeatureLayout
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def from_parameters(cls, layout: FeatureLayout, parameters: np.ndarray) -> Self:
        """Build a model with each reference category's weight absorbed into the intercept, preserving scores."""
        intercept, *weights = parameters.tolist()
        raw_model = cls(layout, intercept, tuple(weights))
        shifted_weights = list(raw_model.slopes().values())
        for _, effects in raw_model.effects():
            baseline = effects[0] if effects else 0.0
            intercept += baseline
            shifted_weights += [effect - baseline for effect in effects]
        return cls(layout, intercept, tuple(shifted_weights))

    def parameters(self) -> np.ndarray:
        return np.array([self.intercept, *self.weights])

    def slopes(self) -> dict[str, float]:
        return dict(zip(self.layout.numbers, self.weights, strict=False))

    def effects(self) -> Iterator[tuple[str, tuple[float, ...]]]:
        """Yield each categorical column with the weights of its categories."""
        start = len(self.layout.numbers)
        for column, categories in self.layout.categories.items():
            yield column, self.weights[start : start + len(categories)]
            start += len(categories)

    def log_odds(self) -> Column:
        terms = [F.col(name) * slope for name, slope in self.slopes().items()]
        terms += [
            F.coalesce(
                F.get(double_array(effects), self.layout.index(column)), F.lit(0.0)
            )
            for column, effects in self.effects()
        ]
        return sum(terms, F.lit(self.intercept))

    def score(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``log_odds``, ``probability`` and ``prediction``, which are null for rows not matching ``only``."""
        return with_scores(
            df, self.log_odds() if only is None else F.when(only, self.log_odds())
        )

    def status(self) -> Column:
        """Return ``missing`` if a feature is null, ``unseen`` if a category is new to the model, else ``scored``."""
        layout = self.layout
        return (
            F.when(~layout.is_complete(), "missing")
            .when(layout.is_covered(), "scored")
            .otherwise("unseen")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, using each column's lexicographically last category as the reference level."""
        intercept = self.intercept
        rows = [(name, None, slope) for name, slope in self.slopes().items()]
        for column, effects in self.effects():
            sorted_effects = sorted(
                zip(self.layout.categories[column], effects, strict=True)
            )
            baseline = sorted_effects[-1][1] if sorted_effects else 0.0
            intercept += baseline
            rows += [
                (column, category, effect - baseline)
                for category, effect in sorted_effects[:-1]
            ]
        schema = "feature string, category string, coefficient double"
        return create_local_dataframe(
            spark, [("intercept", None, intercept), *rows], schema
        )

    def to_dict(self) -> dict:
        return {
            "layout": self.layout.to_dict(),
            "intercept": self.intercept,
            "weights": self.weights,
        }

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(
            FeatureLayout.from_dict(data["layout"]),
            data["intercept"],
            tuple(data["weights"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(spark, path, json.dumps(self.to_dict(), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_dict(json.loads(filesystem.read_text(spark, path)))
