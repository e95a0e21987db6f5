"""Incremental training of a response model, without rereading earlier examples.

The contribution of earlier examples to a logistic fit is closely approximated by their fitted coefficients and the
Hessian of their loss at that point. Given both, a few Newton steps over a new batch approximate a refit on all
examples. For wide models, only a bounded block and the diagonal of the Hessian are kept.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from patronage.operators.curvature import SparseHessian
from patronage.operators.features import FeatureSet, FeatureLayout
from patronage.operators.likelihood import (
    CORE_SIZE,
    select_core_parameters,
    compute_derivatives,
    minimise_newton,
)
from patronage.operators.logistic import materialize_vectors
from patronage.operators.response_model import ResponseModel

# Stop iterating once the next step would improve the log likelihood by less than this.
LOSS_TOLERANCE = 0.01


@dataclass(frozen=True)
class OnlineLearner:
    """A model and the accumulated Hessian of its training loss, with the intercept at index 0."""

    model: ResponseModel
    curvature: SparseHessian

    @classmethod
    def from_fit(cls, model: ResponseModel, examples: DataFrame) -> Self:
        parameters = model.parameters()
        vectors_df = materialize_vectors(examples, model.layout)
        return cls(
            model,
            compute_derivatives(
                parameters,
                vectors_df,
                select_core_parameters(vectors_df, len(parameters)),
            ).curvature,
        )

    def learn(
        self, examples: DataFrame, features: FeatureSet, decay: float = 1.0
    ) -> Self:
        """Return a learner updated on a batch, adding new categories. A ``decay`` below 1 downweights earlier batches."""
        expanded = self._widened(FeatureLayout.learn(examples, features))
        layout = expanded.model.layout
        decayed_hessian = expanded.curvature * decay
        # The identity is a weak prior that keeps coefficients with no supporting data at their current values.
        prior = decayed_hessian + SparseHessian.identity(decayed_hessian.size)
        result = minimise_newton(
            expanded.model.parameters(),
            materialize_vectors(examples, layout),
            LOSS_TOLERANCE,
            prior,
        )
        hessian = (decayed_hessian + result.curvature).thinned(CORE_SIZE)
        return type(self)(
            ResponseModel.from_parameters(layout, result.parameters), hessian
        )

    def to_dict(self) -> dict:
        return {"model": self.model.to_dict(), "curvature": self.curvature.to_dict()}

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(
            ResponseModel.from_dict(data["model"]),
            SparseHessian.from_dict(data["curvature"]),
        )

    def _widened(self, batch_layout: FeatureLayout) -> Self:
        """Add a feature for each new category, with a zero coefficient and no Hessian entries."""
        old_layout = self.model.layout
        categories = {
            column: tuple(dict.fromkeys(known + batch_layout.categories[column]))
            for column, known in old_layout.categories.items()
        }
        is_existing = [True] * (1 + len(old_layout.numbers))
        for column, known in old_layout.categories.items():
            is_existing += [
                index < len(known) for index in range(len(categories[column]))
            ]
        parameters = np.zeros(len(is_existing))
        parameters[is_existing] = self.model.parameters()
        model = ResponseModel.from_parameters(
            FeatureLayout(old_layout.numbers, categories), parameters
        )
        return type(self)(
            model, self.curvature.moved(np.flatnonzero(is_existing), len(is_existing))
        )
