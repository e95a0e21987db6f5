"""Significance tests for each feature of a fitted response model, controlling for the other features."""

import math

import numpy as np
from pyspark.sql import DataFrame

from patronage.operators.likelihood import compute_derivatives
from patronage.operators.logistic import materialize_vectors
from patronage.operators.response_model import ResponseModel
from patronage.sources.local import create_local_dataframe


def run_wald_tests(model: ResponseModel, examples: DataFrame) -> DataFrame:
    """Run a Wald test per feature that all its weights are 0, using the ``examples`` that ``model`` was fitted on.

    The statistic is the quadratic form of the feature's weights under the Schur complement of the loss Hessian,
    which adjusts for all other weights. A constant or perfectly collinear feature has zero degrees of freedom and
    a null p-value. Unlike fitting, this requires the full Hessian on the driver.
    """
    parameters = model.parameters()
    full_mask = np.ones(1 + model.layout.slots(), bool)
    hessian = compute_derivatives(
        parameters, materialize_vectors(examples, model.layout), full_mask
    ).curvature
    slot_features = np.array([None, *model.layout.slot_owners()])
    rank = hessian.rank()
    rows = []
    for feature in (*model.layout.numbers, *model.layout.categories):
        is_other = slot_features != feature
        reduced_hessian = hessian.among(is_other)
        hessian_product = hessian @ np.where(is_other, 0, parameters)
        schur_correction = hessian_product[is_other] @ reduced_hessian.solve(
            hessian_product[is_other]
        )
        statistic = max(
            0.0,
            float(
                parameters[~is_other] @ hessian_product[~is_other] - schur_correction
            ),
        )
        dof = max(0, rank - reduced_hessian.rank())
        test_result = (
            (statistic, chi_square_p_value(statistic, dof)) if dof else (None, None)
        )
        rows.append((feature, dof, *test_result))
    schema = "feature string, degrees_of_freedom int, chi_square double, p_value double"
    return create_local_dataframe(examples.sparkSession, rows, schema)


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the closed form for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic, is_odd = statistic / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    terms = (
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, is_odd * math.erfc(math.sqrt(half_statistic)) + math.fsum(terms))
