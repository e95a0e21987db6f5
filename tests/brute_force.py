"""In-memory reference implementations for checking Spark results that cannot be expressed in SQL."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd

from patronage.operators.features import FeatureSet
from patronage.operators.rfm import MEASURES
from tests.comparing import connect_duckdb

PROBABILITY_TOLERANCE = 0.005
RARE_CATEGORY_ROWS = 20


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def parse_fields(line: str, separator: str) -> list[str | None] | None:
    """Parse a delimited line character by character; return ``None`` if it is malformed."""
    if not line.strip(" ") or "\r" in line or "\n" in line:
        return None
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == separator:
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


def standardize(customers: pd.DataFrame) -> np.ndarray:
    values = customers[list(MEASURES)].to_numpy(dtype=float)
    has_variance = values.min(axis=0) < values.max(axis=0)
    return values / np.where(
        has_variance, values.std(axis=0, ddof=min(1, len(values) - 1)), np.inf
    )


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return ((points[:, None] - np.asarray(centres)) ** 2).sum(axis=2)


def assert_converged(points: np.ndarray, segments: Sequence[int], k: int = 3) -> None:
    """Assert that k-means has converged.

    No segment is empty given enough distinct points, identical points share a segment, and another
    iteration reduces the cost by at most 1%.
    """
    segments = np.asarray(segments, dtype=int)
    num_distinct = len(np.unique(points, axis=0))
    assert set(segments) == set(range(min(k, num_distinct)))
    assert len(np.unique(np.column_stack([points, segments]), axis=0)) == num_distinct
    means = [
        points[segments == segment].mean(axis=0) for segment in range(max(segments) + 1)
    ]
    distances = squared_distances(points, means)
    assert (
        distances.min(axis=1).sum()
        >= 0.99 * distances[np.arange(len(points)), segments].sum() - 1e-18
    )


def prepare_labelled_contacts(
    contacts: pd.DataFrame, features: FeatureSet, key: str = "contact_id"
) -> pd.DataFrame:
    """Return complete contacts with a yes/no outcome, indexed by ``key``, with ``label``, ``fold`` and ``is_test``."""
    outcome_col = features.outcome.column
    df = (
        contacts[contacts[outcome_col].isin(["yes", "no"])]
        .dropna(subset=list(features.columns))
        .set_index(key)
    )
    folds = np.array(
        [
            int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[0], 16) // 4
            for row_id in df.index
        ]
    )
    return df.assign(
        label=(df[outcome_col] == "yes").astype(int), fold=folds, is_test=folds == 3
    ).sort_index()


class ReferenceLogisticRegression:
    """Maximum-likelihood logistic regression, fitted to convergence with Newton's method."""

    def __init__(
        self, train_df: pd.DataFrame, features: FeatureSet, balanced: bool = False
    ):
        self._features = features
        self._counts = {
            name: train_df[name].value_counts() for name in features.categories
        }
        numeric_df = train_df[list(features.numbers)].astype(float)
        self._centre = numeric_df.mean()
        self._scale = numeric_df.std().replace(0, 1)
        design_matrix = self._design(train_df)
        labels = train_df.label.to_numpy()
        weights = (
            1 / np.bincount(labels)[labels]
            if balanced
            else np.full(len(labels), 1 / len(labels))
        )

        def log_loss(parameters: np.ndarray) -> float:
            return weights @ np.logaddexp(
                0, (1 - 2 * labels) * (design_matrix @ parameters)
            )

        self._parameters = np.zeros(design_matrix.shape[1])
        for _ in range(60):
            probs = _sigmoid(design_matrix @ self._parameters)
            hessian = (
                design_matrix.T * (weights * probs * (1 - probs))
            ) @ design_matrix
            step = np.linalg.lstsq(
                hessian, design_matrix.T @ (weights * (labels - probs)), rcond=1e-15
            )[0]
            candidates = [
                self._parameters + step / 2**halvings for halvings in range(6)
            ]
            self._parameters = min([self._parameters, *candidates], key=log_loss)
        self.loss = log_loss(self._parameters)

    def probabilities(self, df: pd.DataFrame) -> pd.Series:
        return pd.Series(_sigmoid(self._design(df) @ self._parameters), df.index)

    def rarest_count(self, df: pd.DataFrame) -> pd.Series:
        """Return the training-set count of each row's rarest category."""
        category_counts = [
            df[name].map(counts).fillna(0) for name, counts in self._counts.items()
        ]
        return pd.concat(category_counts, axis=1).min(axis=1)

    def bounds(self, df: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
        """Return the accepted probability range: within tolerance of the reference, or [0, 1] for a rare category."""
        tolerance = np.where(
            self.rarest_count(df) >= RARE_CATEGORY_ROWS, PROBABILITY_TOLERANCE, 1
        )
        return (self.probabilities(df) - tolerance).clip(0, 1), (
            self.probabilities(df) + tolerance
        ).clip(0, 1)

    def assert_close(self, df: pd.DataFrame, probabilities: pd.Series) -> None:
        low, high = self.bounds(df)
        assert sorted(probabilities.index) == sorted(df.index)
        assert probabilities[df.index].between(low, high).all()

    def count_bounds(self, df: pd.DataFrame, threshold: float = 0.5) -> tuple[int, int]:
        """Return the minimum and maximum accepted number of positive predictions for ``df``."""
        low, high = self.bounds(df)
        return (low > threshold).sum(), (high > threshold).sum()

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        numeric_df = (
            df[list(self._features.numbers)].astype(float) - self._centre
        ) / self._scale
        one_hot_cols = [
            df[name] == category
            for name, counts in self._counts.items()
            for category in counts.index[1:]
        ]
        return np.column_stack([np.ones(len(df)), numeric_df, *one_hot_cols]).astype(
            float
        )


def fit_shared_slope(
    groups: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood probabilities, fitting per-group intercepts and one slope in [-1, 1] by bisection."""

    def find_root(increasing_fn, low, high):
        for _ in range(30):
            is_above = increasing_fn(middle := (low + high) / 2) > 0
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return low

    def fit_probabilities(slope: float) -> np.ndarray:
        def sum_residuals(intercepts: np.ndarray) -> np.ndarray:
            return np.bincount(
                groups, _sigmoid(intercepts[groups] + slope * values) - labels
            )

        bound = np.full(groups.max() + 1, 40.0)
        return _sigmoid(
            find_root(sum_residuals, -bound, bound)[groups] + slope * values
        )

    return fit_probabilities(
        find_root(lambda slope: (fit_probabilities(slope) - labels) @ values, -1.0, 1.0)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
