"""Sparse representation of the full or partial Hessian of a model's loss."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# After scaling to a unit diagonal, curvature this small indicates collinear features.
EPSILON = 1e-12


def top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` largest values, breaking ties by lowest index."""
    mask = np.zeros(len(values), bool)
    mask[np.argsort(-values, kind="stable")[:k]] = True
    return mask


@dataclass(frozen=True)
class SparseHessian:
    """A symmetric ``size`` x ``size`` matrix in COO format, with both triangles stored and no duplicate entries."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, size: int, rows, columns, values) -> Self:
        """Build a matrix from COO entries, summing those with the same coordinates."""
        flat_indices = np.asarray(rows, np.int64) * size + np.asarray(columns, np.int64)
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        return cls(
            size,
            unique_indices // size,
            unique_indices % size,
            np.bincount(inverse, values, len(unique_indices)),
        )

    @classmethod
    def identity(cls, size: int, factor: float = 1.0) -> Self:
        return cls(size, np.arange(size), np.arange(size), np.full(size, factor))

    def __add__(self, other: Self) -> Self:
        pairs = (
            (self.rows, other.rows),
            (self.columns, other.columns),
            (self.values, other.values),
        )
        return self.summed(self.size, *map(np.concatenate, pairs))

    def __mul__(self, factor: float) -> Self:
        return type(self)(self.size, self.rows, self.columns, self.values * factor)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.size)

    def moved(self, index_map: np.ndarray, size: int) -> Self:
        """Reindex rows and columns using ``index_map``, dropping those that map to -1."""
        rows = index_map[self.rows]
        columns = index_map[self.columns]
        keep_mask = (rows >= 0) & (columns >= 0)
        return type(self)(
            size, rows[keep_mask], columns[keep_mask], self.values[keep_mask]
        )

    def among(self, mask: np.ndarray) -> Self:
        return self.moved(np.where(mask, np.cumsum(mask) - 1, -1), int(mask.sum()))

    def diagonal(self) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * (self.rows == self.columns), self.size
        )

    def thinned(self, k: int) -> Self:
        """Keep only the diagonal and the submatrix of the ``k`` indices with the largest diagonal values."""
        is_top_k = top_k_mask(self.diagonal(), k)
        keep_mask = (self.rows == self.columns) | (
            is_top_k[self.rows] & is_top_k[self.columns]
        )
        return type(self)(
            self.size,
            self.rows[keep_mask],
            self.columns[keep_mask],
            self.values[keep_mask],
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``self @ x = rhs`` by conjugate gradients. Components along near-singular directions stay near 0."""
        scaled, scale = self._on_unit_diagonal()
        solution = np.zeros(self.size)
        residual = rhs / scale
        direction, sq_norm = residual, residual @ residual
        tolerance = 1e-20 * sq_norm
        for _ in range(20 * self.size):
            matvec = scaled @ direction + EPSILON * direction
            if sq_norm <= tolerance or direction @ matvec <= 2 * EPSILON * (
                direction @ direction
            ):
                break
            step_size = sq_norm / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            prev_sq_norm = sq_norm
            sq_norm = residual @ residual
            direction = residual + sq_norm / prev_sq_norm * direction
        return solution / scale

    def rank(self) -> int:
        """Compute the numerical rank.

        Features that never co-occur, such as the categories of a high-cardinality column, form a diagonal block whose
        rank is counted directly. Only the Schur complement of that block needs an eigendecomposition.
        """
        scaled, _ = self._on_unit_diagonal()
        degree_key = np.bincount(
            scaled.rows, minlength=self.size
        ) * self.size + np.arange(self.size)
        uncoupled = np.ones(self.size, bool)
        uncoupled[scaled.rows[degree_key[scaled.columns] < degree_key[scaled.rows]]] = (
            False
        )
        coupled_index = np.cumsum(~uncoupled) - 1
        dense = np.zeros((self.size, int((~uncoupled).sum())))
        entry_mask = ~uncoupled[scaled.columns]
        dense[scaled.rows[entry_mask], coupled_index[scaled.columns[entry_mask]]] = (
            scaled.values[entry_mask]
        )
        eigenvalues = np.linalg.eigvalsh(
            dense[~uncoupled] - dense[uncoupled].T @ dense[uncoupled]
        )
        return int(
            (uncoupled & (self.diagonal() > 0)).sum()
            + (eigenvalues > np.sqrt(EPSILON)).sum()
        )

    def to_dict(self) -> dict:
        return {"size": self.size} | {
            name: getattr(self, name).tolist() for name in ("rows", "columns", "values")
        }

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls.summed(**data)

    def _on_unit_diagonal(self) -> tuple[Self, np.ndarray]:
        """Return the matrix scaled to a unit diagonal (Jacobi scaling) and the scale factor for each feature."""
        scale = np.sqrt(np.where(self.diagonal() > 0, self.diagonal(), 1))
        values = self.values / scale[self.rows] / scale[self.columns]
        return type(self)(self.size, self.rows, self.columns, values), scale
