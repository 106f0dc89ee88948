"""Sparse logistic regression for training classifiers on samples of bounded size."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from voxmood.llm.arrays import lengths_to_offsets

_MAX_SWEEPS = 40
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """CSR-style row offsets. Requires the entries to be sorted by row."""
        return np.searchsorted(self.rows, np.arange(self.shape[0] + 1))

    def where(self, indexer: np.ndarray) -> "SparseRows":
        """Return a matrix with only the entries selected by a boolean mask or index array."""
        return SparseRows(
            self.shape, self.rows[indexer], self.columns[indexer], self.values[indexer]
        )

    def beside(self, column: np.ndarray) -> "SparseRows":
        """Return a matrix with ``column`` appended."""
        n_rows, n_cols = self.shape
        new_entries = np.arange(n_rows), np.full(n_rows, n_cols), column
        return SparseRows((n_rows, n_cols + 1), *map(np.append, self[1:], new_entries))


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def predict(self, matrix: SparseRows) -> np.ndarray:
        """Return the predicted probability for each row."""
        products = matrix.values * self.weights.take(matrix.columns)
        return sigmoid(np.bincount(matrix.rows, products, matrix.shape[0]) + self.bias)


def fit_logistic(
    matrix: SparseRows, targets: np.ndarray, l1: float, l2: float
) -> LinearModel:
    """Fit an elastic-net logistic regression by coordinate descent (Genkin et al., 2007).

    Minimises the summed cross-entropy plus the L1 and L2 penalties. Targets may be probabilities.
    Rows with a NaN target are excluded from training.
    """
    has_target = ~np.isnan(targets)
    matrix = matrix.beside(np.ones(len(targets)))
    matrix = matrix.where(has_target[matrix.rows])
    matrix = matrix.where(np.argsort(matrix.columns, kind="stable"))
    n_cols = matrix.shape[1]
    column_spans = list(
        pairwise(lengths_to_offsets(np.bincount(matrix.columns, minlength=n_cols)))
    )
    l1_penalties = np.append(np.full(n_cols - 1, l1), 0)

    weights = np.zeros(n_cols)
    weights[-1] = np.log(
        (targets[has_target].sum() + 0.5) / ((1 - targets[has_target]).sum() + 1)
    )
    margins = np.full(len(targets), weights[-1])
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        errors = sigmoid(margins) - targets
        abs_gradient = np.abs(
            np.bincount(matrix.columns, matrix.values * errors[matrix.rows], n_cols)
        )
        active_set = np.flatnonzero(
            (abs_gradient > l1_penalties) | ((weights != 0) & (abs_gradient > 0))
        )
        for column in active_set[np.argsort(-abs_gradient[active_set], kind="stable")]:
            entries = slice(*column_spans[column])
            rows = matrix.rows[entries]
            values = matrix.values[entries]
            weight = weights[column]
            predicted = sigmoid(margins[rows])
            curvature = (values * values) @ (predicted * (1 - predicted)) + l2
            newton_weight = (
                weight
                - (values @ (predicted - targets[rows]) + l2 * weight) / curvature
            )
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - l1_penalties[column] / curvature, 0
            )
            weights[column] = min(max(soft_thresholded, weight - 1), weight + 1)
            margins[rows] += (weights[column] - weight) * values
        if np.abs(weights - previous_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return LinearModel(weights[:-1], float(weights[-1]))
