"""One-vs-one linear support vector machines for sparse features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, segment_sum

EPOCHS = 8
# Weight of the squared hinge loss relative to the L2 regularization term.
PENALTY = 4.0

# A sparse row as (column indices, values).
Row = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def each(self) -> list[Row]:
        return [
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds)
        ]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sum(weights[self.columns] * self.values, self.bounds)

    def select(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, sizes)
        return SparseRows(
            self.columns[entry_mask],
            self.values[entry_mask],
            sizes_to_offsets(sizes[row_mask]),
        )


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one classifier with one vector in ``weights`` per pair of ``classes``.

    Each vector gives the log odds of the first class in its pair.
    """

    classes: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls, rows: Sequence[Row], labels: Sequence[str], n_features: int
    ) -> "OneVersusOne":
        labels = np.array(labels, object)
        classes, weights = np.unique(labels), []
        for positive, negative in combinations(classes, 2):
            indices = np.flatnonzero((labels == positive) | (labels == negative))
            pair_rows, signs = [rows[i] for i in indices], np.where(
                labels[indices] == positive, 1.0, -1.0
            )
            pair_weights = _fit_binary_svm(pair_rows, signs, n_features)
            margins = signs * [
                pair_weights[columns] @ values for columns, values in pair_rows
            ]
            weights.append(pair_weights * _fit_platt_scale(margins))
        return cls(classes, weights)

    def predict(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class and probability using pairwise coupling (Price et al., 1995)."""
        odds_against = np.zeros((len(self.classes), len(rows)))
        for (positive, negative), weights in zip(
            combinations(range(len(odds_against)), 2), self.weights
        ):
            odds = np.exp(np.clip(rows.dot(weights), -50, 50))
            odds_against[positive] += 1 / odds
            odds_against[negative] += odds
        return self.classes[odds_against.argmin(axis=0)], 1 / (
            1 + odds_against.min(axis=0)
        )


def _fit_binary_svm(
    rows: Sequence[Row], signs: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit an SVM by dual coordinate descent (Hsieh et al., 2008) with balanced class weights."""
    weights = np.zeros(n_features, np.float32)
    duals = np.zeros(len(rows))
    class_fraction = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    ridge = class_fraction / PENALTY
    curvature = ridge + [values @ values for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(rows)):
            columns, values = rows[row]
            gradient = (
                signs[row] * (weights[columns] @ values) - 1 + ridge[row] * duals[row]
            )
            step = max(-gradient / curvature[row], -duals[row])
            if step:
                duals[row] += step
                weights[columns] += step * signs[row] * values
    return weights


def _fit_platt_scale(margins: np.ndarray) -> float:
    """Grid-search the Platt scaling factor that maps margins to log odds of the correct class."""
    target = (len(margins) / 2 + 1) / (len(margins) / 2 + 2)
    factors = np.geomspace(0.25, 32, 64)
    logits = factors[:, None] * margins
    losses = target * np.logaddexp(0, -logits) + (1 - target) * np.logaddexp(0, logits)
    return float(factors[losses.sum(axis=1).argmin()])
