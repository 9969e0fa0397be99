"""Linear classifiers on sparse features, trained in memory on bounded samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Features:
    """Rows of feature numbers and their values, end to end; `starts` has one entry more than
    there are rows."""

    numbers: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Mapping[int, float]]) -> Features:
        sizes = [len(r) for r in rows]
        numbers = np.fromiter((n for r in rows for n in r), np.int64, sum(sizes))
        values = np.fromiter((v for r in rows for v in r.values()), float, sum(sizes))
        return cls(numbers, values, np.r_[0, np.cumsum(sizes, dtype=np.int64)])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row's features; `weights` has a row per feature."""
        total = np.vstack([np.zeros((1, weights.shape[1])), np.cumsum(weights[self.numbers] * self.values[:, None], axis=0)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


@dataclass(frozen=True)
class Classifier:
    """Multinomial logistic regression. `dense` are weights of further numeric columns."""

    weights: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def scores(self, rows: Features, columns: np.ndarray) -> np.ndarray:
        return rows.sums(self.weights) + columns @ self.dense + self.bias


def fit(rows: Features, columns: np.ndarray, classes: np.ndarray, features: int, count: int, steps: int = 200, penalty: float = 3e-5) -> Classifier:
    """Train by gradient descent (Adam) on the mean log loss with an L2 penalty.

    Holds the sample as a full matrix: samples have some thousand rows, features some hundred."""
    n = len(classes)
    data = np.zeros((n, features + columns.shape[1] + 1))
    data[np.repeat(np.arange(n), np.diff(rows.starts)), rows.numbers] = rows.values
    data[:, features:-1], data[:, -1] = columns, 1.0
    truth = np.eye(count)[classes]
    weights = np.zeros((data.shape[1], count))
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = data.T @ (softmax(data @ weights) - truth) / n + penalty * weights
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights = weights - 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return Classifier(weights[:features], weights[features:-1], weights[-1])
