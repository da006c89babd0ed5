"""Naive in-memory reference implementation of the logistic workflow, to verify the Spark jobs."""

import hashlib
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd


class ClassificationMetrics(NamedTuple):
    tp: int
    fp: int
    tn: int
    fn: int
    accuracy: float
    precision: float
    recall: float
    f1: float


def compute_metrics(
    labels: np.ndarray, probabilities: np.ndarray, threshold: float = 0.5
) -> ClassificationMetrics:
    tn, fn, fp, tp = np.bincount(
        2 * (probabilities >= threshold) + labels, minlength=4
    ).tolist()
    fractions = [
        (tp + tn, len(labels)),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    return ClassificationMetrics(
        tp, fp, tn, fn, *(num / denom if denom else 0.0 for num, denom in fractions)
    )


def predict_proba(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(matrix @ -weights))


def mean_log_loss(labels: np.ndarray, probabilities: np.ndarray) -> float:
    clipped = probabilities.clip(1e-15, 1 - 1e-15)
    return float(-np.log(np.where(labels == 1, clipped, 1 - clipped)).mean())


def step_by_step(
    matrix: np.ndarray, labels: np.ndarray, learning_rate: float, n_steps: int
) -> tuple[np.ndarray, list[float]]:
    """Run gradient descent and return the final weights and the loss before each step.

    Column 0 is the bias term.
    """
    weights, losses = np.zeros(matrix.shape[1]), []
    while len(losses) < n_steps:
        probabilities = predict_proba(matrix, weights)
        losses.append(mean_log_loss(labels, probabilities))
        weights = weights + learning_rate * (labels - probabilities) @ matrix / len(
            labels
        )
    return weights, losses


def fit_optimal_weights(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(matrix.shape[1])
    for _ in range(25):
        probabilities = predict_proba(matrix, weights)
        hessian = (matrix.T * probabilities * (1 - probabilities)) @ matrix
        weights += np.linalg.lstsq(
            hessian, (labels - probabilities) @ matrix, rcond=1e-13
        )[0]
    return weights


class Study:
    """An 80/20 train/test split of a labelled table, with preprocessing fitted on the train set."""

    def __init__(self, table: pd.DataFrame):
        self.n_rows = len(table)
        self.features = list(table.loc[:, "age":].columns.drop("y"))
        labelled_df = table[table.y.isin(["yes", "no"])]
        sort_keys = [
            hashlib.md5(f"42:{row_id}".encode()).hexdigest()
            for row_id in labelled_df.row_id
        ]
        shuffled_df = labelled_df.assign(
            label=(labelled_df.y == "yes").astype(int)
        ).iloc[np.argsort(sort_keys)]
        n_train = len(shuffled_df) * 4 // 5
        self.train = shuffled_df.iloc[:n_train]
        self.test = shuffled_df.iloc[n_train:]
        self.fit = cache(self._fit)

    def columns(
        self, df: pd.DataFrame, without: str | None = None
    ) -> dict[tuple, Sequence]:
        """Return the encoded columns keyed by (feature, level), starting with the bias column."""
        numeric_cols = {(None, None): np.ones(len(df))}
        one_hot_cols = {}
        for name in self.features:
            train_values = self.train[name]
            if name == without:
                continue
            if train_values.dtype.kind in "if":
                stddev = train_values.fillna(train_values.mean()).std() or 1.0
                numeric_cols[name, None] = (df[name] - train_values.mean()).fillna(
                    0
                ) / stddev
            elif len(
                counts := _normalise_levels(train_values).value_counts().sort_index()
            ):
                imputed = [
                    counts.idxmax() if value is None else value
                    for value in _normalise_levels(df[name])
                ]
                for level in counts.index:
                    one_hot_cols[name, level] = [value == level for value in imputed]
        return numeric_cols | one_hot_cols

    def matrix(self, df: pd.DataFrame, without: str | None = None) -> np.ndarray:
        return np.column_stack(list(self.columns(df, without).values())).astype(float)

    def scores(
        self,
        df: pd.DataFrame,
        learning_rate: float = 0.01,
        n_steps: int = 1000,
        without: str | None = None,
    ) -> np.ndarray:
        return predict_proba(
            self.matrix(df, without), self.fit(learning_rate, n_steps, without)[0]
        )

    def test_quality(
        self, scores: np.ndarray, threshold: float = 0.5
    ) -> ClassificationMetrics:
        return compute_metrics(self.test.label.to_numpy(), scores, threshold)

    def _fit(
        self, learning_rate: float, n_steps: int, without: str | None
    ) -> tuple[np.ndarray, list]:
        labels = self.train.label.to_numpy()
        return step_by_step(
            self.matrix(self.train, without), labels, learning_rate, n_steps
        )


def _normalise_levels(values: pd.Series) -> pd.Series:
    replacements = {True: "true", False: "false", "unknown": None}
    return pd.Series([replacements.get(value, value) for value in values], dtype=object)
