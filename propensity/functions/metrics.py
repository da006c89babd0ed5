"""Confusion matrix counts and binary classification metrics.

The expressions expect a 0/1 ``label`` column, and ``probability`` where they use scores.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from propensity.functions.cells import column

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
# Each metric is a single ratio of integers, so equal fractions compare as equal when ranking.
_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + tn + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = tuple(_METRIC_FRACTIONS)

# Probabilities are clipped this far from 0 and 1 to keep log loss finite for confident errors.
PROBABILITY_EPSILON = 1e-15


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def class_counts() -> list[Column]:
    """Return aggregates that count positive (``n_yes``) and negative (``n_no``) labels."""
    return [expr("count_if(label = 1) AS n_yes"), expr("count_if(label = 0) AS n_no")]


def confusion_counts(threshold: float) -> list[Column]:
    """Count ``tp``, ``fp``, ``tn`` and ``fn``, predicting positive at or above ``threshold``."""
    predicted = col("probability") >= threshold
    actual = col("label") == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & ~actual,
        ~predicted & actual,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def metric_columns() -> dict[str, Column]:
    """Compute accuracy and positive-class precision, recall and F1 from ``CONFUSION_COLUMNS``."""
    return {
        name: safe_divide(*map(expr, fraction))
        for name, fraction in _METRIC_FRACTIONS.items()
    }


def row_log_loss() -> Column:
    """Return the per-row binary cross-entropy, or null if the label or score is missing."""
    probability = col("probability")
    label = col("label")
    floored = greatest(probability, lit(PROBABILITY_EPSILON))
    clipped = when(
        probability.isNotNull(), least(floored, lit(1 - PROBABILITY_EPSILON))
    )
    return -log(when(label == 1, clipped).when(label == 0, 1 - clipped))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a count column over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, column(col_name))), lit(0))


def value_where(condition: Column, col_name: str) -> Column:
    """Aggregate to the value of the single row matching ``condition``, or null if none match."""
    return F.max(when(condition, column(col_name)))
