"""Column expressions for binary classification labels, probabilities and metrics.

The metrics read each row's confusion matrix counts from the columns ``tp``, ``fp``, ``fn`` and ``tn``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5


def is_binary_label(value: Column) -> Column:
    """Return whether the value is a valid class label (0 or 1)."""
    return value.isin(0, 1)


def probability_of(margin: Column) -> Column:
    """Convert log-odds to the probability of class 1 using the logistic function."""
    return 1.0 / (1.0 + F.exp(F.negative(margin)))


def predicted_class(probability: Column) -> Column:
    """Predict 1 above the decision threshold and 0 at or below it, so exactly 0.5 predicts 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def accuracy() -> Column:
    """Return the fraction of rows predicted correctly."""
    return F.expr("try_divide(tp + tn, tp + fp + fn + tn)")


def weighted_precision() -> Column:
    """Return precision weighted by class support. A class that is never predicted contributes 0."""
    return _class_weighted_average(
        "tp / greatest(tp + fp, 1)", "tn / greatest(tn + fn, 1)"
    )


def weighted_f1() -> Column:
    """Return the F1 score weighted by class support."""
    return _class_weighted_average(
        "2 * tp / greatest(2 * tp + fp + fn, 1)",
        "2 * tn / greatest(2 * tn + fp + fn, 1)",
    )


def _class_weighted_average(positive_metric: str, negative_metric: str) -> Column:
    return F.expr(
        f"try_divide((tp + fn) * ({positive_metric}) + (tn + fp) * ({negative_metric}), tp + fp + fn + tn)"
    )
