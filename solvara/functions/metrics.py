"""Confusion matrix counts and derived metrics for a binary classifier. Label 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
LABEL_AND_PREDICTION = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
COUNTS = tuple(LABEL_AND_PREDICTION)

_F1_POSITIVE = "try_divide(2 * tp, 2 * tp + fp + fn)"
_F1_NEGATIVE = "try_divide(2 * tn, 2 * tn + fp + fn)"
_RATES = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1_positive": _F1_POSITIVE,
    "f1_weighted": (
        f"try_divide((tp + fn) * coalesce({_F1_POSITIVE}, 0) + (tn + fp) * coalesce({_F1_NEGATIVE}, 0),"
        " tp + fp + fn + tn)"
    ),
    "rmse": "sqrt(try_divide(fp + fn, tp + fp + fn + tn))",
}


def prediction(score_col: str) -> Column:
    """Return the predicted class: 1 if the score exceeds the decision threshold, otherwise 0."""
    return (F.col(score_col) > THRESHOLD).cast("int").alias("prediction")


def confusion_counts() -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for rows with a ``score`` and a 0/1 ``label``."""
    return [
        F.expr(
            f"count_if(label = {label} AND int(score > {THRESHOLD}) = {predicted}) AS {name}"
        )
        for name, (label, predicted) in LABEL_AND_PREDICTION.items()
    ]


def rates(*metric_names: str) -> list[Column]:
    """Compute the named metrics from the ``tp``, ``fp``, ``fn`` and ``tn`` columns; null where undefined.

    ``f1_positive`` is the F1 of the bankrupt class, ``f1_weighted`` is the support-weighted mean F1
    of both classes, and ``rmse`` is the root mean squared error of the 0/1 predictions.
    """
    return [F.expr(_RATES[name]).alias(name) for name in metric_names]
