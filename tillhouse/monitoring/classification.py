"""Confusion matrix counts and binary classification metrics; 1 is the positive class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.totals import sum_if

# (predicted class, true label) for each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
CONFUSION_COLUMNS = (*OUTCOMES, "unjudged")


def confusion_counts(
    prediction_col: str, label_col: str, weight: Column | None = None
) -> list[Column]:
    """Return the aggregate expressions for `CONFUSION_COLUMNS`.

    A row counts as `unjudged` unless both its prediction and its label are 0 or 1.
    """
    predicted = col(prediction_col)
    actual = col(label_col)
    conditions = {
        name: (predicted == y_pred) & (actual == y_true)
        for name, (y_pred, y_true) in OUTCOMES.items()
    }
    conditions["unjudged"] = ~(predicted.isin(0, 1) & actual.isin(0, 1)).eqNullSafe(
        True
    )
    weight = lit(1) if weight is None else weight
    return [
        sum_if(condition, weight).alias(name) for name, condition in conditions.items()
    ]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1; each is null when its denominator is 0."""
    tp, fp, tn, fn = map(col, OUTCOMES)
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
