"""Classification metrics as expressions over the count columns ``tp``, ``fn``, ``fp``, ``tn``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ("tp", "fn", "fp", "tn")

# Numerator and denominator of each metric, with "positive" as the positive class.
_RATIOS = {
    "accuracy": ("tp + tn", "tp + fn + fp + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
COUNT_METRICS = tuple(_RATIOS)
METRICS = (*COUNT_METRICS, "roc_auc")


def metric(name: str) -> Column:
    """Compute accuracy, precision, recall or F1, aliased as ``name``; 0 if the denominator is 0."""
    numerator, denominator = _RATIOS[name]
    return F.coalesce(
        F.try_divide(F.expr(numerator), F.expr(denominator)), F.lit(0.0)
    ).alias(name)


def as_percent(value: Column, digits: int = 2) -> Column:
    """Convert a fraction to a rounded percentage for display."""
    return F.round(value * 100, digits)
