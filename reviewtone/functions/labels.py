"""Sentiment class labels and expressions for converting scores to them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def is_labelled(label: Column) -> Column:
    """Check whether the label exactly matches one of the two classes; null for a null label."""
    return label.isin(POSITIVE, NEGATIVE)


def binarize(label: Column) -> Column:
    """Encode the label as a training target: 1 for positive, 0 for negative, otherwise null."""
    return F.when(label == POSITIVE, 1).when(label == NEGATIVE, 0)


def label_status(label: Column) -> Column:
    """Return ``labelled`` for a valid label, ``unlabelled`` for null, else ``unknown_label``."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_labelled(label), "labelled")
        .otherwise("unknown_label")
    )


def class_name(is_positive: Column) -> Column:
    """Map a boolean prediction to its class name."""
    return F.when(is_positive, POSITIVE).otherwise(NEGATIVE)


def margin_to_probability(margin: Column) -> Column:
    """Convert a linear model's margin to the positive-class probability using the sigmoid."""
    return 1.0 / (1.0 + F.exp(-margin))
