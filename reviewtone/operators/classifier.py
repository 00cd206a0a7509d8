"""Scoring and persistence for a fitted linear classifier."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.arrays import total
from reviewtone.functions.labels import class_name, margin_to_probability
from reviewtone.functions.vectors import stored_values
from reviewtone.operators.frames import literal_table
from reviewtone.operators.mllib import multiply_vectors
from reviewtone.sources.storage import Release


@dataclass(frozen=True, eq=False)
class Classifier:
    """The coefficients of a linear model; a positive margin means a positive review."""

    weights: np.ndarray
    intercept: float

    def contributions(
        self, df: DataFrame, features_col: str, output_col: str
    ) -> DataFrame:
        """Add the element-wise product of the features and weights as ``output_col``."""
        return multiply_vectors(df, features_col, self.weights, output_col)

    def margins(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``margin``: the intercept plus the sum of the feature contributions."""
        contributions_df = self.contributions(df, features_col, "_parts")
        margin = self.intercept + total(stored_values(F.col("_parts")))
        return contributions_df.withColumn("margin", margin).drop("_parts")

    def score(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``margin``, ``p_positive`` and ``predicted``."""
        return with_predictions(self.margins(df, features_col))

    def columns(self, index_col: str) -> dict[str, np.ndarray]:
        """Return the coefficients as ``index_col`` and ``weight``; the intercept has index -1."""
        indices = np.arange(-1, len(self.weights), dtype=np.int32)
        return {index_col: indices, "weight": np.r_[self.intercept, self.weights]}

    def save(self, release: Release, table_name: str = "classifier") -> None:
        """Save the coefficients to ``release`` as a single ``(intercept, weights)`` row."""
        df = literal_table(
            release.spark, intercept=[self.intercept], weights=[self.weights]
        )
        release.write(table_name, df)

    @classmethod
    def load(cls, release: Release, table_name: str = "classifier") -> "Classifier":
        """Load a classifier written by :meth:`save`."""
        return cls.from_table(release.read(table_name))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Classifier":
        """Build a classifier from a single-row DataFrame with ``intercept`` and ``weights``."""
        rows = df.select("weights", "intercept").take(2)
        if len(rows) != 1:
            raise ValueError("expected exactly one stored classifier")
        return cls(np.array(rows[0].weights, dtype=np.float64), rows[0].intercept)


def with_predictions(df: DataFrame) -> DataFrame:
    """Add ``p_positive`` and ``predicted``, derived from the ``margin`` column."""
    margin = F.col("margin")
    return df.withColumns(
        {
            "p_positive": margin_to_probability(margin),
            "predicted": class_name(margin > 0),
        }
    )
