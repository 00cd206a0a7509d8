"""Binary logistic regression training with MLlib.

Training data has a ``features`` vector and a ``target`` of 1 or 0. The objective is ``c`` times
the summed logistic loss plus half the sum of squared weights. The intercept is not regularized,
features are not rescaled and classes are not weighted.

Each iteration scans the full training set, so this module aims to minimize the iteration count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.vectors import stored_values
from reviewtone.operators.classifier import Classifier
from reviewtone.operators.mllib import start_from
from reviewtone.sources.storage import checkpoint

# Below this many stored feature values per task, scheduling overhead exceeds compute time.
_MIN_CELLS_PER_TASK = 1_000_000
_AXES_SAMPLE_SIZE = 100_000


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters. ``c`` is the inverse L2 regularization strength."""

    c: float = 5.0
    max_iter: int = 1000
    tolerance: float = 1e-6


class FitProgress(NamedTuple):
    """Training state from which a fit can be resumed."""

    classifier: Classifier
    iterations: int = 0
    finished: bool = False


class TrainingSet:
    """Training data that can be reused across fits, checkpointed unless ``is_materialized``."""

    def __init__(
        self, train_df: DataFrame, n_features: int, is_materialized: bool = False
    ):
        self.n_features = n_features
        train_df = train_df.select("features", F.col("target").cast("double"))
        self._examples = train_df if is_materialized else checkpoint(train_df)
        self.size, self.n_positive, n_values = self._examples.agg(
            F.count("*"),
            F.count_if(F.col("target") == 1),
            F.sum(F.size(stored_values(F.col("features")))),
        ).first()
        self._max_tasks = (n_values or 0) // _MIN_CELLS_PER_TASK + 1

    def fit(self, settings: FitSettings = FitSettings()) -> Classifier:
        """Fit a classifier from scratch. Raises ``ValueError`` unless both classes are present."""
        self._require_both_classes()
        if not self.n_features:
            odds = self.n_positive / (self.size - self.n_positive)
            return Classifier(np.zeros(0), math.log(odds))
        model = self._solve(self._estimator(settings), self._examples, settings)
        return Classifier(model.coefficients.toArray(), model.intercept)

    def fit_dense(self, settings: FitSettings = FitSettings()) -> Classifier:
        """Fit the same model as :meth:`fit`, converging much faster on a few correlated features.

        The features are rotated with PCA and the fitted weights are rotated back. The loss and
        L2 penalty are rotation-invariant, so fitting PCA on a sample is sufficient.
        """
        self._require_both_classes()
        fraction = min(1.0, _AXES_SAMPLE_SIZE / self.size)
        sample_df = self._examples.sample(fraction=fraction, seed=0).coalesce(
            self._max_tasks
        )
        pca = PCA(k=self.n_features, inputCol="features", outputCol="rotated").fit(
            sample_df
        )
        rotated_df = pca.transform(self._examples).selectExpr(
            "rotated AS features", "target"
        )
        model = self._solve(self._estimator(settings), rotated_df, settings)
        return Classifier(
            pca.pc.toArray() @ model.coefficients.toArray(), model.intercept
        )

    def fit_in_legs(
        self,
        progress: FitProgress,
        settings: FitSettings = FitSettings(),
        checkpoint_interval: int = 25,
    ) -> Iterator[FitProgress]:
        """Resume from ``progress``, yielding state to save every ``checkpoint_interval`` iterations."""
        self._require_both_classes()
        if not self.n_features:
            yield FitProgress(self.fit(settings), finished=True)
            return
        while not progress.finished:
            iter_limit = min(
                checkpoint_interval, settings.max_iter - progress.iterations
            )
            estimator = self._estimator(settings).setMaxIter(iter_limit)
            initial = progress.classifier
            start_from(
                self._examples.sparkSession,
                estimator,
                initial.weights,
                initial.intercept,
            )
            model = self._solve(estimator, self._examples, settings)

            initial_loss, *losses = model.summary.objectiveHistory
            iterations = progress.iterations + len(losses)
            converged = (
                len(losses) < iter_limit
                or initial_loss - losses[-1] <= settings.tolerance * initial_loss
            )
            progress = FitProgress(
                Classifier(model.coefficients.toArray(), model.intercept),
                iterations,
                finished=converged or iterations >= settings.max_iter,
            )
            yield progress

    def _require_both_classes(self) -> None:
        if not 0 < self.n_positive < self.size:
            raise ValueError(
                "fitting needs examples of both classes, but there are "
                f"{self.n_positive} positive and {self.size - self.n_positive} negative ones"
            )

    def _estimator(self, settings: FitSettings) -> LogisticRegression:
        """Build the estimator. MLlib minimizes mean loss, so ``regParam`` is ``1 / (c * n)``."""
        return LogisticRegression(
            labelCol="target",
            weightCol="weight",
            family="binomial",
            regParam=1 / (settings.c * self.size),
            standardization=False,
            maxIter=settings.max_iter,
            tol=settings.tolerance,
        )

    def _solve(
        self, estimator: LogisticRegression, train_df: DataFrame, settings: FitSettings
    ) -> LogisticRegressionModel:
        variance_floor_df = _build_variance_floor_example(
            train_df.sparkSession, self.n_features, settings.c
        )
        weighted_df = train_df.withColumn("weight", F.lit(1.0)).unionByName(
            variance_floor_df
        )
        return estimator.fit(weighted_df.coalesce(self._max_tasks))


def _build_variance_floor_example(
    spark: SparkSession, n_features: int, c: float
) -> DataFrame:
    """Build a synthetic row with near-zero weight that makes convergence several times faster.

    MLlib always divides features by their standard deviation internally. Rare terms have
    near-zero variance, so their effective penalty is much larger and convergence is slow. This row
    adds ``10 / c`` to every feature's sum of squares, which improves conditioning. Its effect on
    the coefficients is less than a millionth of a real example's, far below the solver tolerance.
    """
    feature_value = 1e8
    return spark.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(feature_value), n_features)).alias(
            "features"
        ),
        F.lit(1.0).alias("target"),
        F.lit(10 / c / feature_value**2).alias("weight"),
    )
