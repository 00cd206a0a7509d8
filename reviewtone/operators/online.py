"""Single-pass, order-independent online updates for a linear classifier.

Each example's loss is replaced by a quadratic upper bound that is tight at the base classifier's
margin (Jaakkola and Jordan, "Bayesian parameter estimation via variational methods", 2000). Only
sums over these bounds are stored, and the updated classifier is computed from the sums alone, so
it does not depend on the order in which examples arrive.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.labels import margin_to_probability
from reviewtone.functions.vectors import sparse_cells
from reviewtone.operators.classifier import Classifier
from reviewtone.operators.frames import literal_table
from reviewtone.operators.packed_vectors import (
    list_array_to_matrix,
    matrix_to_list_array,
)
from reviewtone.sources.storage import Release

_SKETCH_ROWS = 32
_N_SUMS = 3 + _SKETCH_ROWS
# Damping factor: co-occurring terms share a correction, so each term's curvature is scaled up.
_STIFFENING = 3


@dataclass(frozen=True, eq=False)
class Evidence:
    """Accumulated statistics for updating a classifier, with a fixed size per coefficient.

    ``sums`` has one row for the intercept followed by one per weight. With ``x`` as the feature
    value and ``h`` as the curvature of the quadratic bound, the first three columns sum the loss
    gradient, ``h * x`` and ``h * x**2``. Each remaining column sums ``+/-sqrt(h) * x`` over a random
    subset of examples. These form a Hessian sketch that estimates the curvature in any direction.
    """

    sums: np.ndarray

    @classmethod
    def none(cls, base_model: Classifier) -> "Evidence":
        """Return all-zero statistics sized for ``base_model``."""
        return cls(np.zeros((len(base_model.weights) + 1, _N_SUMS)))

    @classmethod
    def of(
        cls, examples: DataFrame, id_columns: list[str], base_model: Classifier
    ) -> "Evidence":
        """Aggregate statistics from rows with sparse ``features`` and a ``target``.

        Each task only needs one row at a time.
        """
        intercept_entry = F.expr("struct(-1 AS index, 1D AS value)")
        feature_entries = base_model.margins(examples).select(
            (margin_to_probability(F.col("margin")) - F.col("target")).alias("error"),
            F.expr("coalesce(try_divide(tanh(margin / 2), 2 * margin), 0.25D) AS h"),
            F.xxhash64(*id_columns).alias("draw"),
            F.inline(F.array_append(sparse_cells(F.col("features")), intercept_entry)),
        )
        signed_expr = "sign(draw) * sqrt(h) * value"
        bucket_expr = f"pmod(draw, {_SKETCH_ROWS})"
        sketch_exprs = [
            f"if({bucket_expr} = {row}, {signed_expr}, 0)"
            for row in range(_SKETCH_ROWS)
        ]
        stat_exprs = ["error * value", "h * value", "h * value * value", *sketch_exprs]
        totals = F.array(*[F.sum(F.expr(expr)) for expr in stat_exprs]).alias("sums")
        return cls._from_table(
            feature_entries.groupBy("index").agg(totals).toArrow(), base_model
        )

    def __add__(self, other: "Evidence") -> "Evidence":
        return Evidence(self.sums + other.sums)

    def adjust(self, base_model: Classifier, c: float = 1.0) -> Classifier:
        """Return ``base_model`` updated by a step that reduces ``c * loss + ||step||**2 / 2``.

        The step follows the Newton direction for a Hessian approximated from each feature's mean
        and variance. The sketch is then used to shorten the step where the true curvature is
        higher, such as when many examples are duplicates of one text.
        """
        (gradient, first_moment, second_moment), sketch = (
            self.sums.T[:3],
            self.sums.T[3:],
        )
        if not gradient.any():
            return base_model
        mean = first_moment / np.sqrt(first_moment[0])
        diagonal = 1 / c + _STIFFENING * (second_moment - mean**2).clip(0)
        scaled_gradient = gradient / diagonal
        scaled_mean = mean / diagonal
        direction = (
            scaled_mean * (mean @ scaled_gradient) / (1 + mean @ scaled_mean)
            - scaled_gradient
        )
        curvature = np.square(sketch @ direction).sum() + direction @ direction / c
        step = direction * min(1, -(gradient @ direction) / curvature)
        return Classifier(
            base_model.weights + step[1:], base_model.intercept + float(step[0])
        )

    def save(self, release: Release) -> None:
        """Write the sums to the ``evidence`` table."""
        columns = {
            "index": np.arange(len(self.sums)) - 1,
            "sums": matrix_to_list_array(self.sums),
        }
        release.write("evidence", literal_table(release.spark, **columns).coalesce(1))

    @classmethod
    def load(cls, release: Release, base_model: Classifier) -> "Evidence":
        """Load the statistics written by :meth:`save`."""
        return cls._from_table(release.read("evidence").toArrow(), base_model)

    @classmethod
    def _from_table(cls, table: pa.Table, base_model: Classifier) -> "Evidence":
        sums = cls.none(base_model).sums
        sums[table["index"].to_numpy() + 1] = list_array_to_matrix(
            table["sums"].combine_chunks(), _N_SUMS
        )
        return cls(sums)
