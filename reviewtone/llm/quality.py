"""Document quality scoring with Gaussian kernel ridge regression on text statistics.

Random Fourier features approximate the kernel, so training reduces to one small linear system,
aggregated per partition over all labelled rows. Isotonic regression on the leave-one-out scores
then calibrates the ridge scores into probabilities.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.llm.batches import map_texts
from reviewtone.llm.calibration import Calibration
from reviewtone.operators.packed_vectors import (
    list_array_to_matrix,
    pack,
    unpack_matrix,
)
from reviewtone.sources.storage import materialize

STATISTICS = (
    "log_words",
    "log_bytes_per_word",
    "log_words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "unfinished_line_share",
)

_LETTERS = bytes(b for b in range(256) if b > 127 or chr(b).isalpha())
_NON_LETTERS = bytes(sorted(set(range(256)) - set(_LETTERS)))
_BYTE_CLASSES = (
    _LETTERS,
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASKS = np.array(
    [[b in byte_class for b in range(256)] for byte_class in _BYTE_CLASSES], np.float64
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"', b"'", b")")

_ROWS_PER_BATCH = 2_048
_CALIBRATION_STEPS = 1_000


@dataclass(frozen=True)
class QualitySettings:
    """Kernel and regularization hyperparameters.

    ``bandwidth`` is the kernel's standard deviation, as a multiple of the root mean square
    distance of the standardized statistics from their mean.
    """

    n_features: int = 512
    bandwidth: float = 1.0
    ridge: float = 0.03
    seed: int = 42


def text_statistics(text: Column) -> Column:
    """Compute :data:`STATISTICS` over each full text. Null or blank texts return null."""

    def compute_batch_statistics(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_statistics(doc) for doc in texts], pa.list_(pa.float32())
        )

    return map_texts(text, compute_batch_statistics, "array<float>")


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, n_features: int, seed: int) -> Self:
        """Sample features for a kernel with the given standard deviation per input dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Transform each input row into a feature vector."""
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on random Fourier features, with probability calibration."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: QualitySettings = QualitySettings()
    ) -> Self:
        """Train on the ``statistics`` (from :func:`text_statistics`) and ``label`` columns.

        Label 1 is good and 0 is bad. Rows with any other label or null statistics are ignored, and
        duplicate rows all count. With no valid examples, every non-blank text scores 0.5.
        """
        is_valid = F.col("label").isin(0, 1) & F.isnotnull("statistics")
        examples = materialize(examples.where(is_valid).select("statistics", "label"))
        stddev_exprs = [
            F.stddev_pop(F.get("statistics", i)) for i in range(len(STATISTICS))
        ]
        n_examples, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
        # Floor the scale so a near-constant statistic does not turn unseen texts into outliers.
        scales = np.array([max(stddev or 0, 0.02) for stddev in stddevs])
        length_scales = scales * settings.bandwidth * np.sqrt(len(STATISTICS))
        features = FourierFeatures.draw(
            length_scales, settings.n_features, settings.seed
        )
        if not n_examples:
            return cls(
                features, np.zeros(settings.n_features), Calibration.constant(0.5)
            )

        gram, moments = normal_equations(examples, features)
        # NumPy's LU solver can deadlock in a process that has forked, as Spark's launcher does.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + settings.ridge) @ eigenvectors.T
        weights = inverse @ moments
        return cls(features, weights, _calibrate(examples, features, weights, inverse))

    def score(self, statistics: Column) -> Column:
        """Return the probability that each text is good, or 0 if its statistics are null.

        Identical statistics get identical scores. Empty input produces empty output.
        """

        def score_batch(batch: pa.Array) -> pa.Array:
            scores = np.zeros(len(batch))
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                valid_indices = start + np.flatnonzero(chunk.is_valid())
                features = self.features(
                    list_array_to_matrix(chunk.drop_null(), len(STATISTICS))
                )
                scores[valid_indices] = self.calibration(features @ self.weights)
            return pa.array(scores)

        return F.arrow_udf(score_batch, "double")(statistics)


def normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` for the feature matrix ``Z`` and centred labels ``y`` (+/-0.5).

    Rows are summed within each partition, and the partial sums are then aggregated by equation, so
    neither a task nor the driver has to hold every partition's matrix.
    """
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            z.T @ np.column_stack([z, y])
            for z, y in _iter_design_matrices(batches, features)
        )
        if np.ndim(sums):
            yield pa.record_batch(
                {"equation": np.arange(n_features), "sums": pack(sums)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1, n_features + 1))
        for batch in batches:
            sums += unpack_matrix(batch["sums"], n_features + 1, np.float64).sum(axis=0)
        yield pa.record_batch({"equation": batch["equation"][:1], "sums": pack(sums)})

    schema = "equation bigint, sums binary"
    partial_sums = examples.mapInArrow(sum_partition, schema)
    totals = (
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    system = unpack_matrix(
        totals.sort_by("equation")["sums"], n_features + 1, np.float64
    )
    return system[:, :n_features], system[:, n_features]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Calibration:
    """Fit the calibration curve to the examples' leave-one-out scores.

    For ridge regression these can be derived from each example's leverage, without refitting.
    """

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for z, y in _iter_design_matrices(batches, features):
            leverage = np.einsum("ij,ij->i", z @ inverse, z)
            scores = (z @ weights - leverage * y) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 1), "label": y + 0.5})

    score_bin = F.round(F.col("score") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
    loo_scores = examples.mapInArrow(score_leave_one_out, "score double, label double")
    bin_stats = (
        loo_scores.groupBy(score_bin).agg(F.avg("label"), F.count("*")).collect()
    )
    return Calibration.fit(*np.array(bin_stats).T)


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield features and centred labels. Centring gives out-of-distribution text a neutral score."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch[start : start + _ROWS_PER_BATCH]
            inputs = list_array_to_matrix(chunk["statistics"], len(STATISTICS))
            yield features(inputs), chunk["label"].to_numpy() - 0.5


def _compute_statistics(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    n_words, word_counts = len(words), Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    n_bytes = int(lengths.sum())
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    n_trigrams = max(n_words - 2, 0)
    return [
        *np.log([n_words, n_bytes / n_words, n_words / len(lines)]),
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        np.count_nonzero(lengths <= 3) / n_words,
        sum(n for word, n in word_counts.items() if not word.lstrip(_NON_LETTERS))
        / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
