"""Toxicity classification by compression distance under two zstandard dictionaries.

A text is split into windows of a few words, and each window is compressed twice: with a dictionary
trained on toxic text and with one trained on non-toxic text. A window is flagged if the toxic
dictionary saves enough bytes. A text is scored by the passage whose flagged windows give the
highest likelihood ratio of toxic to non-toxic. Abuse is therefore not diluted by a long clean text
around it, and scattered false positives in a long clean text do not accumulate.

Toxic documents consist almost entirely of non-toxic words, so zstandard's frequency-based trainer
produces two dictionaries that differ mostly by noise. They are trained contrastively instead. The
toxic dictionary holds word prefixes that are far more frequent in toxic documents. The non-toxic
dictionary holds the substrings that non-toxic words share with those prefixes, so that "class"
saves as much as "ass" and is not flagged. A substring must qualify as non-toxic on its own counts,
so a few toxic documents mislabelled as clean cannot cancel out a toxic word.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.llm.batches import lower_case, map_texts, broadcast_model
from reviewtone.llm.calibration import Calibration
from reviewtone.llm.examples import count_labels, sample_per_label
from reviewtone.operators.frames import explode_non_null
from reviewtone.sources.storage import materialize

_FOLDS = 4
_COUNT_COLUMNS = [f"n_{label}_{fold}" for label in (0, 1) for fold in range(_FOLDS)]
_MIN_SUBSTRING_LENGTH = 3
# Split longer words into pieces during training to limit the number of prefixes per word.
_WORD_PIECE = re.compile(r"[^ ]{1,32} ?")
# Compressed lengths are rounded to whole bytes, so a one-byte saving is noise.
_MIN_SAVING, _MAX_SAVING = 2, 12
# Passage lengths to score, in windows. The last entry covers the whole text.
_PASSAGE_WINDOWS = (32, 128, 512, 2_048, 8_192, math.inf)
_HISTOGRAM_SHAPE = (len(_PASSAGE_WINDOWS), _MAX_SAVING + 1)

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# A multi-byte word boundary makes a prefix match save more than a match inside a word.
_EDGE = b"  "
# zstandard stores a block raw unless it shrinks, which would hide small savings in short windows.
_FILLER = b"\x01" * 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training and applying the dictionaries.

    ``max_examples`` caps the number of sampled documents per label, which also bounds dictionary
    size. Every word in the sample is used. A prefix is toxic if it is more than ``min_contrast``
    times as frequent in toxic documents as in others, with a log-likelihood ratio above
    ``min_evidence``. A shared substring is non-toxic if it does not exceed that frequency ratio.
    """

    window_words: int = 4
    max_examples: int = 5_000
    min_contrast: float = 20.0
    min_evidence: float = 10.0


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def meter(self, window_words: int) -> Callable[[list[bytes]], np.ndarray]:
        """Return a function that maps words to a cumulative histogram of bytes saved per window.

        The histogram has one row per passage length, the last for the whole text. Column ``s``
        holds the maximum number of windows in any such passage that are at least ``s`` bytes
        shorter under the toxic dictionary; column 0 is the passage length. Duplicate windows are
        compressed once but counted at every position.
        """
        compress_toxic = _build_compressor(self.toxic)
        compress_non_toxic = _build_compressor(self.ordinary)
        join = (2 * _EDGE).join

        def count_savings(words: list[bytes]) -> np.ndarray:
            starts = range(0, len(words), window_words)
            windows = [
                join([b"", *words[start : start + window_words], _FILLER])
                for start in starts
            ]
            window_to_id = defaultdict(count().__next__)
            window_ids = np.fromiter(
                map(window_to_id.__getitem__, windows), np.int64, len(windows)
            )
            return _tally(
                (
                    _compressed_lengths(compress_non_toxic, window_to_id)
                    - _compressed_lengths(compress_toxic, window_to_id)
                )[window_ids]
            )

        return count_savings


@dataclass(frozen=True)
class DetectionThreshold:
    """The minimum bytes saved to flag a window, and the rate of flagged windows in each class."""

    min_saving: int
    ordinary_rate: float
    toxic_rate: float

    def excess(self, savings: np.ndarray) -> np.ndarray:
        """Return the flag count above break-even in each text's most toxic passage, floored at 0.

        This is the log-likelihood ratio of the two rates, in units of one flagged window. The odds
        are divided by the number of passages in the text to correct for multiple comparisons.
        """
        toxic_rate = max(self.toxic_rate, 2 * self.ordinary_rate)
        lengths = savings[:, :, 0].clip(1)
        penalty = lengths * (toxic_rate - self.ordinary_rate) + np.log(
            lengths[:, -1:] / lengths
        )
        break_even = penalty / math.log(toxic_rate / self.ordinary_rate)
        return (savings[:, :, self.min_saving] - break_even).max(axis=1, initial=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: two dictionaries, a detection threshold and a calibration curve."""

    dictionaries: Dictionaries
    window_words: int
    alarm: DetectionThreshold
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label).

        Label 1 is toxic and 0 is non-toxic. Other labels, null ids and texts without words are
        ignored. Repeated rows, exact duplicates and most near-duplicates are reduced to one example,
        which is toxic if any of them is. Thresholds are calibrated out of fold. If either class is
        missing, the model predicts the only label present, or 0 when there are no examples.
        """
        labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
        label_counts = count_labels(labels)
        sampled_labels = sample_per_label(
            labels, label_counts, "doc_id", settings.max_examples
        )
        examples = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy(
                map_texts(F.col("text"), _minhash_signatures, "bigint").alias(
                    "signature"
                )
            )
            .agg(F.max(F.struct("label", "text")).alias("example"))
            .select("example.*", "signature")
        ).dropna(subset="signature")

        *fold_dictionaries, dictionaries = _train_dictionaries(examples, settings)
        savings, targets = _compute_out_of_fold_savings(
            examples, fold_dictionaries, settings.window_words
        )
        if len(set(targets)) < 2:
            constant_calibration = Calibration.constant(float(targets.any()))
            return cls(
                dictionaries,
                settings.window_words,
                DetectionThreshold(_MIN_SAVING, 1.0, 1.0),
                constant_calibration,
            )
        weights = (np.array([label_counts[0], label_counts[1]]) / np.bincount(targets))[
            targets
        ]
        return cls(
            dictionaries, settings.window_words, *_calibrate(savings, targets, weights)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all windows without truncation.

        One toxic passage anywhere in the text is enough. A null text, or one without words, scores
        0. Scoring is deterministic, and empty input produces empty output.
        """

        def score_texts(texts: list[bytes]) -> pa.Array:
            count_savings = self.dictionaries.meter(self.window_words)
            savings = np.reshape(
                [count_savings(_words(t)) for t in texts], (-1, *_HISTOGRAM_SHAPE)
            )
            probabilities = self.calibration(self.alarm.excess(savings))
            return pa.array(np.where(savings[:, -1, 0] > 0, probabilities, 0.0))

        return map_texts(text, score_texts, "double")


def _train_dictionaries(
    examples: DataFrame, settings: ToxicitySettings
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by one on all examples.

    Words are counted by document frequency, and a trailing space marks the end of a word. Counting
    and filtering run in Spark; only qualifying strings are collected to the driver.
    """
    label_fold_index = F.col("label") * _FOLDS + F.col("signature") % _FOLDS
    doc_words = map_texts(F.col("text"), _distinct_words, "array<string>")
    word_counts = materialize(
        explode_non_null(examples, doc_words, "string", label_fold_index.alias("cell"))
        .groupBy("string")
        .agg(
            *[
                F.count_if(F.col("cell") == i).alias(name)
                for i, name in enumerate(_COUNT_COLUMNS)
            ]
        )
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    totals = word_counts.agg(*sum_exprs).first().asDict()
    toxic_predicates, non_toxic_predicates = zip(
        *(_build_class_predicates(totals, fold, settings) for fold in range(_FOLDS + 1))
    )

    def collect_matching(
        candidates: Column, predicates: Sequence[str]
    ) -> list[set[str]]:
        counts_df = (
            explode_non_null(word_counts, candidates, "string", *_COUNT_COLUMNS)
            .groupBy("string")
            .agg(*sum_exprs)
        )
        evaluated_df = counts_df.selectExpr(
            "string", f"array({', '.join(predicates)}) AS passes"
        )
        matches = evaluated_df.where(F.array_contains("passes", True)).collect()
        return [
            {string for string, passes in matches if passes[i]}
            for i in range(len(predicates))
        ]

    prefix_lengths = (
        f"filter(sequence(1, length(string)), n -> n >= {_MIN_SUBSTRING_LENGTH})"
    )
    prefixes = F.expr(f"transform({prefix_lengths}, n -> ' ' || left(string, n))")
    toxic_by_fold = list(map(_longest, collect_matching(prefixes, toxic_predicates)))
    substrings_by_fold = [
        set().union(*map(_get_substrings, toxic)) for toxic in toxic_by_fold
    ]
    non_toxic_by_fold = collect_matching(
        _find_matching_substrings(F.col("string"), set().union(*substrings_by_fold)),
        non_toxic_predicates,
    )
    return [
        Dictionaries(
            _build_dictionary_content(toxic),
            _build_dictionary_content(_longest(substrings & non_toxic)),
        )
        for toxic, substrings, non_toxic in zip(
            toxic_by_fold, substrings_by_fold, non_toxic_by_fold
        )
    ]


def _build_class_predicates(
    totals: dict[str, int], held_out_fold: int, settings: ToxicitySettings
) -> tuple[str, str]:
    """Build SQL predicates for toxic and non-toxic strings, excluding the held-out fold's counts."""
    columns_by_label = [
        [f"n_{label}_{fold}" for fold in range(_FOLDS) if fold != held_out_fold]
        for label in (0, 1)
    ]
    non_toxic_count, toxic_count = count_exprs = [
        f"({' + '.join(names)})" for names in columns_by_label
    ]
    class_totals = [sum(map(totals.get, names)) + 1 for names in columns_by_label]
    log_likelihood_ratio = " + ".join(
        f"{n} * ln(greatest({n}, 1) / greatest({non_toxic_count} + {toxic_count}, 1) * {sum(class_totals) / class_total}D)"
        for n, class_total in zip(count_exprs, class_totals)
    )
    exceeds_contrast = f"{toxic_count} > {settings.min_contrast * class_totals[1] / class_totals[0]}D * {non_toxic_count}"
    is_toxic = (
        f"{exceeds_contrast} AND {log_likelihood_ratio} > {settings.min_evidence}D"
    )
    return is_toxic, f"{non_toxic_count} > 0 AND NOT {exceeds_contrast}"


def _get_substrings(string: str) -> set[str]:
    ends = range(_MIN_SUBSTRING_LENGTH, len(string) + 1)
    return {
        string[start:end]
        for end in ends
        for start in range(end - _MIN_SUBSTRING_LENGTH + 1)
    }


def _find_matching_substrings(word: Column, substrings: set[str]) -> Column:
    """Return the ``substrings`` that occur in each word."""
    if not substrings:
        return F.array().cast("array<string>")
    automaton = ahocorasick.Automaton()
    for substring in substrings:
        automaton.add_word(substring, substring)
    automaton.make_automaton()
    get_automaton = broadcast_model(automaton)

    def search(words: list[bytes]) -> pa.Array:
        matches = [
            {substring for _, substring in get_automaton().iter(" " + word.decode())}
            for word in words
        ]
        return pa.array(map(list, matches), pa.list_(pa.string()))

    return map_texts(word, search, "array<string>")


def _longest(strings: set[str]) -> list[str]:
    """Return the strings that are not substrings of any other, sorted."""
    proper_substrings = {
        substring
        for string in strings
        for substring in _get_substrings(string) - {string}
    }
    return sorted(strings - proper_substrings)


def _build_dictionary_content(strings: Sequence[str]) -> bytes:
    # zstandard finds no match at the very start of a dictionary or in its last 8 bytes.
    entries = [string.encode().replace(b" ", _EDGE) for string in strings]
    return b"\0".join([bytes(8), *entries, bytes(8)])


def _compute_out_of_fold_savings(
    examples: DataFrame, fold_dictionaries: Sequence[Dictionaries], window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's savings histogram and label, using dictionaries that exclude its fold."""

    def compute_savings(texts: list[bytes]) -> pa.Array:
        savings_counters = [
            dictionaries.meter(window_words) for dictionaries in fold_dictionaries
        ]
        savings = [
            savings_counters[_minhash_signature(words) % _FOLDS](words)
            for words in map(_words, texts)
        ]
        return pa.array(
            [histogram.ravel() for histogram in savings], pa.list_(pa.int64())
        )

    savings = map_texts(F.col("text"), compute_savings, "array<bigint>").alias(
        "savings"
    )
    table = examples.select(savings, "label").toArrow()
    flat_savings = table["savings"].combine_chunks().flatten().to_numpy()
    return flat_savings.reshape(-1, *_HISTOGRAM_SHAPE), table["label"].to_numpy()


def _calibrate(
    savings: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[DetectionThreshold, Calibration]:
    """Return the detection threshold and calibration with the lowest weighted squared error.

    The error is measured on the original scores and again with every score shifted towards the
    opposite class. If several thresholds separate the examples, this favours the widest margin.
    """
    window_counts = np.array(
        [savings[targets == label, -1].sum(axis=0) + 1 for label in (0, 1)]
    )
    candidates = []
    for min_saving in range(_MIN_SAVING, _MAX_SAVING + 1):
        threshold = DetectionThreshold(
            min_saving, *(window_counts[:, min_saving] / window_counts[:, 0]).tolist()
        )
        excess = threshold.excess(savings)
        calibration = Calibration.fit(excess, targets, weights)
        shifted_probs = [
            calibration(excess + shift * (1 - 2 * targets)) for shift in range(4)
        ]
        error = sum(
            weights @ (probs - targets) ** 2 / 10**shift
            for shift, probs in enumerate(shifted_probs)
        )
        candidates.append((error, min_saving, threshold, calibration))
    return min(candidates)[2:]


def _tally(savings: np.ndarray) -> np.ndarray:
    """Build the histogram described in :meth:`Dictionaries.meter` from ordered per-window savings."""
    cumulative_counts = np.zeros((len(savings) + 1, _MAX_SAVING + 1), np.int32)
    (np.maximum(savings, 0)[:, None] >= np.arange(_MAX_SAVING + 1)).cumsum(
        axis=0, out=cumulative_counts[1:]
    )
    histogram = np.full(_HISTOGRAM_SHAPE, cumulative_counts[-1], np.int64)
    for row, length in enumerate(_PASSAGE_WINDOWS):
        if length < len(savings):
            histogram[row] = (
                cumulative_counts[length:] - cumulative_counts[:-length]
            ).max(axis=0)
    return histogram


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        window_log=max(18, len(content).bit_length() + 1),
        hash_log=15,
        chain_log=15,
        search_log=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _compressed_lengths(
    compress: Callable[[bytes], bytes], windows: Collection[bytes]
) -> np.ndarray:
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _words(text: bytes) -> list[bytes]:
    return lower_case(text).translate(_ASCII_PUNCTUATION_TO_SPACE).split()


def _distinct_words(texts: list[bytes]) -> pa.Array:
    normalized_texts = (b" ".join([*_words(text), b""]).decode() for text in texts)
    return pa.array(
        [list(set(_WORD_PIECE.findall(text))) for text in normalized_texts],
        pa.list_(pa.utf8()),
    )


def _minhash_signature(words: list[bytes]) -> int | None:
    """Return the minimum hash over word trigrams, which near-duplicates usually share."""
    shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return (
        min(map(xxhash.xxh64_intdigest, map(b" ".join, shingles))) >> 1
        if words
        else None
    )


def _minhash_signatures(texts: list[bytes]) -> pa.Array:
    return pa.array([_minhash_signature(_words(text)) for text in texts], pa.int64())
