"""Language identification in two steps: the family first, then the language within it.

Both steps are contests of one-versus-one linear support vector machines on hashed byte n-grams.
A machine for two close relatives sees only those two, so it spends its weights on what tells
them apart, and a text meets only the machines of its own family.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.llm.batches import lower_case, map_texts, broadcast_model
from reviewtone.llm.examples import count_labels, sample_per_label
from reviewtone.operators.frames import literal_table
from reviewtone.sources.storage import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by branch. A language that is not listed is a family of its own.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "si", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

# The most weight data that is sent to every Python worker.
MAX_MODEL_BYTES = 256 * 2**20

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO_HASH = np.uint32(2654435761)
_TEXTS_PER_BATCH = 128
_PREDICTION = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageSettings:
    """How the machines are trained.

    ``max_examples`` bounds the sample of texts on each side of a machine. N-grams are hashed to
    ``hash_bits`` bits. ``c`` weighs the hinge loss against the size of the weights.
    """

    max_examples: int = 3_000
    hash_bits: int = 14
    c: float = 10.0
    passes: int = 10


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-versus-one machines for some ``names``, in the order of their ``combinations``.

    A machine's ``weights`` are scaled to give the log-odds of its first name against its second.
    """

    names: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's winner and its probability, by coupling the pairwise odds."""
        first, second = np.triu_indices(len(self.names), 1)
        odds = np.exp((features @ self.weights.T).astype(np.float64).clip(-40, 40))
        is_name = np.eye(len(self.names))
        chances = 1 / (1 + (1 / odds) @ is_name[first] + odds @ is_name[second])
        return chances.argmax(axis=1), chances.max(axis=1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """The contest between the families and, in the same order, the contest within each."""

    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]
    hash_bits: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> Self:
        """Learn from a bounded sample of ``examples`` (text, label), a task for each machine.

        Rows with a null label or without a letter teach nothing, and repeated rows count once.
        So many languages that the weights would exceed :data:`MAX_MODEL_BYTES` are an error.
        """
        examples = examples.select(
            F.col("text").cast("string"), F.col("label").cast("string")
        )
        n_texts = count_labels(examples, distinct="text")
        sample = sample_per_label(examples, n_texts, "text", settings.max_examples)
        sample = materialize(sample.where(F.col("text").rlike(r"\p{L}")))
        family_of = {
            code: family for family, codes in families.items() for code in codes
        }
        members = {}
        for language in count_labels(sample):
            members.setdefault(family_of.get(language, language), []).append(language)

        duels = list(combinations(members.values(), 2))
        for relatives in members.values():
            duels += combinations([[language] for language in relatives], 2)
        if len(duels) * 4 << settings.hash_bits > MAX_MODEL_BYTES:
            raise ValueError(
                f"{len(duels):,} machines are too many; group more languages"
            )
        weights = _train_pairwise_svms(sample, duels, settings)

        fields = [tuple(members), *map(tuple, members.values())]
        ends = np.cumsum([len(names) * (len(names) - 1) // 2 for names in fields])
        between, *within = map(OneVsOneClassifier, fields, np.split(weights, ends))
        return cls(between, tuple(within), settings.hash_bits)

    def predict(self, text: Column) -> Column:
        """The struct ``(lang, score)`` of each whole text, however long.

        ``score`` is the probability of the family times that of the language within it; a tie
        goes to the earlier code. A text that is null or has no letter is ``und`` with score 0,
        and so is every text if no language was learned.
        """
        shipped = broadcast_model(self)

        def predict_texts(texts: list[bytes]) -> pa.Array:
            groups = map(shipped()._identify, batched(texts, _TEXTS_PER_BATCH))
            return pa.array([found for group in groups for found in group], _PREDICTION)

        return map_texts(text, predict_texts, "lang string, score double")

    def _identify(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        found = [(UNDETERMINED, 0.0)] * len(texts)
        rows = np.flatnonzero(
            [any(map(str.isalpha, t.decode(errors="replace"))) for t in texts]
        )
        if not len(rows) or not self.languages:
            return found
        features = np.stack(
            [_extract_features(texts[row], self.hash_bits) for row in rows]
        )
        family, family_chance = self.families.decide(features)
        for index in np.unique(family):
            own = family == index
            contest = self.languages[index]
            winners, chances = contest.decide(features[own])
            for row, winner, chance in zip(
                rows[own], winners, chances * family_chance[own]
            ):
                found[row] = contest.names[winner], chance
        return found


def _extract_features(text: bytes, hash_bits: int) -> np.ndarray:
    """Square roots of the shares of a text's hashed n-grams of 2 to 4 bytes: a unit vector."""
    letters = lower_case(text).translate(_ASCII_NON_LETTERS_TO_SPACE)
    data = np.frombuffer(b" " + letters + b" ", np.uint8)
    data = data[np.r_[True, (data[1:] != 32) | (data[:-1] != 32)]].astype(np.uint32)
    ngrams = [data]
    for last in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | data[last:])
    hashes = np.concatenate(ngrams[1:]) * _GOLDEN_RATIO_HASH >> 32 - hash_bits
    counts = np.bincount(hashes, minlength=1 << hash_bits).astype(np.float32)
    return np.sqrt(counts * np.float32(1 / len(hashes)))


def _train_pairwise_svms(
    sample: DataFrame,
    duels: Sequence[tuple[list[str], list[str]]],
    settings: LanguageSettings,
) -> np.ndarray:
    """One row of weights for each duel between two lists of languages."""
    weights = np.zeros((len(duels), 1 << settings.hash_bits), np.float32)
    if not duels:
        return weights
    seats = [
        (language, machine, sign, max(1, settings.max_examples // len(side)))
        for machine, sides in enumerate(duels)
        for sign, side in zip((1, -1), sides)
        for language in side
    ]
    columns = dict(zip(("label", "machine", "sign", "places"), map(list, zip(*seats))))
    seated = sample.join(
        F.broadcast(literal_table(sample.sparkSession, **columns)), "label"
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for batch in batches:
            for machine, place, language, sign, text in zip(
                *batch.to_pydict().values()
            ):
                features = _extract_features(text, settings.hash_bits)
                cells = np.flatnonzero(features).astype(np.int32)
                examples[place, language] = cells, sign * features[cells]
        if examples:
            fitted = _fit_linear_svm(
                [examples[key] for key in sorted(examples)], settings
            )
            yield pa.record_batch({"machine": [machine], "weights": [fitted.tobytes()]})

    trained = (
        seated.where(F.col("place") <= F.col("places"))
        .select("machine", "place", "label", "sign", F.col("text").cast("binary"))
        .repartitionById(len(duels), F.col("machine").cast("int"))
        .mapInArrow(train, "machine bigint, weights binary")
    )
    for machine, fitted in trained.collect():
        weights[machine] = np.frombuffer(fitted, np.float32)
    return weights


def _fit_linear_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], settings: LanguageSettings
) -> np.ndarray:
    """A linear SVM by dual coordinate descent, from sparse features times their label of ±1.

    The first fifth of the examples is held back at first, to learn how margins become log-odds.
    """
    weights = np.zeros(1 << settings.hash_bits)
    duals = np.zeros(len(examples))
    shuffle = np.random.default_rng(0).permutation

    def descend(first: int) -> None:
        for _ in range(settings.passes):
            for at in shuffle(np.arange(first, len(examples))):
                cells, values = examples[at]
                dual = min(max(duals[at] + 1 - weights[cells] @ values, 0), settings.c)
                if dual != duals[at]:
                    weights[cells] += (dual - duals[at]) * values
                    duals[at] = dual

    n_held = len(examples) // 5
    descend(n_held)
    margins = np.array(
        [weights[cells] @ values for cells, values in examples[:n_held] or examples]
    )
    descend(0)
    return (weights * _fit_platt_slope(margins)).astype(np.float32)


def _fit_platt_slope(margins: np.ndarray) -> float:
    """The factor under which signed margins are likeliest as log-odds, with Platt's smoothing."""
    doubt = 1 / (len(margins) + 2)
    slopes = np.geomspace(0.5, 50, 100)
    log_odds = np.outer(slopes, margins)
    return slopes[(np.logaddexp(0, -log_odds) + doubt * log_odds).sum(axis=1).argmin()]
