"""The dense model: logistic regression on the IDF-weighted mean of word vectors."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.text import merge_phrase
from reviewtone.functions.tokens import join_tokens, split_tokens
from reviewtone.functions.vectors import dot
from reviewtone.operators.classifier import Classifier, with_predictions
from reviewtone.operators.cleaning import Cleaner
from reviewtone.operators.fitting import FitSettings, TrainingSet
from reviewtone.operators.lookup import MAX_BROADCAST_ENTRIES, TokenSums
from reviewtone.operators.pooling import pool, weighted_vectors
from reviewtone.operators.skipgram import vector_width
from reviewtone.operators.terms import document_frequencies, smooth_idf
from reviewtone.sources.storage import Release

# Size limit for the pooled vectors that each training task holds and rereads on every iteration.
MAX_TASK_VECTOR_BYTES = 128 * 2**20


@dataclass(frozen=True)
class DenseModel:
    """A sentiment model backed by the tables ``vectors`` (word, vector) and ``idf`` (term, idf)."""

    vectors: DataFrame
    idf: DataFrame
    classifier: Classifier
    cleaner: Cleaner
    max_shipped_entries: int = MAX_BROADCAST_ENTRIES

    def __post_init__(self):
        vector_size = len(self.classifier.weights)
        mismatch = (
            self.vectors.select(F.size("vector").alias("n"))
            .where(F.col("n") != vector_size)
            .first()
        )
        if mismatch:
            raise ValueError(
                f"the classifier has {vector_size} weights, but a vector has {mismatch.n}"
            )

    @property
    def is_row_wise(self) -> bool:
        """Whether scoring needs no join and can therefore run on a streaming DataFrame."""
        return self.cleaner.is_row_wise and self._word_sums.is_shipped

    def polarities(self) -> DataFrame:
        """Return ``(word, weight, polarity)``, where polarity is ``dot(vector, classifier.weights)``."""
        polarity = dot(F.col("vector"), self.classifier.weights).alias("polarity")
        return weighted_vectors(self.vectors, self.idf).select(
            "word", "weight", polarity
        )

    def token_margins(self, df: DataFrame, tokens: str = "tokens") -> DataFrame:
        """Add ``n_known`` and ``margin`` to rows that are already cleaned and tokenized.

        The classifier is linear, so the polarity of the mean vector equals the weighted mean of
        the word polarities. Scoring therefore needs only a few scalars per word, not the vectors.
        """
        sums_df = self._word_sums.attach(df, F.col(tokens))
        margin = self.classifier.intercept + F.expr(
            "coalesce(try_divide(_pull, _weight), 0)"
        )
        return sums_df.withColumn("margin", margin).drop("_weight", "_pull")

    def margins(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Clean the text and add ``n_known`` and ``margin``."""
        cleaned_df = self.cleaner.negated(df, text, "_tokens")
        return self.token_margins(cleaned_df, "_tokens").drop("_tokens")

    def score(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Add ``n_known``, ``margin``, ``p_positive`` and ``predicted``."""
        return with_predictions(self.margins(df, text))

    def save(self, release: Release) -> None:
        """Save all artifacts needed for scoring, skipping tables that already exist in ``release``."""
        for name, table in (("word_vectors", self.vectors), ("word_idf", self.idf)):
            if not release.has(name):
                release.write(name, table)
        self.classifier.save(release)
        self.cleaner.save(release)

    @classmethod
    def load(cls, release: Release) -> "DenseModel":
        """Load a model written by :meth:`save`."""
        if not release.has("classifier"):
            raise FileNotFoundError(
                f"{release.path} holds vectors, but no classifier for them yet"
            )
        return cls(
            release.read("word_vectors"),
            release.read("word_idf"),
            Classifier.load(release),
            Cleaner.load(release),
        )

    @cached_property
    def _word_sums(self) -> TokenSums:
        value_exprs = ("weight AS _weight", "weight * polarity AS _pull")
        return TokenSums(
            self.polarities().selectExpr("word", *value_exprs), self.max_shipped_entries
        )


def fused(tokens: Column) -> Column:
    """Merge each occurrence of ``not bad`` in the cleaned tokens into a single token."""
    return split_tokens(merge_phrase(join_tokens(tokens)))


def fit_idf(documents: DataFrame, tokens: Column) -> DataFrame:
    """Compute ``(term, df, idf)`` for every token, with no frequency or vocabulary size limit."""
    n_documents = documents.agg(F.count("*")).scalar()
    return document_frequencies(documents, tokens).withColumn(
        "idf", smooth_idf(F.col("df"), n_documents)
    )


def fit_on_pooled(
    examples: DataFrame,
    vectors: DataFrame,
    idf: DataFrame,
    fitting: FitSettings = FitSettings(),
) -> Classifier:
    """Fit the classifier on the pooled word vectors of ``examples`` (tokens, target).

    A vector is many times larger than its stored text, so input partition sizes understate the
    load per task. Large inputs are repartitioned before pooling, to shuffle tokens, not vectors.
    """
    vector_size = vector_width(vectors)
    examples = examples.select("tokens", "target")
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    if (n_tasks := examples.count() * 8 * vector_size / MAX_TASK_VECTOR_BYTES) > 1:
        examples = examples.repartition(parallelism * math.ceil(n_tasks / parallelism))
    with pool(examples, weighted_vectors(vectors, idf), vector_size) as pooled_df:
        training_set = TrainingSet(
            pooled_df.withColumn("features", array_to_vector("vector")), vector_size
        )
    return training_set.fit_dense(fitting)
