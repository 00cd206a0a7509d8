"""Sparse model: TF-IDF over unigrams and bigrams, followed by logistic regression."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import map_concurrently
from reviewtone.functions.vectors import stored_values
from reviewtone.operators.classifier import Classifier, with_predictions
from reviewtone.operators.cleaning import Cleaner
from reviewtone.operators.fitting import FitSettings, TrainingSet
from reviewtone.operators.frames import literal_table
from reviewtone.operators.terms import TermSettings
from reviewtone.operators.tfidf import Vectorizer
from reviewtone.sources.storage import Release


@dataclass(frozen=True)
class SparseModel:
    """Scores text row by row without a shuffle, applying the optional ``cleaner`` first."""

    vectorizer: Vectorizer
    classifier: Classifier
    cleaner: Cleaner | None = None

    def __post_init__(self):
        if len(self.classifier.weights) != self.vectorizer.size:
            raise ValueError(
                f"the classifier has {len(self.classifier.weights)} weights, "
                f"but the vocabulary has {self.vectorizer.size} terms"
            )

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text_col: str,
        term_settings: TermSettings,
        fit_settings: FitSettings = FitSettings(),
    ) -> "SparseModel":
        """Fit the vocabulary and weights on rows with a ``target``, without cleaning the text."""
        return cls.fit_weights(
            train_df,
            text_col,
            Vectorizer.fit(train_df, text_col, term_settings),
            fit_settings,
        )

    @classmethod
    def fit_weights(
        cls,
        train_df: DataFrame,
        text_col: str,
        vectorizer: Vectorizer,
        fit_settings: FitSettings = FitSettings(),
    ) -> "SparseModel":
        """Fit the classifier weights for a fixed vocabulary."""
        training_set = TrainingSet(
            vectorizer.transform_corpus(train_df, text_col), vectorizer.size
        )
        return cls(vectorizer, training_set.fit(fit_settings))

    @property
    def is_row_wise(self) -> bool:
        """Whether scoring requires no join and therefore supports streaming DataFrames."""
        return self.cleaner is None or self.cleaner.is_row_wise

    def features(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Add the TF-IDF vector column ``features``.

        N-grams longer than bigrams are too numerous to materialize, so they are counted in batches.
        """
        has_long_ngrams = self.vectorizer.settings.ngram_range[1] > 2
        transform = (
            self.vectorizer.transform_corpus
            if has_long_ngrams
            else self.vectorizer.transform
        )
        if self.cleaner is None:
            return transform(df, text_col)
        cleaned_df = self.cleaner.text(df, text_col, "_cleaned")
        return transform(cleaned_df, "_cleaned").drop("_cleaned")

    def contributions(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Add ``contributions``, a sparse vector of each term's contribution to the margin."""
        features_df = self.features(df, text_col)
        return self.classifier.contributions(
            features_df, "features", "contributions"
        ).drop("features")

    def margins(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Add ``n_terms`` (the number of distinct in-vocabulary terms) and ``margin``."""
        n_terms = F.size(stored_values(F.col("features"))).cast("long")
        features_df = self.features(df, text_col).withColumn("n_terms", n_terms)
        return self.classifier.margins(features_df).drop("features")

    def score(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Add ``n_terms``, ``margin``, ``p_positive`` and ``predicted``."""
        return with_predictions(self.margins(df, text_col))

    def term_weights(
        self, spark: SparkSession, saved: Classifier | None = None
    ) -> DataFrame:
        """Return each term's ``weight``, plus ``saved_weight`` if ``saved`` is given.

        The intercept has index -1.
        """
        coefs = self.classifier.columns("term_index")
        saved_coefs = (
            {"saved_weight": saved.columns("term_index")["weight"]} if saved else {}
        )
        terms = ["(intercept)", *self.vectorizer.terms]
        return literal_table(
            spark,
            term_index=coefs["term_index"],
            term=terms,
            **saved_coefs,
            weight=coefs["weight"],
        )

    def save(self, release: Release) -> None:
        """Save all components needed for scoring, including the cleaner's lookup table."""
        components = filter(None, (self.vectorizer, self.classifier, self.cleaner))
        map_concurrently(
            release.spark, lambda component: component.save(release), components
        )

    @classmethod
    def load(cls, release: Release) -> "SparseModel":
        """Load a model written by :meth:`save`."""
        components = [
            Vectorizer,
            Classifier,
            *([Cleaner] if release.has("cleaner") else []),
        ]
        return cls(
            *map_concurrently(
                release.spark, lambda component: component.load(release), components
            )
        )
