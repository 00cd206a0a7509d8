"""Fit a vocabulary and transform text into L2-normalized TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import map_concurrently
from reviewtone.functions.arrays import constant
from reviewtone.functions.vectors import sparse_cells
from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.frequent_terms import FrequentTerms
from reviewtone.operators.mllib import count_vectors, multiply_vectors
from reviewtone.operators.term_vectors import term_vectors
from reviewtone.operators.terms import (
    TermSettings,
    smooth_idf,
    partial_term_frequencies,
)
from reviewtone.sources.storage import Release, checkpoint, materialize

# The vocabulary is sent to every executor, like the classifier weights, so its size is capped.
MAX_VOCABULARY = 1_000_000


@dataclass(frozen=True)
class Vectorizer:
    """An immutable TF-IDF vectorizer: vocabulary, IDF weights and term extraction settings."""

    settings: TermSettings
    vocabulary: pa.Table

    @property
    def size(self) -> int:
        """The number of terms, which is the dimension of the feature vectors."""
        return self.vocabulary.num_rows

    @property
    def terms(self) -> list[str]:
        """The terms, ordered by feature index."""
        return self.vocabulary["term"].to_pylist()

    @property
    def idf(self) -> np.ndarray:
        """The IDF weights, ordered by feature index."""
        return self.vocabulary["idf"].to_numpy()

    @classmethod
    def fit(
        cls, documents: DataFrame, text: str, settings: TermSettings
    ) -> "Vectorizer":
        """Learn the vocabulary and IDF from ``documents``. Empty documents count towards the IDF.

        Only terms that could reach a minimum corpus frequency are counted. The threshold is lowered
        until the whole vocabulary meets it, which guarantees that no pruned term would qualify.
        """
        frequent_terms = FrequentTerms(documents, text, settings)
        threshold = frequent_terms.floor_for(2 * settings.max_features)
        while True:
            fitted = cls.from_frequencies(
                frequent_terms.frequencies(threshold),
                frequent_terms.n_documents,
                settings,
            )
            is_full = fitted.size == settings.max_features
            min_cf = (
                min(fitted.vocabulary["cf"].to_pylist(), default=threshold)
                if is_full
                else 1
            )
            if min_cf >= threshold:
                return fitted
            threshold = min_cf

    @classmethod
    def fit_subsets(
        cls,
        documents: DataFrame,
        text: str,
        settings: TermSettings,
        predicates: Sequence[Column],
    ) -> list["Vectorizer"]:
        """Fit one vectorizer per row filter in ``predicates``, in a single pass over the text."""
        flags = {f"in_{index}": predicate for index, predicate in enumerate(predicates)}
        flagged = documents.withColumns(flags)
        subset_sizes = flagged.agg(
            *[F.count_if(flag).alias(flag) for flag in flags]
        ).first()
        sum_exprs = [
            F.expr(f"sum(if({flag}, {count_col}, 0)) AS {count_col}_{flag}")
            for flag in flags
            for count_col in ("df", "cf")
        ]
        frequencies = materialize(
            partial_term_frequencies(flagged, settings.terms(text), *flags)
            .groupBy("term")
            .agg(F.sum("df").alias("df"), *sum_exprs)
            .where(F.col("df") >= settings.min_df)
        )

        def fit_subset(flag: str) -> "Vectorizer":
            subset_freqs = frequencies.selectExpr(
                "term", f"df_{flag} AS df", f"cf_{flag} AS cf"
            )
            return cls.from_frequencies(
                subset_freqs.where("df > 0"), subset_sizes[flag], settings
            )

        return map_concurrently(documents.sparkSession, fit_subset, flags)

    @classmethod
    def from_frequencies(
        cls, frequencies: DataFrame, n_documents: int, settings: TermSettings
    ) -> "Vectorizer":
        """Select the most frequent terms within the document frequency bounds, breaking ties by term."""
        if settings.max_features > MAX_VOCABULARY:
            raise ValueError(f"max_features must not exceed {MAX_VOCABULARY:,}")
        doc_freq = F.col("df")
        top_terms = (
            frequencies.where(
                settings.frequency_status(doc_freq, n_documents) == "kept"
            )
            .select("term", "df", "cf", smooth_idf(doc_freq, n_documents).alias("idf"))
            .orderBy(F.desc("cf"), "term")
            .limit(settings.max_features)
        )
        return cls(settings, _assign_term_indices(top_terms.toArrow()))

    @classmethod
    def from_table(cls, vocabulary: DataFrame, settings: TermSettings) -> "Vectorizer":
        """Build a vectorizer from a stored ``(term, term_index, idf)`` table."""
        terms = vocabulary.limit(MAX_VOCABULARY + 1).toArrow().sort_by("term_index")
        if terms.num_rows > MAX_VOCABULARY:
            raise ValueError(
                f"a vocabulary must not have more than {MAX_VOCABULARY:,} terms"
            )
        if terms["term_index"].to_pylist() != list(range(terms.num_rows)):
            raise ValueError("term_index must run from 0 without gaps or repeats")
        return cls(settings, terms)

    def limited_to(self, max_features: int) -> "Vectorizer":
        """Return the vectorizer that a smaller ``max_features`` would produce, without recounting."""
        ranked = self.vocabulary.sort_by([("cf", "descending"), ("term", "ascending")])
        top_terms = ranked.slice(0, max_features).drop_columns("term_index")
        return Vectorizer(
            replace(self.settings, max_features=max_features),
            _assign_term_indices(top_terms),
        )

    def transform(self, documents: DataFrame, text: str) -> DataFrame:
        """Add a ``features`` column of L2-normalized TF-IDF vectors, without a shuffle."""
        counts_df = count_vectors(
            documents, self.settings.terms(text), self.terms, "_counts"
        )
        return _apply_tfidf_weights(counts_df, self.idf)

    def transform_corpus(self, documents: DataFrame, text: str) -> DataFrame:
        """Like :meth:`transform`, but count terms in batches, which is faster for large inputs."""
        if not self.size:
            return self.transform(documents, text)
        counts = term_vectors(
            self.settings.words(text), self.terms, self.settings.ngram_range
        )
        return _apply_tfidf_weights(documents.withColumn("_counts", counts), self.idf)

    def term_at(self, term_index: Column) -> Column:
        """Look up the term for a feature index."""
        return F.get(constant(self.terms, "array<string>"), term_index)

    def long_form(
        self, documents: DataFrame, vector_col: str, *keep_cols: str
    ) -> DataFrame:
        """Explode ``vector_col`` into one ``(term, term_index, weight)`` row per active entry."""
        return explode_non_null(
            documents, sparse_cells(F.col(vector_col)), "cell", *keep_cols
        ).select(
            *keep_cols,
            self.term_at(F.col("cell.index")).alias("term"),
            F.col("cell.index").alias("term_index"),
            F.col("cell.value").alias("weight"),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame."""
        return spark.createDataFrame(self.vocabulary)

    def save(self, release: Release) -> DataFrame:
        """Write the vocabulary, IDF and settings to ``release`` and return the stored vocabulary."""
        release.write_json("text_settings.json", asdict(self.settings))
        return release.write("vocabulary", self.table(release.spark).coalesce(1))

    @classmethod
    def load(cls, release: Release) -> "Vectorizer":
        """Load a vectorizer written by :meth:`save`."""
        raw_settings = release.read_json("text_settings.json")
        tuple_fields = {
            name: tuple(raw_settings[name]) for name in ("stop_words", "ngram_range")
        }
        return cls.from_table(
            release.read("vocabulary"), TermSettings(**raw_settings | tuple_fields)
        )


class SharedCounts:
    """Term counts computed in one pass and shared by vectorizers with the same text settings.

    Counts are checkpointed for the union of the vocabularies. In that feature space, each
    vectorizer is represented by an IDF vector that is 0 for terms outside its vocabulary.
    """

    def __init__(
        self, documents: DataFrame, text: str, vectorizers: Sequence[Vectorizer]
    ):
        shared_vocab = sorted(
            {term for vectorizer in vectorizers for term in vectorizer.terms}
        )
        self.width = len(shared_vocab)
        self._position = {term: index for index, term in enumerate(shared_vocab)}
        terms = vectorizers[0].settings.terms(text)
        self._counted = checkpoint(
            count_vectors(documents, terms, shared_vocab, "_counts").drop(text)
        )

    def positions(self, vectorizer: Vectorizer) -> list[int]:
        """Return the indices of the vectorizer's terms in the shared feature space."""
        return [self._position[term] for term in vectorizer.terms]

    def features(self, vectorizer: Vectorizer) -> DataFrame:
        """Return the documents with a ``features`` column weighted by the vectorizer's IDF."""
        idf = np.zeros(self.width)
        idf[self.positions(vectorizer)] = vectorizer.idf
        return _apply_tfidf_weights(self._counted, idf)


def _apply_tfidf_weights(counts_df: DataFrame, idf: np.ndarray) -> DataFrame:
    """Multiply ``_counts`` by the IDF and L2-normalize the result into ``features``."""
    weighted_df = multiply_vectors(counts_df, "_counts", idf, "_weighted")
    normalizer = Normalizer(p=2.0, inputCol="_weighted", outputCol="features")
    return normalizer.transform(weighted_df).drop("_counts", "_weighted")


def _assign_term_indices(terms: pa.Table) -> pa.Table:
    """Assign feature indices to the terms in code point order."""
    indices = pa.array(range(terms.num_rows), pa.int32())
    return terms.sort_by("term").add_column(1, "term_index", indices)
