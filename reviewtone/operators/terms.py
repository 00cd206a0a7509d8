"""Term extraction (unigrams and bigrams) and frequency counts for the sparse model."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.arrays import count_elements
from reviewtone.functions.tokens import drop_words, ngrams, word_tokens
from reviewtone.operators.frames import explode_non_null


@dataclass(frozen=True)
class TermSettings:
    """Settings for term extraction and vocabulary selection."""

    stop_words: tuple[str, ...] = ()
    ngram_range: tuple[int, int] = (1, 2)
    min_df: int = 2
    max_df: float = 0.95
    max_features: int = 10_000

    def words(self, text: str) -> Column:
        """Tokenize the ``text`` column and remove stop words."""
        return drop_words(word_tokens(F.col(text)), self.stop_words)

    def terms(self, text: str) -> Column:
        """Extract n-grams from the ``text`` column. They can span stop words, which are removed first."""
        return _terms_expression(self, text)

    def frequency_status(self, doc_freq: Column, n_documents: Column | int) -> Column:
        """Classify a document frequency as ``rare``, ``common`` or ``kept`` (bounds inclusive)."""
        return (
            F.when(doc_freq < self.min_df, "rare")
            .when(doc_freq > self.max_df * n_documents, "common")
            .otherwise("kept")
        )


@lru_cache(maxsize=16)
def _terms_expression(settings: TermSettings, text: str) -> Column:
    """Build the n-gram expression. Cached, as it is reused and costs several JVM calls per stop word."""
    return ngrams(settings.words(text), settings.ngram_range)


def count_terms(documents: DataFrame, terms: Column, *keep_cols: str) -> DataFrame:
    """Return one row per document and distinct term with its count ``tf``, without a shuffle."""
    term_counts = explode_non_null(
        documents, count_elements(terms), "counted", *keep_cols
    )
    return term_counts.selectExpr(*keep_cols, "counted.item AS term", "counted.n AS tf")


def partial_term_frequencies(
    documents: DataFrame, terms: Column, *keep_cols: str
) -> DataFrame:
    """Return ``(term, df, cf)`` rows that sum to each term's document and corpus frequency.

    Each occurrence adds 1 to ``cf``, and each distinct term of a document adds 1 to ``df``. Both
    are plain sums, so they are aggregated map-side and document ids need not be shuffled.
    """
    with_terms = documents.select(*keep_cols, terms.alias("terms")).withColumn(
        "n_terms", F.size("terms")
    )
    exploded = with_terms.selectExpr(
        *keep_cols,
        "n_terms",
        "posexplode_outer(concat(terms, array_distinct(terms))) AS (at, term)",
    )
    return exploded.where("term IS NOT NULL").selectExpr(
        *keep_cols, "term", "int(at >= n_terms) AS df", "int(at < n_terms) AS cf"
    )


def term_frequencies(documents: DataFrame, terms: Column) -> DataFrame:
    """Compute each term's document frequency ``df`` and corpus frequency ``cf``."""
    return sum_frequencies(partial_term_frequencies(documents, terms))


def sum_frequencies(partials: DataFrame) -> DataFrame:
    """Sum partial ``(term, df, cf)`` rows by term."""
    return partials.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("cf").alias("cf")
    )


def document_frequencies(documents: DataFrame, terms: Column) -> DataFrame:
    """Count the documents containing each term, returning ``(term, df)``."""
    doc_terms = explode_non_null(documents, F.array_distinct(terms), "term")
    return doc_terms.groupBy("term").agg(F.count("*").alias("df"))


def word_counts(documents: DataFrame, tokens: Column | str = "tokens") -> DataFrame:
    """Count the occurrences of each token, returning ``(word, n)``."""
    return (
        explode_non_null(documents, tokens, "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def smooth_idf(doc_freq: Column, n_documents: Column | int) -> Column:
    """Compute IDF with add-one smoothing, ``ln((1 + N) / (1 + df)) + 1``, which is never 0."""
    return F.log((1 + n_documents) / (1 + doc_freq)) + 1
