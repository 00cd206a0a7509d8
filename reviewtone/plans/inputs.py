"""Loaders for job inputs: a data directory's tables, word lists and released models.

Released models are loaded from the tables in ``data_dir`` unless a job is given a ``model_dir``,
which can be the output directory of any job that saves a model, or the model's subdirectory within
it. For a model store with multiple releases, the live release is used.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import run_concurrently
from reviewtone.functions.labels import binarize, is_labelled
from reviewtone.models.dense import DenseModel
from reviewtone.models.sparse import SparseModel
from reviewtone.models.store import ModelStore
from reviewtone.operators.classifier import Classifier
from reviewtone.operators.cleaning import Cleaner, collect_stop_words
from reviewtone.operators.evaluation import select_valid_scores
from reviewtone.operators.feed import once_per_message
from reviewtone.operators.frames import digest, ensure_min_partitions
from reviewtone.operators.phrases import NeighbourCounts, join_phrases
from reviewtone.operators.terms import TermSettings
from reviewtone.operators.tfidf import Vectorizer
from reviewtone.sources.review_csv import vet_files, vet_uploads
from reviewtone.sources.storage import Release, exists, latest_release, materialize
from reviewtone.sources.tables import SCHEMAS, read_table
from reviewtone.sources.word_lists import WORD_LISTS, read_word_list

log = logging.getLogger(__name__)

# The table whose presence indicates that a release contains a model of the given kind.
_MARKER_TABLE_BY_KIND = {"sparse": "vocabulary", "dense": "word_vectors"}


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with enough partitions to process text on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "reviews"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed, including duplicates, with enough partitions to process text on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "review_feed"))


def uploads(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    keep_headers: bool = False,
) -> DataFrame:
    """Read and validate CSV records from ``csv_path`` if given, otherwise from ``review_files``."""
    if csv_path:
        return vet_files(spark, csv_path, keep_headers)
    return vet_uploads(
        ensure_min_partitions(read_table(spark, data_dir, "review_files")), keep_headers
    )


def read_templates(spark: SparkSession, data_dir: str, n_wanted: int) -> DataFrame:
    """Read the synthetic complaint templates; the table is not required if ``n_wanted`` is 0."""
    if not n_wanted:
        return spark.createDataFrame([], SCHEMAS["complaint_templates"])
    return read_table(spark, data_dir, "complaint_templates")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated rows of the score log."""
    return select_valid_scores(read_table(spark, data_dir, "score_log"))


def labelled(corpus: DataFrame) -> DataFrame:
    """Keep rows whose ``sentiment`` is a known class and derive ``label`` and ``target``."""
    sentiment = F.col("sentiment")
    return corpus.where(is_labelled(sentiment)).withColumns(
        {"label": sentiment, "target": binarize(sentiment)}
    )


def cleaner(spark: SparkSession, data_dir: str | None) -> Cleaner:
    """Build a cleaner from the stop words and noun lexicon in ``data_dir`` or the built-in ones."""
    return Cleaner.from_word_lists(
        *(read_word_list(spark, data_dir, name) for name in WORD_LISTS)
    )


def corpus_digest(spark: SparkSession, data_dir: str, *settings: object) -> str:
    """Return a short digest of the training inputs: reviews, word lists and ``settings``."""
    word_lists = [read_word_list(spark, data_dir, name) for name in WORD_LISTS]
    return digest(read_table(spark, data_dir, "reviews"), *word_lists, *settings)


def negated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and add the negation-marked ``tokens`` used by the dense model."""
    return cleaner(spark, data_dir).negated(reviews(spark, data_dir))


def materialize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize ``(review_id, sentiment, tokens)`` from :func:`negated_reviews` for reuse."""
    return materialize(
        negated_reviews(spark, data_dir).select("review_id", "sentiment", "tokens")
    )


def materialize_phrase_tokens(
    spark: SparkSession, data_dir: str
) -> tuple[Cleaner, DataFrame]:
    """Return a phrase-merging cleaner and :func:`materialize_tokens` output with phrases merged."""
    documents = materialize_tokens(spark, data_dir)
    phrases = materialize(NeighbourCounts(documents).phrases())
    merged = materialize(join_phrases(documents, phrases).drop("n_merged"))
    return replace(cleaner(spark, data_dir), phrases=phrases), merged


def materialize_message_tokens(
    spark: SparkSession, data_dir: str, cleaner: Cleaner
) -> DataFrame:
    """Materialize the cleaned ``(message_id, tokens)`` of each distinct message for reuse.

    Messages are deduplicated first because raw text is far smaller to shuffle than its tokens.
    """
    deduplicated = once_per_message(
        read_messages(spark, data_dir).select("message_id", "review")
    )
    return materialize(cleaner.negated(deduplicated).select("message_id", "tokens"))


def load_term_settings(
    spark: SparkSession,
    data_dir: str | None,
    settings: TermSettings = TermSettings(),
    keep: Sequence[str] = (),
) -> TermSettings:
    """Return ``settings`` plus the ``vectorizer`` stop words in ``data_dir``, except ``keep``."""
    stop_words = collect_stop_words(
        read_word_list(spark, data_dir, "stop_words"), "vectorizer", keep
    )
    return replace(settings, stop_words=(*settings.stop_words, *stop_words))


def fit_corpus_vectorizer(spark: SparkSession, data_dir: str) -> Vectorizer:
    """Fit a vectorizer on the raw text of all reviews."""
    return Vectorizer.fit(
        reviews(spark, data_dir), "review", load_term_settings(spark, data_dir)
    )


def load_vectorizer(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Vectorizer:
    """Load the released sparse model's vectorizer."""
    source = _resolve_model_source(spark, data_dir, model_dir, "sparse")
    if isinstance(source, Release):
        return Vectorizer.load(source)
    vocabulary = read_table(spark, source, "saved_vocabulary")
    return Vectorizer.from_table(vocabulary, load_term_settings(spark, source))


def load_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the released word vectors and their IDF table, which is empty if none was saved."""
    source = _resolve_model_source(spark, data_dir, model_dir, "dense")
    vectors_path, idf_path = (
        (
            f"{source.path}/{name}"
            if isinstance(source, Release)
            else f"{source}/{name}.parquet"
        )
        for name in ("word_vectors", "word_idf")
    )
    if not (idf_paths := [idf_path] if exists(spark, idf_path) else []):
        log.warning(
            "the vectors in %s have no IDF, so all words weigh the same", vectors_path
        )
    return (
        spark.read.schema(SCHEMAS["word_vectors"]).parquet(vectors_path),
        spark.read.schema(SCHEMAS["word_idf"]).parquet(*idf_paths),
    )


def load_dense_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Classifier | None:
    """Load the classifier for the released word vectors, or return ``None`` if there is none."""
    source = _resolve_model_source(spark, data_dir, model_dir, "dense")
    if isinstance(source, Release):
        return Classifier.load(source) if source.has("classifier") else None
    has_classifiers = exists(spark, f"{source}/saved_classifiers.parquet")
    return _load_classifier(spark, source, "dense") if has_classifiers else None


def load_cleaner(
    spark: SparkSession, data_dir: str, model_dir: str | None, kind: str
) -> Cleaner:
    """Load the cleaner for the released ``sparse`` or ``dense`` model."""
    source = _resolve_model_source(spark, data_dir, model_dir, kind)
    if isinstance(source, Release):
        return (
            Cleaner.load(source) if source.has("cleaner") else cleaner(spark, data_dir)
        )
    return cleaner(spark, source)


def load_sparse_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> SparseModel:
    """Load the released sparse model."""
    source = _resolve_model_source(spark, data_dir, model_dir, "sparse")
    if isinstance(source, Release):
        return SparseModel.load(source)
    components = run_concurrently(
        spark,
        lambda: load_vectorizer(spark, source),
        lambda: _load_classifier(spark, source, "sparse"),
        lambda: cleaner(spark, source).prepared(),
    )
    return SparseModel(*components)


def saved_dense_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DenseModel:
    """Load the released dense model."""
    source = _resolve_model_source(spark, data_dir, model_dir, "dense")
    if isinstance(source, Release):
        return DenseModel.load(source)
    classifier = _load_classifier(spark, source, "dense")
    return DenseModel(
        *load_embeddings(spark, source), classifier, cleaner(spark, source)
    )


def load_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[SparseModel, DenseModel]:
    """Load both released models. If ``model_dir`` has only one, use ``data_dir`` for the other."""
    found_kinds = [
        kind
        for kind in _MARKER_TABLE_BY_KIND
        if model_dir and _find_model(spark, model_dir, kind)
    ]
    dir_by_kind = dict.fromkeys(found_kinds or _MARKER_TABLE_BY_KIND, model_dir)
    sparse = load_sparse_model(spark, data_dir, dir_by_kind.get("sparse"))
    dense = saved_dense_model(spark, data_dir, dir_by_kind.get("dense"))
    return sparse, dense if model_dir else replace(dense, cleaner=sparse.cleaner)


def _resolve_model_source(
    spark: SparkSession, data_dir: str, model_dir: str | None, kind: str
) -> Release | str:
    """Return the release containing the model, or the directory that stores it as input tables."""
    source = _find_model(spark, model_dir, kind) if model_dir else data_dir
    if source is None:
        raise FileNotFoundError(f"no {kind} model has been published in {model_dir}")
    return source


def _find_model(spark: SparkSession, model_dir: str, kind: str) -> Release | str | None:
    latest = [
        latest_release(spark, path) for path in (model_dir, f"{model_dir}/{kind}_model")
    ]
    for release in filter(None, [ModelStore(spark, model_dir).live(), *latest]):
        if release.has(f"{kind}_model"):
            return release.part(f"{kind}_model")
        if release.has("saved_classifiers.parquet"):
            return release.path
        if release.has(_MARKER_TABLE_BY_KIND[kind]):
            return release
    return None


def _load_classifier(spark: SparkSession, data_dir: str, name: str) -> Classifier:
    classifiers = read_table(spark, data_dir, "saved_classifiers")
    return Classifier.from_table(classifiers.where(F.col("model_name") == name))
