"""Jobs that compute the sparse model's term counts, vocabulary and TF-IDF features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.arrays import total
from reviewtone.functions.negation import NEGATORS
from reviewtone.functions.tokens import ngrams
from reviewtone.functions.vectors import sparse_cells, stored_values
from reviewtone.operators.feed import current_texts, once_per_message, without_versions
from reviewtone.operators.frames import ensure_min_partitions
from reviewtone.operators.mllib import count_vectors
from reviewtone.operators.terms import (
    count_terms,
    sum_frequencies,
    term_frequencies,
    partial_term_frequencies,
)
from reviewtone.operators.tfidf import Vectorizer
from reviewtone.plans import inputs
from reviewtone.sources.storage import job_folder, latest_release, materialize, publish
from reviewtone.sources.tables import read_table


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each raw review, using the sparse model's tokenization."""
    terms = inputs.load_term_settings(spark, data_dir).terms("review")
    return count_terms(inputs.reviews(spark, data_dir), terms, "review_id")


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's frequencies and flag terms too rare or too common for a vocabulary."""
    settings = inputs.load_term_settings(spark, data_dir)
    frequencies = term_frequencies(
        inputs.reviews(spark, data_dir), settings.terms("review")
    )
    n_reviews = read_table(spark, data_dir, "reviews").count()
    return frequencies.withColumn(
        "status", settings.frequency_status(F.col("df"), n_reviews)
    )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of the most frequent unigrams and bigrams with their IDF."""
    vectorizer = inputs.fit_corpus_vectorizer(spark, data_dir)
    with publish(spark, job_folder(spark, output_dir, "vocabulary")) as release:
        return vectorizer.save(release)


def tfidf_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one labelled TF-IDF vector per review, and return the matrix in long format."""
    vectorizer = inputs.fit_corpus_vectorizer(spark, data_dir)
    features_df = vectorizer.transform(inputs.reviews(spark, data_dir), "review")
    with publish(spark, job_folder(spark, output_dir, "tfidf")) as release:
        vectorizer.save(release)
        stored_df = release.write(
            "features", features_df.select("review_id", "sentiment", "features")
        )
    return vectorizer.long_form(stored_df, "features", "review_id")


def tfidf_saved_vocabulary(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF features for new reviews with the released vocabulary, without refitting."""
    vectorizer = inputs.load_vectorizer(spark, data_dir, model_dir)
    cleaner = inputs.load_cleaner(spark, data_dir, model_dir, "sparse")
    cleaned = cleaner.text(inputs.read_messages(spark, data_dir))
    features_df = vectorizer.transform(cleaned, "cleaned").select(
        "message_id", "features"
    )
    return vectorizer.long_form(once_per_message(features_df), "features", "message_id")


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and sparsity of the corpus TF-IDF matrix, to help size training jobs."""
    vectorizer = inputs.fit_corpus_vectorizer(spark, data_dir)
    features_df = vectorizer.transform(inputs.reviews(spark, data_dir), "review")
    return features_df.select(
        F.size(stored_values(F.col("features"))).alias("filled")
    ).selectExpr(
        "count(*) AS n_rows",
        f"bigint({vectorizer.size}) AS n_features",
        "coalesce(sum(filled), 0) AS n_nonzero",
        "count_if(filled = 0) AS n_zero_rows",
        "bigint(coalesce(max(filled), 0)) AS max_nonzero",
        f"try_divide(sum(filled), double(count(*)) * {vectorizer.size}) AS density",
    )


def negation_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per class, negation bigrams such as ``not good`` that stop word removal drops."""
    words = inputs.load_term_settings(spark, data_dir, keep=NEGATORS).words("review")
    negated_bigrams = F.filter(
        ngrams(words, (2, 2)),
        lambda bigram: F.substring_index(bigram, " ", 1).isin(*NEGATORS),
    )
    partial_counts = partial_term_frequencies(
        inputs.labelled(inputs.reviews(spark, data_dir)), negated_bigrams, "target"
    )
    counts = partial_counts.groupBy("term").agg(
        F.expr("sum(df * target) AS n_positive"),
        F.expr("sum(df * (1 - target)) AS n_negative"),
        F.sum("cf").alias("cf"),
    )
    return counts.where("n_positive + n_negative >= 2")


def vocabulary_drift(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare a refitted vocabulary with the released one to show what retraining would change."""
    saved_vectorizer = inputs.load_vectorizer(spark, data_dir, model_dir)
    settings = saved_vectorizer.settings
    saved_vocab = saved_vectorizer.table(spark).selectExpr("term", "idf AS saved_idf")

    # Count once for both vocabularies. Most terms are too rare for either, so filter them out
    # before materializing.
    frequencies = materialize(
        term_frequencies(inputs.reviews(spark, data_dir), settings.terms("review"))
        .join(saved_vocab, "term", "left")
        .where(f"df >= {settings.min_df} OR saved_idf IS NOT NULL")
    )
    n_reviews = read_table(spark, data_dir, "reviews").count()
    fresh_vocab = Vectorizer.from_frequencies(frequencies, n_reviews, settings).table(
        spark
    )
    saved_vocab_stats = saved_vocab.join(
        frequencies.where("saved_idf IS NOT NULL").select("term", "df"), "term", "left"
    )
    comparison = saved_vocab_stats.join(
        fresh_vocab.selectExpr("term", "idf AS fresh_idf", "df AS fresh_df"),
        "term",
        "full",
    )
    return comparison.selectExpr(
        "term",
        """CASE WHEN saved_idf IS NULL THEN 'added' WHEN fresh_idf IS NULL THEN 'dropped'
                ELSE 'kept' END AS status""",
        "saved_idf",
        "fresh_idf",
        "coalesce(df, fresh_df, 0) AS df",
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report the released vocabulary's daily coverage of incoming text."""
    vectorizer = inputs.load_vectorizer(spark, data_dir, model_dir)
    cleaner = inputs.load_cleaner(spark, data_dir, model_dir, "sparse")
    cleaned = cleaner.text(inputs.read_messages(spark, data_dir))
    terms_df = cleaned.withColumn("terms", vectorizer.settings.terms("cleaned"))
    known_bigrams = F.filter(
        sparse_cells(F.col("known")),
        lambda entry: vectorizer.term_at(entry["index"]).contains(" "),
    )
    message_counts = count_vectors(
        terms_df, F.col("terms"), vectorizer.terms, "known"
    ).select(
        "message_id",
        F.col("received_at").cast("date").alias("day"),
        F.size("terms").alias("terms"),
        F.size(F.filter("terms", lambda term: term.contains(" "))).alias("pairs"),
        total(stored_values(F.col("known"))).cast("long").alias("known_terms"),
        total(known_bigrams["value"]).cast("long").alias("known_pairs"),
    )
    return (
        once_per_message(message_counts)
        .groupBy("day")
        .agg(
            F.count("*").alias("n_messages"),
            F.expr("sum(terms - pairs) AS n_words"),
            F.expr("sum(known_terms - known_pairs) AS n_known_words"),
            F.sum("pairs").alias("n_pairs"),
            F.sum("known_pairs").alias("n_known_pairs"),
            F.expr("count_if(known_terms = 0) AS n_uncovered"),
        )
    )


def refresh_term_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored term frequencies for new and edited reviews.

    The first run counts all of ``reviews``. After that only changed texts are tokenized: counts
    are added for new texts and subtracted for replaced ones. The frequencies are published
    atomically with the applied edits, so replaying a feed is idempotent.
    """
    terms = inputs.load_term_settings(spark, data_dir).terms("review")
    base_reviews = read_table(spark, data_dir, "reviews").select("review_id", "review")
    state_dir = job_folder(spark, output_dir, "term-stats")
    state = latest_release(spark, state_dir)
    if state is None:
        with publish(spark, state_dir) as state:
            state.write(
                "frequencies",
                term_frequencies(ensure_min_partitions(base_reviews), terms),
            )
    edits = (
        state.read("edits")
        if state.has("edits")
        else without_versions(base_reviews.limit(0))
    )

    applied_edits = edits.selectExpr("review_id", "version AS held", "review AS old")
    changes = materialize(
        current_texts(read_table(spark, data_dir, "review_feed"))
        .join(applied_edits, "review_id", "left")
        .where("held IS NULL OR version > held")
    )
    replaced_reviews = ensure_min_partitions(base_reviews).join(
        changes.where("held IS NULL"), "review_id", "left_semi"
    )
    signed_reviews = (
        ensure_min_partitions(changes)
        .selectExpr("stack(2, review, 1, old, -1) AS (review, sign)")
        .union(replaced_reviews.selectExpr("review", "-1"))
    )
    deltas = partial_term_frequencies(signed_reviews, terms, "sign").selectExpr(
        "term", "df * sign", "cf * sign"
    )
    frequencies = sum_frequencies(state.read("frequencies").union(deltas)).where(
        "df > 0"
    )
    unchanged_edits = edits.join(changes, "review_id", "left_anti")
    with publish(spark, state_dir) as release:
        release.write("edits", unchanged_edits.unionByName(changes.drop("held", "old")))
        return release.write("frequencies", frequencies)
