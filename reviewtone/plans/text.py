"""Jobs for each stage of text cleaning, and reports on the effects of negation marking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions import negation, text
from reviewtone.functions.tokens import drop_words, join_tokens, split_tokens
from reviewtone.operators.cleaning import collect_stop_words
from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.lemmas import inflected_forms, lemmatize
from reviewtone.operators.terms import word_counts
from reviewtone.plans import inputs
from reviewtone.sources.storage import job_folder, publish
from reviewtone.sources.tables import read_table


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tags and URLs from reviews, counting both, and normalize case and whitespace."""
    raw = text.null_to_empty(F.col("review"))
    lowered = F.col("lowered")
    reviews = inputs.reviews(spark, data_dir)
    return reviews.withColumn("lowered", text.lowercase(text.strip_tags(raw))).select(
        "review_id",
        text.collapse_whitespace(text.strip_urls(lowered)).alias("stripped"),
        text.count_tags(raw).alias("n_tags"),
        text.count_urls(lowered).alias("n_urls"),
    )


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand contractions in the stripped text so that negators become separate tokens."""
    expanded = text.normalize(F.col("review")).alias("expanded")
    return inputs.reviews(spark, data_dir).select("review_id", expanded)


def mark_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the words in the scope of a negation with ``NOT_`` and count them."""
    marked = negation.mark_negation(text.normalize(F.col("review"))).alias("marked")
    reviews = inputs.reviews(spark, data_dir).select("review_id", marked)
    return reviews.withColumn(
        "n_marked", negation.count_negated_tokens(F.col("marked"))
    )


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize reviews into alphabetic words and remove stop words, except for negators."""
    stop_words = collect_stop_words(
        read_table(spark, data_dir, "stop_words"), "cleaner", negation.NEGATORS
    )
    words = split_tokens(text.keep_letters(text.normalize(F.col("review"))))
    return (
        inputs.reviews(spark, data_dir)
        .withColumn("words", words)
        .withColumn("tokens", drop_words(F.col("words"), stop_words))
        .selectExpr(
            "review_id", "tokens", "bigint(size(words) - size(tokens)) AS n_dropped"
        )
    )


def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every content word in the corpus with its noun lemma and its count."""
    token_counts = word_counts(content_tokens(spark, data_dir)).toDF("token", "n")
    forms = inflected_forms(
        read_table(spark, data_dir, "noun_lemmas"),
        read_table(spark, data_dir, "irregular_nouns"),
    )
    return lemmatize(token_counts, forms).select("token", "lemma", "n")


def clean_plain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus with both the raw text and the cleaned text for the sparse model."""
    cleaned = inputs.cleaner(spark, data_dir).plain(inputs.reviews(spark, data_dir))
    return _write_cleaned_reviews(cleaned, job_folder(spark, output_dir, "clean-plain"))


def clean_negated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus with both the raw text and the negation-marked text for the dense model."""
    cleaned = inputs.negated_reviews(spark, data_dir)
    return _write_cleaned_reviews(
        cleaned, job_folder(spark, output_dir, "clean-negated")
    )


def fuse_not_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``not bad`` into one token and count matches, which are rare after negation marking."""
    reviews = inputs.cleaner(spark, data_dir).negated_text(
        inputs.reviews(spark, data_dir)
    )
    return reviews.select(
        "review_id",
        text.merge_phrase(F.col("cleaned"), "not bad").alias("fused"),
        F.regexp_count("cleaned", F.lit("not bad")).cast("long").alias("n_fused"),
    )


def negation_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negation scope lengths by negator and terminator, to evaluate the negation rule."""
    scopes = negation.extract_negation_scopes(text.normalize(F.col("review")))
    return (
        explode_non_null(inputs.reviews(spark, data_dir), scopes, "scope")
        .groupBy("scope.negator", "scope.ended_by")
        .agg(
            F.count("*").alias("n_scopes"),
            F.sum("scope.length").alias("n_marked"),
            F.max("scope.length").cast("long").alias("max_marked"),
        )
    )


def negated_word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of positive reviews for each word's plain and negated forms."""
    reviews = inputs.labelled(inputs.negated_reviews(spark, data_dir))
    occurrences = explode_non_null(
        reviews, F.array_distinct("tokens"), "token", "target"
    ).selectExpr(
        "if(startswith(token, '_'), substr(token, 2), token) AS word",
        "if(startswith(token, '_'), NULL, target) AS plain",
        "if(startswith(token, '_'), target, NULL) AS negated",
    )
    word_stats = occurrences.groupBy("word").agg(
        F.count("plain").alias("n_plain"),
        F.count("negated").alias("n_negated"),
        F.avg("plain").alias("plain_share"),
        F.avg("negated").alias("negated_share"),
    )
    return word_stats.where("n_plain > 0 AND n_negated > 0")


def _write_cleaned_reviews(reviews: DataFrame, job_dir: str) -> DataFrame:
    columns = {
        "cleaned": join_tokens(F.col("tokens")),
        "n_tokens": F.size("tokens").cast("long"),
    }
    with publish(reviews.sparkSession, job_dir) as release:
        stored_df = release.write("corpus", reviews.withColumns(columns).drop("tokens"))
    return stored_df.select("review_id", *columns)
