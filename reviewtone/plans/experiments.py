"""Experiments that fit several models on the same hold-out split or folds and compare them."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import map_concurrently, run_concurrently
from reviewtone.functions.negation import NEGATORS
from reviewtone.models.dense import DenseModel, fit_on_pooled
from reviewtone.models.pair import unpivot_margins, with_model_margins
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.evaluation import (
    evaluate,
    is_correct_prediction,
    write_report,
)
from reviewtone.operators.fitting import FitSettings, TrainingSet
from reviewtone.operators.sampling import (
    SEED,
    SYNTHETIC_ROWS,
    append_synthetic,
    sample_negatives,
    assign_folds,
    assign_holdout_split,
)
from reviewtone.operators.terms import TermSettings
from reviewtone.operators.tfidf import SharedCounts, Vectorizer
from reviewtone.plans import inputs
from reviewtone.sources.storage import checkpoint, job_folder, materialize, publish
from reviewtone.sources.tables import read_table

_TRAIN_FILTER = "split = 'train'"
_TEST_FILTER = "split = 'test'"
_REPORTED_METRICS = ("accuracy", "f1", "roc_auc")


def tune_sparse_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary_sizes: tuple[int, ...] = (1000, 10_000),
    strengths: tuple[float, ...] = (1, 5, 25),
) -> DataFrame:
    """Grid search over vocabulary size and ``c``, and save the model with the best test AUC.

    The text is tokenized only twice: once for the vocabularies and once for the counts. Ties
    are broken by smaller vocabulary, then by stronger regularization.
    """
    reviews = _read_reviews_with_split(spark, data_dir)
    settings = replace(
        inputs.load_term_settings(spark, data_dir), max_features=max(vocabulary_sizes)
    )
    largest_vectorizer = Vectorizer.fit(
        reviews.where(_TRAIN_FILTER), "review", settings
    )
    counts = SharedCounts(reviews, "review", [largest_vectorizer])
    vectorizers = {
        size: largest_vectorizer.limited_to(size) for size in vocabulary_sizes
    }
    features = {
        size: counts.features(vectorizer) for size, vectorizer in vectorizers.items()
    }

    def build_train_set(size: int) -> TrainingSet:
        return TrainingSet(features[size].where(_TRAIN_FILTER), counts.width)

    train_sets = dict(zip(features, map_concurrently(spark, build_train_set, features)))
    grid = list(product(vocabulary_sizes, strengths))
    classifiers = map_concurrently(
        spark, lambda params: train_sets[params[0]].fit(FitSettings(c=params[1])), grid
    )
    trials = [
        _select_test_scores(
            classifier.score(features[size]),
            max_features=size,
            c=c,
            n_train=train_sets[size].size,
            n_features=vectorizers[size].size,
        )
        for (size, c), classifier in zip(grid, classifiers)
    ]
    results = checkpoint(_compare_trials(trials)).selectExpr(
        "max_features",
        "c",
        "n_train",
        "n_test",
        "bigint(n_features) AS n_features",
        *_REPORTED_METRICS,
    )

    best = results.orderBy(F.desc_nulls_last("roc_auc"), "max_features", "c").first()
    is_best = (F.col("max_features") == best.max_features) & (F.col("c") == best.c)
    vectorizer = vectorizers[best.max_features]
    best_classifier = classifiers[grid.index(best[:2])]
    weights = best_classifier.weights[counts.positions(vectorizer)]
    with publish(spark, job_folder(spark, output_dir, "tuning")) as release:
        cleaner = inputs.cleaner(spark, data_dir)
        SparseModel(
            vectorizer, replace(best_classifier, weights=weights), cleaner
        ).save(release)
        release.write_json("best.json", best.asDict())
        return release.write("trials", results.withColumn("best", is_best))


def cross_validate_sparse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Compute out-of-fold sparse model scores for all labelled reviews and report per-fold metrics.

    One pass over the text builds every fold's vocabulary, each excluding its held-out fold. A
    second pass computes the term counts for all folds.
    """
    fold = assign_folds(
        _read_labelled_ids(spark, data_dir), ["review_id"], n_folds, seed
    )
    reviews = _examples(spark, data_dir).withColumn("fold", fold)
    train_filters = [F.col("fold") != fold_index for fold_index in range(n_folds)]
    results = _fit_subsets(
        reviews, train_filters, inputs.load_term_settings(spark, data_dir)
    )
    out_of_fold_scores = [
        scored.where(~train_filter).select(
            "review_id", "fold", "label", "p_positive", "predicted"
        )
        for train_filter, (scored, _) in zip(train_filters, results)
    ]
    with publish(spark, job_folder(spark, output_dir, "cross-validation")) as release:
        predictions = release.write(
            "predictions", reduce(DataFrame.union, out_of_fold_scores)
        )
        write_report(predictions, ["fold"], release)
    return predictions


def learning_curve(
    spark: SparkSession, data_dir: str, *, tenths: tuple[int, ...] = (1, 2, 5, 10)
) -> DataFrame:
    """Fit the sparse model on increasing fractions of the training set to see if more labels help.

    The training subsets are nested, and every model is evaluated on the full hold-out set.
    """
    ids = _read_labelled_ids(spark, data_dir)
    split = assign_holdout_split(ids, ["review_id"])
    fold = assign_folds(ids.where(split == "train"), ["review_id"], 10, SEED + 1)
    reviews = _examples(spark, data_dir).withColumns({"split": split, "tenth": fold})
    train_filters = [
        F.expr(f"{_TRAIN_FILTER} AND tenth < {n_tenths}") for n_tenths in tenths
    ]
    results = _fit_subsets(
        reviews, train_filters, inputs.load_term_settings(spark, data_dir)
    )
    return _compare_trials(
        _select_test_scores(scored, share=n_tenths / 10, n_train=n_train)
        for n_tenths, (scored, n_train) in zip(tenths, results)
    )


def compare_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether cleaning, with or without negation marking, improves the sparse model."""
    reviews = _read_reviews_with_split(spark, data_dir)
    settings = inputs.load_term_settings(spark, data_dir)
    cleaner = inputs.cleaner(spark, data_dir).prepared()
    cleaners = {
        "raw": None,
        "plain": cleaner.plain_text,
        "negated": cleaner.negated_text,
    }

    def run_trial(variant: str) -> DataFrame:
        clean = cleaners[variant]
        preprocessed = (
            materialize(clean(reviews, "review", "review")) if clean else reviews
        )
        return _run_sparse_trial(preprocessed, settings, preparation=variant)

    return _compare_trials(map_concurrently(spark, run_trial, cleaners))


def compare_term_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how adding bigrams and dropping negators as stop words affect the sparse model.

    The variants are ``words``, the default ``pairs``, and ``pairs_with_negators``, which allows
    terms such as ``not good``.
    """
    reviews = _read_reviews_with_split(spark, data_dir)
    default_settings = inputs.load_term_settings(spark, data_dir)
    variants = {
        "words": replace(default_settings, ngram_range=(1, 1)),
        "pairs": default_settings,
        "pairs_with_negators": inputs.load_term_settings(
            spark, data_dir, keep=NEGATORS
        ),
    }
    return _compare_trials(
        map_concurrently(
            spark,
            lambda name: _run_sparse_trial(reviews, variants[name], terms=name),
            variants,
        )
    )


def compare_augmentation(
    spark: SparkSession, data_dir: str, *, count: int = SYNTHETIC_ROWS
) -> DataFrame:
    """Measure how adding synthetic complaints affects sparse model metrics on real reviews."""
    real_reviews = _read_reviews_with_split(spark, data_dir)
    complaints = sample_negatives(
        read_table(spark, data_dir, "complaint_templates"), count
    )
    reviews = append_synthetic(
        real_reviews, inputs.labelled(complaints).withColumn("split", F.lit("train"))
    )
    variants = {
        False: F.expr(f"{_TRAIN_FILTER} AND NOT synthetic"),
        True: F.expr(_TRAIN_FILTER),
    }
    results = _fit_subsets(
        reviews, list(variants.values()), inputs.load_term_settings(spark, data_dir)
    )
    return _compare_trials(
        _select_test_scores(scored, augmented=augmented, n_train=n_train)
        for augmented, (scored, n_train) in zip(variants, results)
    )


def compare_sparse_dense(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare models fitted on TF-IDF features and on the released embeddings, using one split."""
    reviews = _read_reviews_with_split(spark, data_dir)
    train_reviews = reviews.where(_TRAIN_FILTER)

    def fit_sparse() -> SparseModel:
        return SparseModel.fit(
            train_reviews, "review", inputs.load_term_settings(spark, data_dir)
        )

    def fit_dense() -> DenseModel:
        cleaner = inputs.load_cleaner(spark, data_dir, model_dir, "dense")
        vectors, idf = inputs.load_embeddings(spark, data_dir, model_dir)
        classifier = fit_on_pooled(cleaner.negated(train_reviews), vectors, idf)
        return DenseModel(vectors, idf, classifier, cleaner)

    *models, n_train = run_concurrently(
        spark, fit_sparse, fit_dense, train_reviews.count
    )
    margins = with_model_margins(reviews.where(_TEST_FILTER), *models)
    margins = margins.withColumn("differ", F.expr("(sparse > 0) != (dense > 0)"))
    scored = checkpoint(unpivot_margins(margins, "label", "differ"))
    exclusive_correct_counts = scored.groupBy("model").agg(
        F.count_if(F.col("differ") & is_correct_prediction()).alias("n_only_right")
    )
    trials = scored.select(
        "model", F.lit(n_train).alias("n_train"), "label", "p_positive"
    )
    return _compare_trials([trials]).join(exclusive_correct_counts, "model")


def _read_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.labelled(read_table(spark, data_dir, "reviews")).select("review_id")


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = inputs.labelled(inputs.reviews(spark, data_dir))
    return labelled.select("review_id", "review", "label", "target")


def _read_reviews_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled reviews and add the standard train/test ``split`` column."""
    split = assign_holdout_split(_read_labelled_ids(spark, data_dir), ["review_id"])
    return _examples(spark, data_dir).withColumn("split", split)


def _fit_subsets(
    reviews: DataFrame, train_filters: list[Column], settings: TermSettings
) -> list[tuple[DataFrame, int]]:
    """Fit a sparse model per subset; return each one's scores on all rows and training set size."""
    vectorizers = Vectorizer.fit_subsets(reviews, "review", settings, train_filters)
    counts = SharedCounts(reviews, "review", vectorizers)

    def fit_and_score(index: int) -> tuple[DataFrame, int]:
        features = counts.features(vectorizers[index])
        train_set = TrainingSet(features.where(train_filters[index]), counts.width)
        return train_set.fit().score(features), train_set.size

    return map_concurrently(
        reviews.sparkSession, fit_and_score, range(len(train_filters))
    )


def _run_sparse_trial(
    reviews: DataFrame, settings: TermSettings, **metadata: object
) -> DataFrame:
    """Fit a sparse model on the training split and return its test scores."""
    vectorizer = Vectorizer.fit(reviews.where(_TRAIN_FILTER), "review", settings)
    features = vectorizer.transform(reviews, "review")
    train_set = TrainingSet(features.where(_TRAIN_FILTER), vectorizer.size)
    return _select_test_scores(
        train_set.fit().score(features), **metadata, n_train=train_set.size
    )


def _select_test_scores(scored: DataFrame, **metadata: object) -> DataFrame:
    """Select the scored test rows and add the trial's ``metadata`` as literal columns."""
    metadata_cols = [F.lit(value).alias(name) for name, value in metadata.items()]
    return scored.where(_TEST_FILTER).select(*metadata_cols, "label", "p_positive")


def _compare_trials(trials: Iterable[DataFrame]) -> DataFrame:
    """Return one row per trial with its metadata and test metrics."""
    scored = reduce(DataFrame.union, trials).withColumn(
        "n_train", F.col("n_train").cast("long")
    )
    group_cols = scored.drop("label", "p_positive").columns
    return evaluate(scored, group_cols).selectExpr(
        *group_cols, "n AS n_test", *_REPORTED_METRICS
    )
