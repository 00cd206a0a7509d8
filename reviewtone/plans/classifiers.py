"""Jobs that fit only the classifier and return its coefficients."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reviewtone.models.dense import DenseModel, fit_on_pooled
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.classifier import Classifier
from reviewtone.operators.fitting import FitSettings, FitProgress, TrainingSet
from reviewtone.operators.frames import digest, literal_table
from reviewtone.plans import inputs
from reviewtone.sources.storage import job_folder, publish, find_matching_release
from reviewtone.sources.tables import read_table


def fit_sparse_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fitting: FitSettings = FitSettings(),
) -> DataFrame:
    """Fit a classifier on the corpus's TF-IDF features and return each term's signed coefficient."""
    examples = inputs.labelled(inputs.reviews(spark, data_dir))
    vectorizer = inputs.fit_corpus_vectorizer(spark, data_dir)
    model = SparseModel.fit_weights(examples, "review", vectorizer, fitting)
    with publish(spark, job_folder(spark, output_dir, "sparse-classifier")) as release:
        replace(model, cleaner=inputs.cleaner(spark, data_dir)).save(release)
    return model.term_weights(spark)


def fit_dense_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    fitting: FitSettings = FitSettings(),
) -> DataFrame:
    """Fit a classifier on review vectors pooled from the released embeddings, which stay frozen."""
    vectors, idf = inputs.load_embeddings(spark, data_dir, model_dir)
    cleaner = inputs.load_cleaner(spark, data_dir, model_dir, "dense")
    examples = inputs.labelled(cleaner.negated(inputs.reviews(spark, data_dir)))
    classifier = fit_on_pooled(examples, vectors, idf, fitting)
    with publish(spark, job_folder(spark, output_dir, "dense-classifier")) as release:
        DenseModel(vectors, idf, classifier, cleaner).save(release)
    return literal_table(spark, **classifier.columns("dimension"))


def resume_classifier_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    fitting: FitSettings = FitSettings(),
    record_every: int = 25,
) -> DataFrame:
    """Refit the released sparse classifier on the current corpus, warm-starting from its weights.

    A full model checkpoint is published every ``record_every`` iterations, and the final one also
    includes the original weights. Rerunning with the same ``output_dir`` resumes from the latest
    checkpoint. If the reviews, features or settings have changed, a new refit starts instead.
    """
    base_model = inputs.load_sparse_model(spark, data_dir, model_dir)
    folder = job_folder(spark, output_dir, "refit")
    progress = FitProgress(base_model.classifier)
    reviews = read_table(spark, data_dir, "reviews")
    fingerprint = output_dir and digest(
        reviews, base_model.vectorizer, base_model.cleaner, fitting
    )
    if checkpoint := find_matching_release(spark, folder, fingerprint):
        progress = FitProgress(
            Classifier.load(checkpoint), **checkpoint.read_json("progress.json")
        )

    if not progress.finished:
        examples = base_model.features(inputs.labelled(inputs.reviews(spark, data_dir)))
        training_set = TrainingSet(examples, base_model.vectorizer.size)
        for progress in training_set.fit_in_legs(progress, fitting, record_every):
            with publish(spark, folder, basis=fingerprint) as release:
                replace(base_model, classifier=progress.classifier).save(release)
                if progress.finished:
                    base_model.classifier.save(release, "previous_classifier")
                metadata = {
                    "iterations": progress.iterations,
                    "finished": progress.finished,
                }
                release.write_json("progress.json", metadata)
    refitted_model = replace(base_model, classifier=progress.classifier)
    return refitted_model.term_weights(spark, base_model.classifier).drop("term")
