import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from reviewtone.models import dense
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.classifier import Classifier
from reviewtone.operators.fitting import FitSettings, TrainingSet
from reviewtone.operators.frames import literal_table
from reviewtone.operators.online import Evidence
from reviewtone.operators.terms import TermSettings
from reviewtone.plans import classifiers
from reviewtone.plans.shared_sql import LABELLED, REVIEWS
from reviewtone.sources.storage import current_release, list_releases
from tests import brute_force
from tests.brute_force import cleaned_texts, read_rows


def labelled_texts(data_dir, cleaner):
    texts = cleaned_texts(data_dir, f"{REVIEWS} WHERE {LABELLED}", cleaner)
    labels = {
        row["review_id"]: row["sentiment"] for row in read_rows(data_dir, "reviews")
    }
    return list(texts.values()), brute_force.encode_labels(
        [labels[key] for key in texts]
    )


def assert_matches_reference_optimum(rows, features, y):
    fitted = np.array([row.weight for row in sorted(rows)])
    solutions = fitted, brute_force.fit_logistic_regression(features, y)
    loss, optimal_loss = (
        brute_force.logistic_objective(features, y, weights) for weights in solutions
    )
    assert loss < 1.00001 * optimal_loss
    np.testing.assert_allclose(
        *(brute_force.probabilities(features, w) for w in solutions), atol=2e-3
    )


def examples(spark, features, y):
    df = literal_table(spark, features=list(features), target=y)
    return df.withColumn("features", array_to_vector("features"))


def test_sparse_fit_converges_and_reloads(spark, data_dir, output_dir):
    rows = sorted(
        classifiers.fit_sparse_classifier(spark, data_dir, output_dir).collect()
    )
    reviews = read_rows(data_dir, "reviews")
    tfidf = brute_force.Tfidf(data_dir, [row["review"] for row in reviews])
    labelled = brute_force.labelled_reviews(data_dir)
    assert {row.term: row.term_index for row in rows} == {
        "(intercept)": -1
    } | tfidf.index
    y = brute_force.encode_labels([row["sentiment"] for row in labelled])
    assert_matches_reference_optimum(
        rows, tfidf.matrix([row["review"] for row in labelled]), y
    )
    loaded = SparseModel.load(current_release(spark, output_dir))
    assert loaded.term_weights(spark).collect() == rows


def test_dense_fit_converges_and_reloads(spark, data_dir, output_dir):
    rows = sorted(
        classifiers.fit_dense_classifier(spark, data_dir, output_dir).collect()
    )
    texts, y = labelled_texts(data_dir, "negated")
    assert [row.dimension for row in rows] == list(range(-1, 200))
    assert_matches_reference_optimum(
        rows, brute_force.pool_with_saved_embeddings(data_dir, texts), y
    )
    loaded = Classifier.load(current_release(spark, output_dir))
    assert [loaded.intercept, *loaded.weights] == [row.weight for row in rows]


def test_interrupted_refit_resumes_from_checkpoint(
    spark, data_dir, output_dir, monkeypatch
):
    original_fit = TrainingSet.fit_in_legs

    def fail_after_first_checkpoint(*args):
        yield next(original_fit(*args))
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(TrainingSet, "fit_in_legs", fail_after_first_checkpoint)
        classifiers.resume_classifier_fit(spark, data_dir, output_dir, record_every=2)
    rows = sorted(
        classifiers.resume_classifier_fit(spark, data_dir, output_dir).collect()
    )

    progress = [
        release.read_json("progress.json")
        for release in list_releases(spark, output_dir)
    ]
    assert progress[0] == {"iterations": 2, "finished": False}
    assert progress[-1]["finished"] and progress[-1]["iterations"] > 2
    texts, y = labelled_texts(data_dir, "plain")
    assert_matches_reference_optimum(
        rows, brute_force.load_tfidf(data_dir).matrix(texts), y
    )
    saved = {
        row["model_name"]: row for row in read_rows(data_dir, "saved_classifiers")
    }["sparse"]
    assert [row.saved_weight for row in rows] == [saved["intercept"], *saved["weights"]]

    assert (
        sorted(classifiers.resume_classifier_fit(spark, data_dir, output_dir).collect())
        == rows
    )
    assert len(list_releases(spark, output_dir)) == len(progress)


def test_refit_warm_starts_from_saved_weights(spark, odd_dir, make_data):
    texts, y = labelled_texts(odd_dir, "plain")
    optimum = brute_force.fit_logistic_regression(
        brute_force.load_tfidf(odd_dir).matrix(texts), y
    )
    data_dir = make_data(
        saved_classifiers=[("sparse", optimum[0], optimum[1:].tolist())]
    )
    df = classifiers.resume_classifier_fit(
        spark, data_dir, fitting=FitSettings(max_iter=1)
    )
    np.testing.assert_allclose(
        [row.weight for row in sorted(df.collect())], optimum, atol=1e-4
    )


@pytest.mark.parametrize(
    "job",
    [
        classifiers.fit_sparse_classifier,
        classifiers.fit_dense_classifier,
        classifiers.resume_classifier_fit,
    ],
)
def test_fit_rejects_single_class_data(spark, make_data, job):
    texts = ["good film", "good plot", "warm film", "dull"]
    data_dir = make_data(
        reviews=[(i, 1, None, text, "positive") for i, text in enumerate(texts)]
    )
    with pytest.raises(ValueError, match="both classes"):
        job(spark, data_dir)


def test_model_with_empty_vocabulary_predicts_base_rate(spark):
    df = literal_table(spark, review=["one", "two", None, "three"], target=[1, 1, 1, 0])
    scored = SparseModel.fit(df, "review", TermSettings()).score(df)
    assert [row.p_positive for row in scored.collect()] == pytest.approx([0.75] * 4)


def test_fit_handles_constant_and_zero_features(spark):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(size=(300, 2)), np.zeros(300), np.full(300, 3.0)]
    )
    y = (features[:, 0] + rng.normal(size=300) > 0.5).astype(float)
    training_set = TrainingSet(examples(spark, features, y), 4)
    for fitted in (training_set.fit(), training_set.fit_dense()):
        coefficients = np.r_[fitted.intercept, fitted.weights]
        np.testing.assert_allclose(
            coefficients, brute_force.fit_logistic_regression(features, y), atol=1e-3
        )


@pytest.mark.parametrize(
    "case", ["mixed", "one class", "a third are copies", "badly wrong"]
)
def test_online_update_reduces_proximal_objective(spark, case):
    rng, c = np.random.default_rng(1), 2.0
    features = (rng.random((900, 60)) < 0.1) * rng.random((900, 60))
    y = (features @ rng.normal(size=60) + rng.normal(size=900) > 0).astype(float)
    initial = rng.normal(size=61) * (20 if case == "badly wrong" else 1)
    if case == "one class":
        y[:] = 1
    if case == "a third are copies":
        features[:300], y[:300] = np.arange(60) < 30, initial[:31].sum() < 0
    features[:, -1] = 0
    vectors = [
        Vectors.sparse(60, {i: x for i, x in enumerate(row) if x}) for row in features
    ]
    df = spark.createDataFrame(
        zip(range(900), vectors, y.tolist()), ["id", "features", "target"]
    )

    model = Classifier(initial[1:], float(initial[0]))
    updated = Evidence.of(df, ["id"], model).adjust(model, c)
    design = np.column_stack([np.ones(900), features])
    optimum = initial.copy()
    inverse_hessian_bound = np.linalg.inv(np.eye(61) + c / 4 * design.T @ design)
    for _ in range(2_000):
        errors = brute_force.probabilities(features, optimum) - y
        optimum -= inverse_hessian_bound @ (optimum - initial + c * errors @ design)

    def objective(coefficients):
        margins = design @ coefficients
        delta = coefficients - initial
        return c * (np.logaddexp(0, margins) - y * margins).sum() + delta @ delta / 2

    improvement = objective(initial) - objective(
        np.r_[updated.intercept, updated.weights]
    )
    assert improvement > 0.3 * (objective(initial) - objective(optimum)) > 0
    assert (
        updated.weights[-1] == initial[-1]
        and Evidence.none(model).adjust(model) is model
    )


def test_dense_fit_limits_vectors_per_partition(spark, monkeypatch):
    def get_partition_stats(training_set, _):
        by_partition = training_set._examples.selectExpr(
            "spark_partition_id() AS task"
        ).groupBy("task")
        return training_set.size, max(
            size for _, size in by_partition.count().collect()
        )

    monkeypatch.setattr(dense, "MAX_TASK_VECTOR_BYTES", 100 * 2 * 8, raising=False)
    monkeypatch.setattr(TrainingSet, "fit_dense", get_partition_stats)
    df = spark.range(2_000, numPartitions=1).selectExpr(
        "array('a') tokens", "id % 2 target"
    )
    vectors = literal_table(spark, word=["a"], vector=[np.float32([1, 2])])
    n_rows, max_partition_size = dense.fit_on_pooled(
        df, vectors, literal_table(spark, term=["a"], idf=[1.0])
    )
    assert n_rows == 2_000 and max_partition_size <= 100
