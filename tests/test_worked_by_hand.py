"""Tests that compare job output on small inputs with hand-calculated results."""

import math
from datetime import timedelta

import pytest

from reviewtone.plans import evaluation, explanations, terms
from reviewtone.plans.text import negated_word_sentiment
from tests.tables import START

# Run "a" correctly classifies reviews 1 and 4, and run "b" reviews 1, 2 and 5.
SCORE_LOG = [
    (review_id, run, START, label, p)
    for review_id, run, label, p in [
        (1, "a", "positive", 1.0),
        (2, "a", "positive", 0.4),
        (3, "a", "negative", 0.9),
        (3, "a", "negative", 0.9),
        (4, "a", "negative", 0.1),
        (6, "a", "positive", 0.45),
        (1, "b", "positive", 0.7),
        (2, "b", "positive", 0.7),
        (3, "b", "negative", 0.7),
        (4, "b", "negative", None),
        (5, "b", "negative", 0.5),
    ]
]
SPARSE_MODEL = {
    "saved_vocabulary": [("dull", 0, 4.0), ("good", 1, 3.0), ("good plot", 2, 1.0)],
    "saved_classifiers": [("sparse", 0.0, [-1.0, 2.0, 0.0])],
}


def make_review_rows(*texts):
    return [
        (review_id, 7, START, text, None) for review_id, text in enumerate(texts, 1)
    ]


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def assert_rows_approx_equal(result_df, expected):
    assert sorted(result_df.collect()) == [pytest.approx(row) for row in expected]


def test_compare_runs(spark, make_data):
    result_df = evaluation.compare_runs(spark, make_data(score_log=SCORE_LOG))
    assert_rows_approx_equal(result_df, [("a", "b", 3, 1, 0, 1, 1)])


def test_best_threshold(spark, make_data):
    result_df = evaluation.best_threshold(spark, make_data(score_log=SCORE_LOG))
    assert_rows_approx_equal(
        result_df,
        [("a", 0.4, 3, 1, 0, 6 / 7, 2 / 5), ("b", 0.7, 2, 1, 0, 4 / 5, 4 / 5)],
    )


def test_confident_errors(spark, make_data):
    data_dir = make_data(
        score_log=SCORE_LOG, reviews=make_review_rows("one", "two", "three")
    )
    expected = [
        ("a", "negative", 1, 3, 0.9, "three"),
        ("a", "positive", 1, 2, 0.4, "two"),
        ("a", "positive", 2, 6, 0.45, None),
        ("b", "negative", 1, 3, 0.7, "three"),
    ]
    assert_rows_approx_equal(evaluation.confident_errors(spark, data_dir), expected)


def test_score_calibration(spark, make_data):
    expected = [
        ("a", 1, 1, 0.1, 0, 0.01),
        ("a", 4, 2, 0.425, 1, (0.36 + 0.3025) / 2),
        ("a", 9, 2, 0.95, 0.5, 0.81 / 2),
        ("b", 5, 1, 0.5, 0, 0.25),
        ("b", 7, 3, 0.7, 2 / 3, (0.09 + 0.09 + 0.49) / 3),
    ]
    assert_rows_approx_equal(
        evaluation.score_calibration(spark, make_data(score_log=SCORE_LOG)), expected
    )


def test_vocabulary_drift(spark, make_data):
    data_dir = make_data(
        reviews=make_review_rows("good", "good warm", "warm", "dull"), **SPARSE_MODEL
    )
    idf_two_of_four_docs = math.log(5 / 3) + 1
    expected = [
        ("dull", "dropped", 4, None, 1),
        ("good", "kept", 3, idf_two_of_four_docs, 2),
        ("good plot", "dropped", 1, None, 0),
        ("warm", "added", None, idf_two_of_four_docs, 2),
    ]
    assert_rows_approx_equal(terms.vocabulary_drift(spark, data_dir), expected)


def test_vocabulary_coverage(spark, make_data):
    next_day = START + timedelta(days=1)
    events = [
        (START, "The good plots, warm!"),
        (START, None),
        (next_day, "cheap tricks"),
    ]
    feed = [(i, i, 7, None, *event) for i, event in enumerate(events)]
    result_df = terms.vocabulary_coverage(
        spark, make_data(review_feed=feed * 2, **SPARSE_MODEL)
    )
    assert_rows_approx_equal(
        result_df,
        [(START.date(), 2, 3, 1, 2, 1, 1), (next_day.date(), 1, 2, 0, 1, 0, 1)],
    )


def test_film_sentiment_terms(spark, make_data):
    # The first review has normalized TF-IDF values of 3/5 for "good" and 4/5 for "dull".
    data_dir = make_data(
        reviews=make_review_rows("good but dull", "good", "warm"), **SPARSE_MODEL
    )
    expected = [(7, "negative", 1, "dull", -0.8, 1), (7, "positive", 1, "good", 3.2, 2)]
    assert_rows_approx_equal(
        explanations.film_sentiment_terms(spark, data_dir), expected
    )


def test_dense_word_influence(spark, make_data):
    # The first review's total weight is 3 + 3 + 1, as "dull" has no IDF and defaults to 1.
    data_dir = make_data(
        reviews=make_review_rows("good good dull warm", "dull", "warm"),
        word_vectors=[
            ("good", [1.0, 2.0]),
            ("dull", [-1.0, 0.0]),
            ("unused", [1.0, 1.0]),
        ],
        word_idf=[("good", 3.0), ("warm", 9.0)],
        saved_classifiers=[("dense", 5.0, [2.0, 0.5])],
    )
    expected = [("dull", 2, -2, 8 / 7, -16 / 7), ("good", 2, 3, 6 / 7, 18 / 7)]
    assert_rows_approx_equal(
        explanations.dense_word_influence(spark, data_dir), expected
    )


@pytest.mark.parametrize(
    "job, first, second",
    [
        (evaluation.metrics_by_film, 7, 8),
        (evaluation.metrics_by_negation, False, True),
        (evaluation.metrics_by_length, 2, 4),
    ],
)
def test_metrics_by_review_segment(spark, make_data, job, first, second):
    # Reviews 1 to 3 belong to film 7, are short and have no negated words. Review 6 is scored but deleted.
    texts = [
        "a film",
        "the good film",
        "good or not",
        "it was not good",
        "no plot and no real end",
    ]
    rows = [
        (review_id, 7 + (review_id > 3), START, text, None)
        for review_id, text in enumerate(texts, 1)
    ]
    expected = [
        ("a", first, 3, 1 / 3, 1 / 2, 1 / 2, 1 / 2, 1 / 2),
        ("a", second, 1, 1, 0, 0, 0, None),
        ("b", first, 3, 2 / 3, 2 / 3, 1, 4 / 5, 1 / 2),
        ("b", second, 1, 1, 0, 0, 0, None),
    ]
    assert_rows_approx_equal(
        job(spark, make_data(reviews=rows, score_log=SCORE_LOG)), expected
    )


def test_negated_word_sentiment_and_negation_bigrams(spark, make_data):
    labelled = [
        ("good good film", "positive"),
        ("good plot but not good", "negative"),
        ("not the good , not good", "negative"),
        ("not good but never dull", "positive"),
        ("dull but never dull", "Positive"),
    ]
    data_dir = make_data(
        reviews=[(review_id, 7, START, *row) for review_id, row in enumerate(labelled)]
    )
    assert_rows_approx_equal(
        negated_word_sentiment(spark, data_dir), [("good", 2, 3, 1 / 2, 1 / 3)]
    )
    assert_rows_approx_equal(
        terms.negation_bigrams(spark, data_dir), [("not good", 1, 2, 4)]
    )


def test_feature_matrix_shape(spark, make_data):
    # Only "good", "plot" and "good plot" have a document frequency of at least 2.
    data_dir = make_data(
        reviews=make_review_rows("good plot", "a good plot", "good good", "dull", None)
    )
    assert_rows_approx_equal(
        terms.feature_matrix_shape(spark, data_dir), [(5, 3, 7, 2, 3, 7 / 15)]
    )
