import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtone.llm import jobs
from reviewtone.llm.calibration import Calibration
from reviewtone.llm.quality import (
    _CALIBRATION_STEPS,
    STATISTICS,
    FourierFeatures,
    QualityModel,
    QualitySettings,
    text_statistics,
)
from reviewtone.operators.frames import literal_table
from tests.brute_force import auc, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    is_held_out,
    prose,
    write_tables,
)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    length_scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(length_scales, 20_000, seed=1)(points)
    squared_distances = (((points[:, None] - points) / length_scales) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 2), atol=0.03
    )


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(0)
    scores = rng.integers(15, size=200)
    weights = rng.random(200) + 0.5
    outcomes = rng.random(200) < scores / 15

    def weighted_mean(low, high):
        in_range = (low <= scores) & (scores <= high)
        return np.average(outcomes[in_range], weights=weights[in_range])

    expected = [
        max(
            min(weighted_mean(low, high) for high in range(i, 15))
            for low in range(i + 1)
        )
        for i in range(15)
    ]
    np.testing.assert_allclose(
        Calibration.fit(scores, outcomes, weights)(range(15)), expected
    )


def test_text_statistics_match_hand_computed_values(spark):
    df = make_dataframe(
        spark, "text string", [("Go go go go go !! 42\nend.\nend.",), (" ",), (None,)]
    )
    (stats,), (blank_stats,), (null_stats,) = df.select(
        text_statistics(F.col("text"))
    ).collect()
    log_stats = np.log([9, 22 / 9, 3])
    byte_ratios = np.array([16, 1, 2, 2, 2]) / 22
    word_ratios = np.array([7, 2, 3, 4, 1]) / 9
    np.testing.assert_allclose(
        stats, [*log_stats, *byte_ratios, *word_ratios, 4 / 28, 1 / 3], rtol=1e-6
    )
    assert blank_stats is None and null_stats is None


def test_partition_sums_give_the_ridge_solution(spark):
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(5_000, len(STATISTICS))).astype(np.float32)
    labels = (np.abs(inputs[:, 0]) < 1).astype(int)
    train_df = literal_table(spark, statistics=list(inputs), label=labels).repartition(
        2
    )
    settings = QualitySettings(n_features=40)
    model = QualityModel.fit(train_df, settings)
    z = model.features(inputs)
    gradient = (
        z.T @ (z @ model.weights - (labels - 0.5)) + settings.ridge * model.weights
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-7)


def test_score_quality_matches_ridge_with_leave_one_out_calibration(spark, sample_dir):
    settings = QualitySettings(n_features=24)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stats_by_id = dict(
        docs_df.select("doc_id", text_statistics(F.col("text"))).dropna().collect()
    )
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    train_ids = [
        doc_id
        for doc_id in stats_by_id
        if doc_id in labels_by_id and not is_held_out(doc_id, 2, 4)
    ]
    inputs = np.array([stats_by_id[doc_id] for doc_id in train_ids])
    y = np.array([*map(labels_by_id.get, train_ids)])
    length_scales = (
        inputs.std(axis=0).clip(0.02) * settings.bandwidth * len(STATISTICS) ** 0.5
    )
    features = FourierFeatures.draw(length_scales, 24, settings.seed)
    z = features(inputs)

    def fit_ridge(subset):
        stacked = np.vstack([z[subset], settings.ridge**0.5 * np.eye(24)])
        return np.linalg.lstsq(stacked, np.r_[y[subset] - 0.5, np.zeros(24)])[0]

    loo_scores = np.array(
        [z[i] @ fit_ridge(np.arange(len(y)) != i) for i in range(len(y))]
    )
    quantized_scores = (
        np.round(loo_scores.clip(-1, 1) * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
    )
    calibration = Calibration.fit(quantized_scores, y, np.ones(len(y)))
    expected = calibration(
        features(np.array(list(stats_by_id.values()))) @ fit_ridge(slice(None))
    )
    scored_df = jobs.score_quality(spark, sample_dir, settings=settings)
    actual = dict(scored_df.select("doc_id", "score").collect())
    assert [actual[doc_id] for doc_id in stats_by_id] == pytest.approx(
        expected, abs=1e-6
    )


def test_handles_junk_edge_cases_and_flipped_held_out_labels(spark, tmp_path):
    rng = random.Random(0)
    good_texts = [prose(rng, rng.randrange(20, 300)) for _ in range(200)]
    junk_texts = [text.upper().replace(" ", "!! ") for text in good_texts[:50]]
    junk_texts += [f"{text.split()[1]} " * 60 for text in good_texts[:50]]
    texts = good_texts + junk_texts + EDGE_CASE_TEXTS + [prose(rng, 300_000)]
    true_labels = [1] * 200 + [0] * 100
    labels = [
        (i, label ^ is_held_out(i, 2, 4), None) for i, label in enumerate(true_labels)
    ]
    docs = [(i, text, None, None) for i, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path,
        documents=docs + docs[:1] + [(None, texts[0], None, None)],
        labels=labels
        + labels[:9]
        + [(300, 1, None), (303, None, None), (None, 1, None)],
    )
    rows = jobs.score_quality(spark, data_dir).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs) + 2 and all(0 <= row.score <= 1 for row in rows)
    assert [rows_by_id[i].predicted for i in range(300)] == true_labels
    assert [rows_by_id[i].score for i in (300, 301, 302)] == [0, 0, 0]
    assert rows_by_id[None][1:] == (False, *rows_by_id[0][2:])


@pytest.mark.parametrize(
    "docs, scores", [([], []), ([(1, "Some words.", None, None)], [0.5])]
)
def test_scores_are_neutral_without_labels(spark, tmp_path, docs, scores):
    rows = jobs.score_quality(spark, write_tables(tmp_path, documents=docs)).collect()
    assert [row.score for row in rows] == scores


def test_held_out_accuracy_and_calibration(spark, large_sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.score_quality(spark, large_sample_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id, 2, 4) for doc_id, row in rows_by_id.items()
    )
    labels = [
        row
        for row in read_rows(large_sample_dir, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    y = np.array([row["quality"] for row in labels])
    _, _, scores, y_pred = np.array([rows_by_id[row["doc_id"]] for row in labels]).T
    assert (y_pred == (scores >= 0.7)).all() and (y_pred == y).mean() > 0.99
    assert auc(scores, y) > 0.98 and abs(scores.mean() - y.mean()) < 0.01
