"""Test that approximate jobs match the exact results within their documented error bounds."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from reviewtone.operators.estimates import approximate_auc, frequent_items
from reviewtone.operators.frames import literal_table
from reviewtone.plans import estimates
from reviewtone.plans.evaluation_sql import EVALUATION_REPORT, SCORES
from reviewtone.plans.shared_sql import REVIEWS
from reviewtone.plans.terms_sql import TERM_STATS
from tests import brute_force
from tests.brute_force import cleaned_texts
from tests.comparing import run_sql


def get_exact_term_counts(data_dir):
    return Counter(
        {row["term"]: row["cf"] for row in run_sql(TERM_STATS, data_dir).to_pylist()}
    )


def get_exact_metrics(data_dir):
    rows = run_sql(EVALUATION_REPORT, data_dir).to_pylist()
    return {(row["run_name"], row["metric"]): row for row in rows}


def assert_approximate_top_k(estimated, exact, k, max_error):
    assert len(estimated) == min(k, len(exact))
    assert all(
        exact[item] and 0 <= exact[item] - n <= max_error
        for item, n in estimated.items()
    )
    max_omitted_count = max(
        (n for item, n in exact.items() if item not in estimated), default=0
    )
    assert max_omitted_count <= min(exact[item] for item in estimated) + max_error


def test_vocabulary_sizes(spark, data_dir):
    documents = [
        text.split() for text in cleaned_texts(data_dir, REVIEWS, "negated").values()
    ]
    exact = {
        "words": Counter(word for document in documents for word in document),
        "pairs": Counter(pair for document in documents for pair in pairwise(document)),
        "terms": get_exact_term_counts(data_dir),
    }
    rows = estimates.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row.kind for row in rows) == sorted(exact)
    for kind, n_occurrences, n_distinct in rows:
        assert n_occurrences == exact[kind].total()
        assert n_distinct == pytest.approx(len(exact[kind]), rel=0.02)


def test_vocabulary_sizes_are_zero_for_empty_corpus(spark, make_data):
    rows = estimates.approx_vocabulary_size(spark, make_data(reviews=[])).collect()
    assert [row[1:] for row in rows] == [(0, 0)] * 3


def test_top_terms(spark, data_dir):
    exact = get_exact_term_counts(data_dir)
    estimated = dict(estimates.approx_top_terms(spark, data_dir).collect())
    assert_approximate_top_k(estimated, exact, 10_000, exact.total() / 500_000)


def test_frequent_items_with_far_more_items_than_counters(spark):
    items = np.random.default_rng(0).zipf(1.2, size=(50_000, 4)).astype(str)
    df = literal_table(spark, items=items.tolist()).repartition(2)
    estimated = dict(frequent_items(df, "items", k=50, resolution=500).collect())
    assert_approximate_top_k(
        estimated, Counter(items.ravel().tolist()), 50, items.size / 500
    )


def test_length_quantiles(spark, data_dir):
    rows = sorted(estimates.approx_length_quantiles(spark, data_dir).collect())
    assert [row.percentile for row in rows] == [1, 25, 50, 75, 95, 99] * 2
    for sentiment in ("positive", "negative"):
        texts = cleaned_texts(
            data_dir, f"{REVIEWS} WHERE sentiment = '{sentiment}'", "negated"
        )
        lengths = sorted(len(text.split()) for text in texts.values())
        for row in (row for row in rows if row.sentiment == sentiment):
            target_rank = row.n * row.percentile / 100
            assert row.n == len(lengths)
            assert row.n_tokens in [
                n for i, n in enumerate(lengths, 1) if abs(i - target_rank) <= 1
            ]


def test_auc_of_logged_runs(spark, data_dir):
    exact = get_exact_metrics(data_dir)
    rows = estimates.approx_roc_auc(spark, data_dir).collect()
    assert {row.run_name for row in rows} == {run for run, _ in exact}
    for row in rows:
        expected = exact[row.run_name, "roc_auc"]
        assert row.n_positive + row.n_negative == expected["n"]
        assert row.roc_auc == pytest.approx(expected["value"], abs=0.004)


@pytest.mark.parametrize(
    "squeeze", [lambda z: 0.5 + z * 1e-12, lambda z: z.round().clip(0, 2) / 2]
)
def test_auc_of_clustered_or_tied_scores(spark, squeeze):
    rng = np.random.default_rng(1)
    y = (rng.random(20_000) < 0.05).astype(float)
    scores = squeeze(y + rng.normal(size=len(y)))
    df = literal_table(
        spark, label=np.where(y, "positive", "negative"), p_positive=scores
    )
    estimate = approximate_auc(df.repartition(4), []).first().roc_auc
    assert estimate == pytest.approx(brute_force.auc(scores, y), abs=0.004)


def test_confidence_intervals_match_row_level_bootstrap(spark, data_dir):
    exact = get_exact_metrics(data_dir)
    rows = sorted(estimates.metric_confidence_intervals(spark, data_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        key for key in exact if key[1] != "roc_auc"
    )
    assert (
        sorted(estimates.metric_confidence_intervals(spark, data_dir).collect()) == rows
    )

    score_log = run_sql(f"SELECT * FROM {SCORES} ORDER BY ALL", data_dir).to_pandas()
    for row in rows:
        run = score_log[score_log.run_name == row.run_name]
        sample_indices = np.random.default_rng(2).integers(
            len(run), size=(5000, len(run))
        )
        actual = (run.label == "positive").to_numpy()[sample_indices]
        predicted = (run.predicted == "positive").to_numpy()[sample_indices]
        tp = (actual & predicted).sum(axis=1)
        values = {
            "accuracy": (actual == predicted).mean(axis=1),
            "precision": tp / predicted.sum(axis=1).clip(1),
            "recall": tp / actual.sum(axis=1).clip(1),
            "f1": 2 * tp / (predicted.sum(axis=1) + actual.sum(axis=1)).clip(1),
        }[row.metric]
        bounds = np.quantile(values, [0.01, 0.05, 0.95, 0.99])
        assert (row.n, row.value) == (len(run), pytest.approx(exact[row[:2]]["value"]))
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
