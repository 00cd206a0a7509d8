"""Test that order-dependent results are exact when a group spans many range partitions."""

import numpy as np
import pandas as pd
import pytest

from reviewtone.operators.evaluation import evaluate, threshold_counts
from reviewtone.operators.frames import literal_table
from reviewtone.operators.ordered import (
    RANGE,
    cut_into_ranges,
    median_of_counted,
    running_totals,
)
from tests import brute_force

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Prevent AQE from coalescing the small test data into a single range partition."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture(scope="module")
def scored():
    """Return rows skewed toward group 0, with half the scores tied and the rest near 0.5."""
    rng = np.random.default_rng(0)
    y = rng.integers(2, size=4000)
    noisy = y + rng.normal(size=len(y))
    tied = noisy.clip(0, 1).round(1)
    clustered = 0.5 + noisy / 1e9
    return pd.DataFrame(
        {
            "group": rng.zipf(2.0, len(y)) - 1,
            "label": np.where(y, "positive", "negative"),
            "p_positive": np.where(np.arange(len(y)) % 2, tied, clustered),
        }
    )


def test_skewed_group_is_partitioned_evenly(spark, scored):
    distinct_df = spark.createDataFrame(scored).select("group", "p_positive").distinct()
    sizes = (
        cut_into_ranges(distinct_df, ["group"], ["p_positive"])
        .groupBy(RANGE)
        .count()
        .toPandas()
    )
    assert sizes["count"].max() < 0.25 * sizes["count"].sum()


def test_metrics(spark, scored):
    groups = scored.groupby("group")
    rows = evaluate(spark.createDataFrame(scored), ["group"]).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups.get_group(row.group)
        scores = group.p_positive.to_numpy()
        y = brute_force.encode_labels(group.label)
        assert (row.n, row.tp) == (len(group), ((scores > 0.5) * y).sum())
        assert row.roc_auc == (
            pytest.approx(brute_force.auc(scores, y)) if y.std() else None
        )


def test_metrics_match_known_values(spark):
    labels = ["positive"] * 5 + ["negative"] * 3
    df = literal_table(
        spark, label=labels, p_positive=[0.9, 0.8, 0.6, 0.5, 0.3, 0.8, 0.3, 0.1]
    )
    expected = (8, 3, 2, 1, 2, 0.625, 0.75, 0.6, 2 / 3, 11 / 15)
    assert tuple(evaluate(df).first()) == pytest.approx(expected)


def test_threshold_counts(spark, scored):
    rows = threshold_counts(spark.createDataFrame(scored), ["group"]).collect()
    assert len(rows) == len(scored.groupby(["group", "p_positive"]))
    groups = scored.group.to_numpy()
    scores = scored.p_positive.to_numpy()
    is_positive = (scored.label == "positive").to_numpy()
    for row in rows:
        in_group = groups == row.group
        predicted = scores[in_group] >= row.threshold
        actual = is_positive[in_group]
        masks = [
            predicted & actual,
            ~predicted & actual,
            predicted & ~actual,
            ~predicted & ~actual,
        ]
        assert [row.tp, row.fn, row.fp, row.tn] == [mask.sum() for mask in masks]


def test_medians(spark, scored):
    score_counts = spark.createDataFrame(scored).groupBy("group", "p_positive").count()
    totals = running_totals(score_counts, ["group"], ["p_positive"], ["count"])
    medians = dict(
        totals.groupBy("group").agg(median_of_counted("p_positive", "count")).collect()
    )
    assert medians == scored.groupby("group").p_positive.median().to_dict()
