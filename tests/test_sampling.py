import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewtone.operators import sampling
from reviewtone.plans import corpus
from reviewtone.sources.storage import current_release
from tests.brute_force import labelled_reviews, read_rows


def held_out(df, **options):
    split = sampling.assign_holdout_split(df, ["id"], **options)
    return {row.id for row in df.where(split == "test").collect()}


def assert_binomial(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@pytest.mark.parametrize(
    "total, tested", [(0, 0), (1, 1), (10, 2), (11, 3), (15, 3), (399, 80)]
)
def test_holdout_size_is_exact(spark, total, tested):
    assert len(held_out(spark.range(total))) == tested


def test_holdout_depends_on_seed_but_not_partitioning_or_order(spark):
    df = spark.range(-500, 500)
    assert held_out(df) == held_out(df.repartition(5).orderBy(F.desc("id")))
    assert held_out(df) != held_out(df, seed=7)


def test_iterative_refinement_finds_same_split_boundary(spark, monkeypatch):
    df = spark.range(30_000)
    lowest_hash_ids = {
        row.id for row in df.orderBy(F.xxhash64(F.lit(42), "id")).take(6_000)
    }
    assert held_out(df) == lowest_hash_ids
    monkeypatch.setattr(sampling, "_MAX_ROWS_AT_A_CUT", 1)
    assert held_out(df) == lowest_hash_ids


@pytest.mark.parametrize("total", [3, 1003])
def test_fold_sizes_differ_by_at_most_one(spark, total):
    df = spark.range(total).selectExpr("id % 2 = 0 AS even", "string(id div 2) AS name")
    sizes = Counter(
        row[0] for row in df.select(sampling.assign_folds(df, df.columns, 5)).collect()
    )
    assert {sizes[fold] for fold in range(5)} == {total // 5, total // 5 + 1}
    assert sizes.total() == total


def test_holdout_split_is_uniform_and_stored(spark, sample_dir, output_dir):
    rows = sorted(corpus.holdout_split(spark, sample_dir, output_dir).collect())
    labelled = labelled_reviews(sample_dir)
    assert [row[:2] for row in rows] == sorted(
        (r["review_id"], r["sentiment"]) for r in labelled
    )

    n_test = math.ceil(len(rows) / 5)
    sizes_df = current_release(spark, output_dir).read("sizes")
    assert dict(sizes_df.collect()) == {"test": n_test, "train": len(rows) - n_test}
    deciles = [rows[len(rows) * i // 10 : len(rows) * (i + 1) // 10] for i in range(10)]
    for group in [*deciles, [row for row in rows if row.sentiment == "positive"]]:
        assert_binomial(sum(row.split == "test" for row in group), len(group), 0.2)


def test_augmentation_adds_deterministic_uniform_samples(spark, odd_dir):
    rows = sorted(corpus.augment_negatives(spark, odd_dir).collect())
    reviews = read_rows(odd_dir, "reviews")
    expected_originals = [
        (r["review_id"], r["review"], r["sentiment"], False) for r in reviews
    ]
    original_rows = rows[:-500]
    synthetic_rows = rows[-500:]
    assert list(map(tuple, original_rows)) == sorted(expected_originals)
    assert [
        row.review_id - original_rows[-1].review_id for row in synthetic_rows
    ] == list(range(1, 501))
    assert {(row.sentiment, row.synthetic) for row in synthetic_rows} == {
        ("negative", True)
    }

    template_counts = Counter(row.review for row in synthetic_rows)
    assert set(template_counts) == {
        row["sentence"] for row in read_rows(odd_dir, "complaint_templates")
    }
    for count in template_counts.values():
        assert_binomial(count, 500, 1 / len(template_counts))
    assert sorted(corpus.augment_negatives(spark, odd_dir).collect()) == rows


def test_augmenting_empty_corpus_starts_ids_at_one(spark, make_data):
    rows = corpus.augment_negatives(spark, make_data(reviews=[])).collect()
    assert sorted(row.review_id for row in rows) == list(range(1, 501))
