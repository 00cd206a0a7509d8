"""Test that stateful batch jobs can be interrupted and safely rerun."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reviewtone.operators.classifier import Classifier
from reviewtone.operators.frames import digest
from reviewtone.operators.tfidf import Vectorizer
from reviewtone.plans import (
    backfill,
    backfill_sql,
    corpus,
    corpus_sql,
    evaluation,
    inputs,
    terms,
    terms_sql,
)
from reviewtone.sources.storage import (
    Release,
    current_release,
    latest_release,
    publish,
    find_matching_release,
    list_releases,
)
from tests import tables
from tests.comparing import assert_matches_sql

REVIEW_FEED = tables.edge_case_tables()["review_feed"]


def replace_table(data_dir, table, rows):
    tables.write_file(
        Path(data_dir) / f"{table}.parquet" / "part-0.parquet", table, rows
    )


def inject_failure_after_write(monkeypatch, table):
    original_write = Release.write

    def write_then_fail(release, name, *args, **kwargs):
        result = original_write(release, name, *args, **kwargs)
        if name == table:
            raise InterruptedError
        return result

    monkeypatch.setattr(Release, "write", write_then_fail)


def test_release_is_published_atomically(spark, output_dir):
    assert latest_release(spark, output_dir) is None
    with pytest.raises(FileNotFoundError):
        current_release(spark, output_dir)
    with publish(spark, output_dir) as release:
        release.write("numbers", spark.range(3))
    with pytest.raises(InterruptedError), publish(spark, output_dir) as release:
        release.write("numbers", spark.range(5))
        raise InterruptedError
    assert current_release(spark, output_dir).read("numbers").count() == 3
    with publish(spark, output_dir) as release:
        release.write("numbers", spark.range(7))
    assert current_release(spark, output_dir).read("numbers").count() == 7


def test_vocabulary_save_load_round_trip(spark, odd_dir, output_dir):
    terms.fit_vocabulary(spark, odd_dir, output_dir)
    loaded = Vectorizer.load(current_release(spark, output_dir))
    fitted = inputs.fit_corpus_vectorizer(spark, odd_dir)
    assert loaded.settings == fitted.settings
    assert loaded.vocabulary.to_pylist() == fitted.vocabulary.to_pylist()


def test_ingestion_is_idempotent(spark, odd_dir, output_dir):
    corpus.ingest_review_files(spark, odd_dir, output_dir)
    reingested = corpus.ingest_review_files(spark, odd_dir, output_dir)
    assert_matches_sql(reingested, corpus_sql.INGEST_REVIEW_FILES, odd_dir)


def test_new_report_replaces_previous_report(spark, odd_dir, make_data, output_dir):
    evaluation.evaluation_report(spark, odd_dir, output_dir)
    log = [
        (1, "positive", 0.9),
        (1, "positive", 0.9),
        (2, "neutral", 0.5),
        (3, "negative", None),
    ]
    data_dir = make_data(
        score_log=[(key, "new", tables.START, *rest) for key, *rest in log]
    )
    evaluation.evaluation_report(spark, data_dir, output_dir)
    report = current_release(spark, output_dir)
    assert (
        report.read("metrics").count(),
        report.read("confusion_matrix").count(),
    ) == (5, 4)
    assert [row.asDict() for row in report.read("left_out").collect()] == [
        {
            "run_name": "new",
            "n_logged": 4,
            "n_used": 1,
            "n_repeated": 1,
            "n_unusable": 2,
        }
    ]


def test_upsert_handles_failures_reruns_and_late_data(
    spark, make_data, output_dir, monkeypatch
):
    data_dir = make_data(review_feed=REVIEW_FEED[30:])
    before = sorted(
        corpus.corpus_upsert(spark, data_dir, output_dir).drop("action").collect()
    )

    replace_table(data_dir, "review_feed", REVIEW_FEED[:30])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        inject_failure_after_write(patched, "rows")
        corpus.corpus_upsert(spark, data_dir, output_dir)
    committed = corpus.read_corpus(spark, output_dir).select(*before[0].asDict())
    assert sorted(committed.collect()) == before

    corpus.corpus_upsert(spark, data_dir, output_dir)
    merged = corpus.corpus_upsert(spark, data_dir, output_dir).drop("action")
    replace_table(data_dir, "review_feed", REVIEW_FEED)
    single_batch_sql = f"SELECT * EXCLUDE action FROM ({corpus_sql.CORPUS_UPSERT})"
    assert_matches_sql(merged, single_batch_sql, data_dir)


def test_upsert_writes_only_changed_rows_and_preserves_columns(
    spark, make_data, output_dir
):
    reviews = tables.edge_case_tables()["reviews"]
    update = (1, reviews[1][0], 99, None, tables.START, "edited")
    data_dir = make_data(review_feed=[update])
    corpus.corpus_upsert(spark, data_dir, output_dir)
    replace_table(
        data_dir, "review_feed", [update, (2, 5, 8, tables.START, tables.START, "new")]
    )
    corpus.corpus_upsert(spark, data_dir, output_dir)
    release = current_release(spark, output_dir)
    assert release.read("rows").count() == 1 and not release.has("combined")

    reviews[1] = (*reviews[1][:3], "edited", reviews[1][4])
    stored = corpus.read_corpus(spark, output_dir).drop("version")
    assert sorted(stored.collect()) == [(5, 8, tables.START, "new", None), *reviews]


def test_term_stats_refresh_does_not_double_count(
    spark, make_data, output_dir, monkeypatch
):
    data_dir = make_data(review_feed=REVIEW_FEED[30:])
    terms.refresh_term_stats(spark, data_dir, output_dir)

    replace_table(data_dir, "review_feed", REVIEW_FEED[:30])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        inject_failure_after_write(patched, "frequencies")
        terms.refresh_term_stats(spark, data_dir, output_dir)
    terms.refresh_term_stats(spark, data_dir, output_dir)

    replace_table(data_dir, "review_feed", REVIEW_FEED)
    refreshed = terms.refresh_term_stats(spark, data_dir, output_dir)
    assert_matches_sql(refreshed, terms_sql.REFRESH_TERM_STATS, data_dir)


def test_resumed_backfill_skips_completed_months(
    spark, odd_dir, output_dir, monkeypatch
):
    original_write_json = Release.write_json

    def fail_before_third_entry(release, *args):
        if release.number == 2:
            raise InterruptedError
        original_write_json(release, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Release, "write_json", fail_before_third_entry)
        backfill.backfill_predictions(spark, odd_dir, output_dir)
    committed = backfill.read_backfill(spark, output_dir)
    assert len({row.month for row in committed.collect()}) == 2

    resumed = backfill.backfill_predictions(spark, odd_dir, output_dir)
    assert_matches_sql(resumed, backfill_sql.BACKFILL_PREDICTIONS, odd_dir)
    assert set(committed.inputFiles()) < set(resumed.inputFiles())
    ledger = [
        entry.read_json("months.json")
        for entry in list_releases(spark, f"{output_dir}/ledger")
    ]
    assert [len(months) for months in ledger] == [1, 2, 3, 4, 5]


def test_reprocessing_month_leaves_other_months_unchanged(spark, make_data, output_dir):
    data_dir = make_data()
    before = backfill.backfill_predictions(spark, data_dir, output_dir).collect()
    models = tables.edge_case_tables()["saved_classifiers"]
    always_positive = [(name, 99.0, weights) for name, _, weights in models]
    replace_table(data_dir, "saved_classifiers", always_positive)
    after = backfill.backfill_predictions(
        spark, data_dir, output_dir, redo=["2025-02"]
    ).collect()
    expected = [
        (*row[:3], 1.0, "positive") if row.month == "2025-02" else row for row in before
    ]
    assert sorted(after) == sorted(expected)


def test_refresh_reprocesses_only_stale_months(spark, make_data, output_dir):
    def make_review(review_id, month, text):
        return (review_id, 1, datetime(2024, month, 1), text, None)

    def refresh_and_read_ledger():
        result = backfill.backfill_predictions(
            spark, data_dir, output_dir, refresh=True
        )
        assert_matches_sql(result, backfill_sql.BACKFILL_PREDICTIONS, data_dir)
        return (
            current_release(spark, f"{output_dir}/ledger")
            .read_json("months.json")
            .items()
        )

    reviews = [make_review(month, month, "good film") for month in (1, 2, 3, 4)]
    data_dir = make_data(reviews=reviews)
    first = refresh_and_read_ledger()
    # Insert a late-arriving review for February, update March's review and delete April's.
    replace_table(
        data_dir,
        "reviews",
        [*reviews[:2], make_review(9, 2, None), make_review(3, 3, "awful")],
    )
    second = refresh_and_read_ledger()
    assert len(second) == 3 and [month for month, _ in first & second] == ["2024-01"]

    models = tables.edge_case_tables()["saved_classifiers"]
    replace_table(
        data_dir,
        "saved_classifiers",
        [(name, 1.0, weights) for name, _, weights in models],
    )
    assert not refresh_and_read_ledger() & second


def test_release_is_reused_only_when_input_fingerprint_matches(spark, output_dir):
    for fingerprint in (None, "one", "two"):
        with publish(spark, output_dir, basis=fingerprint) as release:
            assert find_matching_release(spark, output_dir, fingerprint) is None
        assert find_matching_release(spark, output_dir, fingerprint) == (
            fingerprint and release
        )
    assert find_matching_release(spark, output_dir, "one") is None


def test_digest_detects_single_weight_change_in_large_model():
    weights = np.zeros(10_000)
    perturbed = np.where(np.arange(10_000) == 5_000, 1e-12, weights)
    assert digest(Classifier(weights, 0.0)) == digest(Classifier(weights.copy(), 0.0))
    assert digest(Classifier(weights, 0.0)) != digest(Classifier(perturbed, 0.0))
    assert digest(pa.table({"idf": weights})) != digest(pa.table({"idf": perturbed}))
