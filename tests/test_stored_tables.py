"""Tests for the tables that jobs write in addition to their returned results."""

from reviewtone.plans import corpus, terms, text, text_sql
from reviewtone.plans.shared_sql import LABELLED
from reviewtone.sources.storage import current_release
from tests.comparing import assert_matches_sql

ALL_LABELS_QUERY = "SELECT review_id, sentiment FROM reviews"


def test_validate_labels_writes_labelled_and_quarantine_tables(
    spark, odd_dir, output_dir
):
    corpus.validate_labels(spark, odd_dir, output_dir)
    release = current_release(spark, output_dir)
    labelled_columns = "review_id, review, (sentiment = 'positive')::INT AS target"
    reference_queries = {
        "labelled": f"SELECT {labelled_columns} FROM reviews WHERE {LABELLED}",
        "quarantine": f"SELECT *, 'unknown_label' AS reason FROM reviews WHERE NOT {LABELLED}",
    }
    for table, query in reference_queries.items():
        assert_matches_sql(release.read(table), query, odd_dir)


def test_clean_plain_writes_raw_and_cleaned_text(spark, odd_dir, output_dir):
    text.clean_plain(spark, odd_dir, output_dir)
    query = f"SELECT * FROM reviews JOIN ({text_sql.CLEAN_PLAIN}) USING (review_id)"
    assert_matches_sql(
        current_release(spark, output_dir).read("corpus"), query, odd_dir
    )


def test_every_review_has_a_labelled_tfidf_vector(spark, odd_dir, output_dir):
    terms.tfidf_features(spark, odd_dir, output_dir)
    features_df = current_release(spark, output_dir).read("features")
    assert_matches_sql(features_df.drop("features"), ALL_LABELS_QUERY, odd_dir)
    assert {round(row.features.norm(2), 9) for row in features_df.collect()} == {0, 1}
