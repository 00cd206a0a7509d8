import random

import pytest
from reviewtone.plans import corpus
from reviewtone.sources.storage import current_release
from reviewtone.streaming.jobs import stream_ingest_files
from tests import tables


def make_random_records(count):
    # Generate synthetic fuzz input from CSV special characters.
    rng = random.Random(0)
    return [
        ("".join(rng.choices('a"",,\n\r \\é🎬', k=rng.randrange(1, 12))), "positive")
        for _ in range(count)
    ]


def test_rejected_records_are_quarantined_with_reason_and_raw_text(
    spark, odd_dir, output_dir
):
    corpus.ingest_review_files(spark, odd_dir, output_dir)
    records = (
        current_release(spark, output_dir)
        .read("records")
        .where("verdict != 'accepted'")
    )
    assert {
        (r.file_id, r.record_no): (r.verdict, r.rejected) for r in records.collect()
    } == {
        (13, None): ("empty", None),
        (14, None): ("empty", None),
        (15, None): ("empty", None),
        (17, None): ("bad_header", "sentiment,review"),
        (18, None): ("bad_header", "review,sentiment,stars"),
        (20, 1): ("malformed", "one field"),
        (20, 2): ("malformed", "a,b,c"),
        (20, 4): ("bad_label", "x,Positive"),
        (20, 6): ("malformed", " "),
        (21, 2): ("malformed", '"cut off,negative\nmore,positive\n'),
    }


def test_ingest_jobs_accept_csv_path(spark, tmp_path):
    (tmp_path / "7.csv").write_text('review,sentiment\n"two\nlines",positive\nbroken\n')
    (tmp_path / "no records.csv").touch()
    options = {"data_dir": "unused", "csv_path": str(tmp_path)}
    expected = [(7, 1, "two\nlines", "positive")]
    assert corpus.ingest_review_files(spark, **options).collect() == expected
    assert (
        stream_ingest_files(spark, **options).drop("upload_day").collect() == expected
    )
    audit = corpus.review_file_audit(spark, **options).collect()
    assert sorted(row[1:4] for row in audit) == [("empty", 0, 0), ("ok", 2, 1)]


def test_stream_ingests_filenames_with_glob_characters(spark, tmp_path):
    names = ["part[1].csv", "part1.csv", "{all}*.csv"]
    for name in names:
        (tmp_path / name).write_text(tables.as_csv([(name, "positive")]))
    rows = stream_ingest_files(spark, "unused", csv_path=str(tmp_path)).collect()
    assert sorted(row.review for row in rows) == sorted(names)
