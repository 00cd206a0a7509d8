"""Jobs that build, validate, split and update the labelled corpus."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.labels import binarize, is_labelled, label_status
from reviewtone.operators.feed import (
    VERSION_TYPE,
    changed_rows,
    current_versions,
    overlay,
    without_versions,
)
from reviewtone.operators.ordered import running_totals
from reviewtone.operators.sampling import (
    SEED,
    SYNTHETIC_ROWS,
    TEST_FRACTION,
    append_synthetic,
    assign_holdout_split,
    synthetic_reviews,
)
from reviewtone.plans import inputs
from reviewtone.sources.review_csv import accepted, audit_files, store_records
from reviewtone.sources.segments import SegmentedTable
from reviewtone.sources.storage import job_folder, publish
from reviewtone.sources.tables import SCHEMAS, read_with_inferred_schema, read_table

log = logging.getLogger(__name__)


def ingest_review_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Load uploaded CSV files into a table, quarantining invalid files and records with a reason.

    Files are read from ``csv_path`` if given, otherwise from the ``review_files`` table. Row ids
    consist of the source file and the record's position in it, so they are stable across reruns.
    """
    with publish(spark, job_folder(spark, output_dir, "ingest")) as release:
        return accepted(
            store_records(inputs.uploads(spark, data_dir, csv_path), release)
        )


def review_file_audit(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Report whether each uploaded file is readable and the ingestion outcome of its records."""
    return audit_files(inputs.uploads(spark, data_dir, csv_path, keep_headers=True))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the corpus's row count, columns and null count per column."""
    corpus = read_with_inferred_schema(spark, data_dir, "reviews")
    non_null_counts = F.array(
        *[F.count(corpus[index]) for index in range(len(corpus.columns))]
    )
    counts = corpus.agg(F.count("*").alias("n_rows"), non_null_counts.alias("filled"))
    return counts.select(
        "n_rows", F.posexplode("filled").alias("position", "n_filled")
    ).select(
        F.get(F.lit(corpus.columns), "position").alias("column_name"),
        "position",
        "n_rows",
        F.lit(len(corpus.columns)).alias("n_columns"),
        F.expr("n_rows - n_filled AS n_null"),
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution, counting unexpected labels by their raw values.

    A misparsed file can put free text in the label column, so low cardinality is not assumed.
    """
    labels = read_table(spark, data_dir, "reviews").where("sentiment IS NOT NULL")
    counts = (
        labels.groupBy("sentiment")
        .agg(F.count("*").alias("n"))
        .withColumn("rows", F.lit(1))
    )
    ranked = running_totals(counts, [], [F.desc("n"), "sentiment"], ["n", "rows"])
    return ranked.selectExpr(
        "sentiment", "n", "n / n_total AS share", "rows_so_far AS rank"
    )


def validate_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_column: str = "review",
    label_column: str = "sentiment",
) -> DataFrame:
    """Encode labels as 0/1 targets, write the labelled reviews and quarantine unknown labels."""
    corpus = read_with_inferred_schema(
        spark, data_dir, "reviews", "review_id", text_column, label_column
    )
    label = F.col(label_column)
    target = binarize(label).alias("target")
    with publish(spark, job_folder(spark, output_dir, "labels")) as release:
        release.write_all(
            labelled=corpus.where(is_labelled(label)).select(
                "review_id", text_column, target
            ),
            quarantine=corpus.where(~is_labelled(label)).withColumn(
                "reason", label_status(label)
            ),
        )
    return corpus.select(
        "review_id",
        label_status(label).alias("status"),
        target,
        F.isnull(text_column).alias("null_text"),
    )


def augment_negatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = SYNTHETIC_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Append synthetic complaints so that the training data includes short negative reviews."""
    real_df = read_table(spark, data_dir, "reviews").select(
        "review_id", "review", "sentiment"
    )
    templates = read_table(spark, data_dir, "complaint_templates")
    augmented_df = append_synthetic(
        real_df, synthetic_reviews(real_df, templates, count, seed)
    )
    with publish(spark, job_folder(spark, output_dir, "augmented")) as release:
        return release.write("corpus", augmented_df)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically split the labelled reviews into training and test sets of exact sizes."""
    labelled_df = read_table(spark, data_dir, "reviews").where(
        is_labelled(F.col("sentiment"))
    )
    split_df = labelled_df.withColumn(
        "split", assign_holdout_split(labelled_df, ["review_id"], test_share, seed)
    )
    with publish(spark, job_folder(spark, output_dir, "split")) as release:
        stored_df = release.write("reviews", split_df, partition_by=["split"])
        sizes = release.write(
            "sizes", stored_df.groupBy("split").agg(F.count("*").alias("n"))
        )
    log.info("split sizes: %s", dict(sizes.collect()))
    return stored_df.select("review_id", "sentiment", "split")


def corpus_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews into the stored corpus, which is initialized from ``reviews``.

    Only changed rows are written, and they are committed atomically. Each row tracks the version
    of its source message, so a feed can safely be replayed or applied out of order. Use
    :func:`read_corpus` to read the stored corpus with all its columns.
    """
    folder = job_folder(spark, output_dir, "corpus")
    table = _corpus_table(spark, folder)
    if not table.segments():
        table.add(without_versions(read_table(spark, data_dir, "reviews")), merged=True)
    corpus = read_corpus(spark, folder)
    feed = read_table(spark, data_dir, "review_feed")
    changes = table.add(changed_rows(corpus, feed), merged=True)
    merged = overlay(corpus.withColumn("action", F.lit("kept")), changes)
    return merged.select("review_id", "review", "sentiment", "action")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus written by :func:`corpus_upsert`: the ``reviews`` columns plus ``version``."""
    table = _corpus_table(spark, folder)
    segments = list(table.segments())
    return overlay(table.read(segments[:1]), table.read(segments[1:]))


def _corpus_table(spark: SparkSession, folder: str) -> SegmentedTable:
    schema = f"{SCHEMAS['reviews']}, version {VERSION_TYPE}"
    return SegmentedTable(spark, folder, schema, merge=current_versions)
