"""Streaming jobs for ingestion, scoring, running aggregates and online learning."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.metrics import metric
from reviewtone.models.dense import fused
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.classifier import Classifier
from reviewtone.operators.evaluation import confusion_counts, is_valid_score
from reviewtone.operators.feed import VERSION_TYPE, current_versions, version
from reviewtone.operators.frames import ensure_min_partitions
from reviewtone.operators.online import Evidence
from reviewtone.operators.terms import document_frequencies, smooth_idf
from reviewtone.plans import inputs
from reviewtone.sources.review_csv import (
    ACCEPTED,
    VETTED_SCHEMA,
    vet_files,
    vet_uploads,
)
from reviewtone.sources.storage import (
    checkpoint,
    find_release,
    job_folder,
    latest_release,
    collect_escaped_paths,
    publish,
)
from reviewtone.sources.tables import read_table_stream
from reviewtone.streaming.repeats import first_deliveries
from reviewtone.streaming.sinks import TriggerSettings, StreamTable
from reviewtone.streaming.weekly import WeeklyLabels, next_monday

# Sentinel added to every document, so its frequency is the document count. No real token is empty.
_DOCUMENT_COUNT_KEY = ""


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append uploaded CSV files to the corpus as they arrive, and quarantine invalid data.

    Files are read from the ``csv_path`` folder if set, otherwise from the ``review_files`` table.
    One table holds all records and their validation status, so corpus and quarantine commit together.
    """
    table = StreamTable(
        spark, job_folder(spark, output_dir, "stream-ingest"), VETTED_SCHEMA
    )

    def validate_listed_files(batch_df: DataFrame) -> DataFrame:
        paths = collect_escaped_paths(batch_df)
        return vet_files(spark, paths) if paths else table.read([])

    if csv_path:
        records = table.follow(
            pace.list_files(spark, csv_path), validate_listed_files, pace
        )
    else:
        records = table.follow(
            pace.read(spark, data_dir, "review_files"), vet_uploads, pace
        )
    return records.where(F.col("verdict") == ACCEPTED).selectExpr(
        "file_id", "record_no", "date(uploaded_at) AS upload_day", "review", "sentiment"
    )


def stream_sparse_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Score each incoming message once with the released TF-IDF model."""
    model = inputs.load_sparse_model(spark, data_dir, model_dir)
    table = StreamTable(
        spark,
        job_folder(spark, output_dir, "stream-sparse"),
        "message_id bigint, review_id bigint, p_positive double, predicted string",
    )

    def predict(df: DataFrame) -> DataFrame:
        return model.score(df).select(
            "message_id", "review_id", "p_positive", "predicted"
        )

    messages = pace.read(spark, data_dir, "review_feed").select(
        "message_id", "review_id", "review"
    )
    return _process_message_stream(table, messages, predict, model.is_row_wise, pace)


def stream_dense_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Score each incoming message once with the released word-embedding model."""
    model = inputs.saved_dense_model(spark, data_dir, model_dir)
    table = StreamTable(
        spark,
        job_folder(spark, output_dir, "stream-dense"),
        "message_id bigint, review_id bigint, n_known bigint, p_positive double, predicted string",
    )

    def predict(df: DataFrame) -> DataFrame:
        return model.score(df).drop("review", "margin")

    messages = pace.read(spark, data_dir, "review_feed").select(
        "message_id", "review_id", "review"
    )
    return _process_message_stream(table, messages, predict, model.is_row_wise, pace)


def stream_weekly_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Retrain the TF-IDF model weekly, and score each message with the release active on arrival.

    After each week with labelled uploads, a model trained on all uploads so far goes live on Monday
    at 00:00 UTC. The running stream trains it once the feed has reached that day and the week's
    uploads are complete, and saves it under ``releases``. Until the first release, ``release_day``
    is null and the base model is used. A late file triggers a backfill of the affected releases and
    predictions; see :mod:`reviewtone.streaming.weekly`.
    """
    base_model = inputs.load_sparse_model(spark, data_dir, model_dir)
    folder = job_folder(spark, output_dir, "stream-weekly")
    scorer = WeeklyLabels(spark, data_dir, folder, base_model)

    week_start = F.date_sub(next_monday("received_at"), 7).alias("monday")
    messages = pace.read(spark, data_dir, "review_feed").select(
        "message_id", week_start, "review"
    )
    messages = scorer.clean(messages) if base_model.is_row_wise else messages
    # Read all available files in each batch, so that rate limiting never makes a file late.
    uploads = read_table_stream(spark, data_dir, "review_files")
    unique_messages = first_deliveries(messages, ["message_id"], pace.repeats_within)
    combined_stream = unique_messages.unionByName(uploads, allowMissingColumns=True)
    pace.run(spark, combined_stream.writeStream.foreachBatch(scorer.take), folder)
    # An upload watermark may have arrived without any new file or message to trigger a batch.
    scorer.catch_up()
    return scorer.predictions()


def stream_current_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Upsert the prediction for the latest version of each review, regardless of arrival order.

    Every merge keeps only the latest version, so deduplication needs no streaming state.
    """
    model = inputs.load_sparse_model(spark, data_dir, model_dir)
    table = StreamTable(
        spark,
        job_folder(spark, output_dir, "stream-current"),
        f"review_id bigint, version {VERSION_TYPE}, p_positive double, predicted string",
        merge=current_versions,
    )

    def predict(df: DataFrame) -> DataFrame:
        return model.score(ensure_min_partitions(df)).select(
            "review_id", version(), "p_positive", "predicted"
        )

    latest_predictions = table.follow(
        pace.read(spark, data_dir, "review_feed"), predict, pace
    )
    return latest_predictions.select(
        "review_id", "version.message_id", "p_positive", "predicted"
    )


def stream_daily_film_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Aggregate predicted sentiment by film and date written. Late messages are never dropped."""
    model = inputs.load_sparse_model(spark, data_dir, model_dir)
    table = StreamTable(
        spark,
        job_folder(spark, output_dir, "stream-films"),
        "film_id bigint, day date, n_messages bigint, n_positive bigint, sum_p double",
        merge=_sum_by("film_id", "day"),
    )

    def compute_measures(df: DataFrame) -> DataFrame:
        return model.score(df).selectExpr(
            "message_id",
            "film_id",
            "day",
            "1L AS n_messages",
            "bigint(margin > 0) AS n_positive",
            "p_positive AS sum_p",
        )

    messages = (
        pace.read(spark, data_dir, "review_feed")
        .where("film_id IS NOT NULL AND written_at IS NOT NULL")
        .selectExpr("message_id", "film_id", "date(written_at) AS day", "review")
    )
    daily_totals = _process_message_stream(
        table,
        messages,
        compute_measures,
        model.is_row_wise,
        pace,
        lambda df: df.drop("message_id"),
    )
    return daily_totals.withColumn("mean_p", F.expr("sum_p / n_messages")).drop("sum_p")


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Monitor each run's confusion counts, accuracy and F1 by day as scores are logged."""
    table = StreamTable(
        spark,
        job_folder(spark, output_dir, "stream-metrics"),
        "run_name string, day date, tp bigint, fn bigint, fp bigint, tn bigint",
        merge=_sum_by("run_name", "day"),
    )
    valid_scores = pace.read(spark, data_dir, "score_log").where(is_valid_score())
    dated_scores = valid_scores.withColumn("day", F.col("scored_at").cast("date")).drop(
        "scored_at"
    )
    unique_scores = first_deliveries(
        dated_scores, ["run_name", "review_id"], pace.repeats_within
    )
    counts = table.follow(
        unique_scores, lambda df: confusion_counts(df, ["run_name", "day"]), pace
    )
    return counts.select("*", metric("accuracy"), metric("f1"))


def stream_word_idf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update the dense model's document frequencies as messages arrive.

    Only counts are stored. The IDF is computed on read, because each new message changes it
    for every term.
    """
    cleaner = inputs.cleaner(spark, data_dir)
    folder = job_folder(spark, output_dir, "stream-idf")
    table = StreamTable(spark, folder, "term string, df bigint", merge=_sum_by("term"))

    def extract_terms(documents: DataFrame) -> DataFrame:
        distinct_terms = F.array_distinct(fused(F.col("tokens"))).alias("terms")
        return cleaner.negated(documents).select("message_id", distinct_terms)

    def count_terms(documents: DataFrame) -> DataFrame:
        return document_frequencies(
            documents, F.array_append("terms", _DOCUMENT_COUNT_KEY)
        )

    messages = pace.read(spark, data_dir, "review_feed").select("message_id", "review")
    counts = _process_message_stream(
        table, messages, extract_terms, cleaner.is_row_wise, pace, count_terms
    )
    is_total = F.col("term") == _DOCUMENT_COUNT_KEY
    n_documents = counts.where(is_total).select("df").scalar()
    return counts.where(~is_total).withColumn(
        "idf", smooth_idf(F.col("df"), n_documents)
    )


def stream_update_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    c: float = 1.0,
) -> DataFrame:
    """Update the released sparse classifier with each uploaded file of labelled reviews.

    The weights depend only on additive per-term statistics accumulated from the files. Arrival
    order, batch boundaries and restarts therefore have no effect, and old files are never re-read.
    ``c`` is the inverse strength of regularization towards the initial weights. Each release holds
    a complete model and its batch's ``applied_files`` and ``quarantine`` tables. The result lists
    the initial and updated weight of each term.
    """
    folder = job_folder(spark, output_dir, "stream-classifier")
    if release := latest_release(spark, folder):
        model = replace(
            SparseModel.load(release), classifier=Classifier.load(release, "start")
        )
    else:
        model = inputs.load_sparse_model(spark, data_dir, model_dir)
    prior = model.classifier

    def load_stats() -> Evidence:
        release = latest_release(spark, folder)
        return Evidence.load(release, prior) if release else Evidence.none(prior)

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if find_release(spark, folder, batch_id):
            return
        records = checkpoint(vet_uploads(ensure_min_partitions(batch_df)))
        examples = inputs.labelled(records)
        stats = load_stats() + Evidence.of(
            model.features(examples), ["file_id", "record_no"], prior
        )
        with publish(spark, folder, batch_id) as release:
            replace(model, classifier=stats.adjust(prior, c)).save(release)
            prior.save(release, "start")
            stats.save(release)
            release.write_all(
                applied_files=examples.groupBy("file_id", "uploaded_at").count(),
                quarantine=records.where(F.col("verdict") != ACCEPTED),
            )

    uploads = pace.read(spark, data_dir, "review_files")
    pace.run(spark, uploads.writeStream.foreachBatch(train_on_batch), folder)
    return replace(model, classifier=load_stats().adjust(prior, c)).term_weights(
        spark, prior
    )


def _process_message_stream(
    table: StreamTable,
    messages: DataFrame,
    digest: Callable[[DataFrame], DataFrame],
    is_row_wise: bool,
    pace: TriggerSettings,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write deduplicated messages to the table after applying ``digest`` and ``transform_batch``.

    A row-wise ``digest`` runs before deduplication, so its output is shuffled instead of the text.
    A word table too large for row-wise lookup needs a join, which has to run per micro-batch.
    """
    deduplicate = partial(
        first_deliveries, keys=["message_id"], within=pace.repeats_within
    )
    if is_row_wise:
        return table.follow(deduplicate(digest(messages)), transform_batch, pace)
    return table.follow(
        deduplicate(messages), lambda df: transform_batch(digest(df)), pace
    )


def _sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column) for column in df.columns if column not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return merge
