"""Backfill predictions for all reviews, month by month, into a table partitioned by month and model.

Writes are append-only, under ``predictions/month=<month>/attempt=<attempt>/model=<model>``. A
published ledger maps each finished month to its committed attempt, so rows from interrupted or
superseded attempts are never read and a reprocessed month is replaced atomically. Each attempt id
starts with a fingerprint of its reviews and models, which is used to detect stale months.
"""

import uuid
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import map_concurrently
from reviewtone.models.pair import unpivot_margins, with_model_margins
from reviewtone.operators.frames import digest, checksum_expr
from reviewtone.plans import inputs
from reviewtone.sources.storage import job_folder, latest_release, materialize, publish
from reviewtone.sources.tables import read_table

_PREDICTION_SCHEMA = (
    "review_id bigint, model string, month string, p_positive double, predicted string"
)
_MONTH_EXPR = "coalesce(date_format(date(posted_at), 'yyyy-MM'), 'unknown')"


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    redo: Sequence[str] = (),
    refresh: bool = False,
) -> DataFrame:
    """Score every review with both released models, skipping finished months.

    A single scan stages the pending reviews in a table partitioned by month. Months are then scored
    and committed independently, several at a time, so an interruption loses only those in progress.
    ``redo`` lists finished months to reprocess, as ``YYYY-MM`` or ``unknown``.

    With ``refresh``, an extra scan detects stale months, which are also reprocessed. A month is
    stale if its reviews were added, updated or deleted, or if it was scored by different models.
    """
    folder = job_folder(spark, output_dir, "backfill")
    finished, ledger_lock = _read_finished_months(spark, folder), Lock()
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "month", F.expr(_MONTH_EXPR)
    )
    models = inputs.load_models(spark, data_dir, model_dir)
    models_digest = digest(*models)
    if refresh:
        current_fingerprints = _compute_month_fingerprints(reviews, models_digest)
        if finished.keys() - current_fingerprints.keys():
            finished = {
                month: attempt
                for month, attempt in finished.items()
                if month in current_fingerprints
            }
            _write_ledger(spark, folder, finished)
        stale = [
            month
            for month in finished
            if not finished[month].startswith(current_fingerprints[month])
        ]
        redo = [*redo, *stale]

    pending = reviews.where(~F.col("month").isin(sorted(finished.keys() - set(redo))))
    by_month = pending.select("review_id", "review", "month").hint("rebalance", "month")
    pending = materialize(by_month, partition_by=["month"])
    pending_fingerprints = _compute_month_fingerprints(pending, models_digest)
    scored = unpivot_margins(with_model_margins(pending, *models), "review_id", "month")

    def write_and_commit_month(month: str) -> None:
        attempt = f"{pending_fingerprints[month]}-{uuid.uuid4().hex[:12]}"
        scored.where(F.col("month") == month).drop("month", "margin").write.parquet(
            _attempt_folder(folder, month, attempt), partitionBy="model"
        )
        with ledger_lock:
            _write_ledger(spark, folder, finished | {month: attempt})
            finished[month] = attempt

    map_concurrently(spark, write_and_commit_month, sorted(pending_fingerprints))
    return read_backfill(spark, folder)


def read_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions for all finished months."""
    paths = [
        _attempt_folder(folder, *entry)
        for entry in _read_finished_months(spark, folder).items()
    ]
    if not paths:
        return spark.createDataFrame([], _PREDICTION_SCHEMA)
    reader = spark.read.schema(f"{_PREDICTION_SCHEMA}, attempt string")
    predictions = reader.option("basePath", f"{folder}/predictions").parquet(*paths)
    return predictions.select("review_id", "model", "month", "p_positive", "predicted")


def _compute_month_fingerprints(
    reviews: DataFrame, models_digest: str
) -> dict[str, str]:
    """Hash each month's reviews with the models' digest. Only one row per month is collected."""
    checksums = reviews.groupBy("month").agg(
        F.expr(checksum_expr("review_id", "review"))
    )
    return {
        month: digest(checksum, models_digest)
        for month, checksum in checksums.collect()
    }


def _write_ledger(spark: SparkSession, folder: str, finished: dict[str, str]) -> None:
    with publish(spark, f"{folder}/ledger") as ledger:
        ledger.write_json("months.json", finished)


def _read_finished_months(spark: SparkSession, folder: str) -> dict[str, str]:
    ledger = latest_release(spark, f"{folder}/ledger")
    return ledger.read_json("months.json") if ledger else {}


def _attempt_folder(folder: str, month: str, attempt: str) -> str:
    return f"{folder}/predictions/month={month}/attempt={attempt}"
