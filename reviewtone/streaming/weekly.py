"""Weekly releases of the sparse model from uploads that may arrive late and out of order.

Uploads and messages are each cleaned once and written to append-only tables. Releases and
predictions are derived from those tables and refreshed after every micro-batch:

- The optional ``upload_marks`` table holds watermarks, in which the uploader declares that exactly
  ``n_files`` files were uploaded before ``complete_until``. A week is then *closed* only when a
  watermark covers it and all those files have arrived. Until then its release is not trained, and
  dependent messages stay pending. Without that table, a week closes when the feed moves past it.
- A file that arrives for a closed week is ``late``. The affected releases are retrained, and the
  messages that they scored are rescored.

Once all input has arrived, the predictions therefore match those of a single batch run.
"""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import map_concurrently, run_concurrently
from reviewtone.functions.labels import binarize
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.frames import collect_bounded, ensure_min_partitions
from reviewtone.operators.tfidf import Vectorizer
from reviewtone.sources.review_csv import ACCEPTED, vet_uploads
from reviewtone.sources.segments import SegmentedTable
from reviewtone.sources.storage import (
    Release,
    checkpoint,
    exists,
    latest_release,
    publish,
)
from reviewtone.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_MARKS = 100_000

# ``day`` is the Monday after an upload; ``monday`` is the Monday on or before a message's arrival.
_UPLOAD_SCHEMA = """
    file_id bigint, record_no bigint, uploaded_at timestamp_ntz, day date, late boolean,
    verdict string, rejected string, target int, cleaned string
"""
_MESSAGE_SCHEMA = "message_id bigint, monday date, cleaned string"
_PREDICTION_SCHEMA = """
    message_id bigint, release_day date, n_terms bigint, p_positive double, predicted string,
    basis string
"""


def next_monday(timestamp_col: str) -> Column:
    """Return the first Monday after the date in ``timestamp_col``."""
    return F.next_day(F.col(timestamp_col).cast("date"), "Monday")


class UploadLog:
    """Stores all uploaded records after validation and cleaning, and tracks their completeness."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.table = SegmentedTable(spark, f"{folder}/uploads", _UPLOAD_SCHEMA)
        self._spark, self._data_dir = spark, data_dir
        self._n_examples = self._tally(self.table.read())

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Append the records of a micro-batch."""
        stored_df = self.table.add(
            records.select(self.table.read([]).columns), batch_id
        )
        self._n_examples += self._tally(stored_df)
        if n_late := stored_df.where("late AND record_no IS NULL").count():
            log.warning(
                "%d files came after their week was closed; revising its releases",
                n_late,
            )

    def examples(self, cutoff: date) -> DataFrame:
        """Return the labelled records uploaded in the weeks before ``cutoff``."""
        return self.table.read().where(F.isnotnull("target") & (F.col("day") <= cutoff))

    def n_examples(self, cutoff: date, targets: tuple[int, ...] = (0, 1)) -> int:
        """Count the :meth:`examples` whose target is in ``targets``."""
        counts = self._n_examples.items()
        return sum(
            n for (day, target), n in counts if day <= cutoff and target in targets
        )

    def release_days(self) -> list[date]:
        """Return the Monday after each week that has training examples."""
        return sorted({day for day, _ in self._n_examples})

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records, with the rejection reason in ``verdict``."""
        return self.table.read().where(~F.col("verdict").isin(ACCEPTED, "header"))

    def closed_until(self) -> date:
        """Return the date before which uploads are complete (``date.max`` if no watermark table)."""
        if not exists(self._spark, f"{self._data_dir}/upload_marks.parquet"):
            return date.max
        watermarks_df = read_table(self._spark, self._data_dir, "upload_marks").dropna()
        watermarks = sorted(
            collect_bounded(watermarks_df, MAX_MARKS, "the table of upload marks")
        )
        cutoffs = (
            watermarks_df.agg(F.collect_list("complete_until")).scalar().alias("times")
        )
        files = (
            self.table.read()
            .where("record_no IS NULL")
            .select("file_id", "uploaded_at")
        )
        bucket = F.size(
            F.filter("times", lambda cutoff: cutoff <= F.col("uploaded_at"))
        )
        file_counts = dict(
            files.distinct().select("*", cutoffs).groupBy(bucket).count().collect()
        )
        complete_until, n_files = date.min, 0
        for index, watermark in enumerate(watermarks):
            n_files += file_counts.get(index, 0)
            if n_files >= watermark.n_files:
                complete_until = watermark.complete_until.date()
        return complete_until

    @staticmethod
    def _tally(records: DataFrame) -> Counter:
        counts = (
            records.dropna(subset="target").groupBy("day", "target").count().collect()
        )
        return Counter({(day, target): n for day, target, n in counts})


class WeeklyReleases:
    """Manages the models that go live on the Monday after each week with training examples.

    Each is trained on all examples before its release day and uses the cleaner of ``base_model``.
    Examples are append-only, so their count shows whether a release is stale. Weeks that produce
    no model are also recorded, and superseded releases remain in storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        uploads: UploadLog,
        base_model: SparseModel,
    ):
        self._spark = spark
        self._folder = folder
        self._uploads = uploads
        self._saved = base_model
        self._loaded: dict[Release, SparseModel] = {}

    def live_on(self, week_starts: list[date]) -> list[tuple[date | None, SparseModel]]:
        """Return the active release day and model for each week, defaulting to the base model."""
        days = [day for day in self._uploads.release_days() if day <= max(week_starts)]
        releases = dict(
            zip(days, map_concurrently(self._spark, self._up_to_date, days))
        )
        model_days = [day for day in days if releases[day].has("classifier")]
        active_days = [
            max((day for day in model_days if day <= week), default=None)
            for week in week_starts
        ]
        active_releases = {releases[day] for day in active_days if day}
        self._loaded = {
            r: self._loaded.get(r) or SparseModel.load(r) for r in active_releases
        }
        return [
            (day, self._loaded[releases[day]] if day else self._saved)
            for day in active_days
        ]

    def _up_to_date(self, day: date) -> Release:
        folder = f"{self._folder}/releases/{day}"
        n_examples = self._uploads.n_examples(day)
        metadata = {"day": str(day), "n_examples": n_examples}
        release = latest_release(self._spark, folder)
        if release and release.read_json("release.json") == metadata:
            return release
        with publish(self._spark, folder) as release:
            release.write_json("release.json", metadata)
            if 0 < self._uploads.n_examples(day, targets=(1,)) < n_examples:
                examples = self._uploads.examples(day)
                vectorizer = Vectorizer.fit(
                    examples, "cleaned", self._saved.vectorizer.settings
                )
                if vectorizer.size:
                    model = SparseModel.fit_weights(examples, "cleaned", vectorizer)
                    replace(model, cleaner=self._saved.cleaner).save(release)
        return release


class WeeklyLabels:
    """Maintains a prediction for each message from the release that was active when it arrived.

    Predictions are append-only. Each has a version key, ``basis``, made of its week and the number
    of examples before that week. Each commit records the current version of every week, so a
    backfill hides the superseded rows in the same atomic commit that adds their replacements.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, base_model: SparseModel
    ):
        self.uploads = UploadLog(spark, data_dir, folder)
        self._spark, self._saved = spark, base_model
        self._releases = WeeklyReleases(spark, folder, self.uploads, base_model)
        self._messages = SegmentedTable(spark, f"{folder}/messages", _MESSAGE_SCHEMA)
        self._predictions = SegmentedTable(
            spark, f"{folder}/predictions", _PREDICTION_SCHEMA
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Replace the ``review`` column with its ``cleaned`` text."""
        return self._saved.cleaner.text(df).drop("review")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently write a micro-batch of files and new messages, then refresh predictions."""
        batch_df = checkpoint(batch_df)

        def write_uploads() -> None:
            if not self.uploads.table.has_step(batch_id):
                records = self.clean(
                    vet_uploads(
                        ensure_min_partitions(batch_df.dropna(subset="file_id")), True
                    )
                )
                day = next_monday("uploaded_at")
                scored_weeks = self._state()["basis"]
                is_late = (
                    day <= date.fromisoformat(max(scored_weeks))
                    if scored_weeks
                    else F.lit(False)
                )
                new_columns = {
                    "day": day,
                    "late": is_late,
                    "target": binarize(F.col("sentiment")),
                }
                self.uploads.add(records.withColumns(new_columns), batch_id)

        def write_messages() -> None:
            if not self._messages.has_step(batch_id):
                messages = batch_df.dropna(subset="message_id")
                cleaned_df = (
                    messages if "cleaned" in batch_df.columns else self.clean(messages)
                )
                self._messages.add(
                    cleaned_df.select("message_id", "monday", "cleaned"), batch_id
                )

        run_concurrently(self._spark, write_uploads, write_messages)
        self.catch_up()

    def catch_up(self) -> None:
        """Score new messages in closed weeks, and rescore any week whose version has changed."""
        state = self._state()
        new_messages, n_batches = self._messages.since(state["n_batches"])
        incoming_weeks = {
            str(week) for (week,) in new_messages.select("monday").distinct().collect()
        }
        weeks = sorted({*state["basis"], *state["waiting"], *incoming_weeks})
        closed_until = max([str(self.uploads.closed_until()), *state["basis"]])
        versions = {
            week: f"{week}/{self.uploads.n_examples(date.fromisoformat(week))}"
            for week in weeks
            if week <= closed_until
        }
        if pending_weeks := [week for week in weeks if week not in versions]:
            log.warning(
                "the messages from %s on wait for uploads to be complete",
                pending_weeks[0],
            )
        stale_weeks = [
            week for week in versions if versions[week] != state["basis"].get(week)
        ]
        if stale_weeks or n_batches > state["n_batches"]:
            messages_by_week = dict.fromkeys(
                incoming_weeks & versions.keys(), new_messages
            )
            messages_by_week |= dict.fromkeys(stale_weeks, self._messages.read())
            new_state = {
                "n_batches": n_batches,
                "basis": versions,
                "waiting": pending_weeks,
            }
            self._predictions.add(
                self._label(messages_by_week, versions), notes=new_state
            )

    def predictions(self) -> DataFrame:
        """Return the current prediction for each message whose week is closed."""
        is_current = F.col("basis").isin(list(self._state()["basis"].values()))
        return self._predictions.read().where(is_current).drop("basis")

    def _label(
        self, messages_by_week: dict[str, DataFrame], versions: dict[str, str]
    ) -> DataFrame:
        prediction_dfs = [self._predictions.read([])]
        active_models = (
            self._releases.live_on([*map(date.fromisoformat, messages_by_week)])
            if messages_by_week
            else []
        )
        for (week, messages), (day, model) in zip(
            messages_by_week.items(), active_models
        ):
            week_df = messages.where(
                F.col("monday") == date.fromisoformat(week)
            ).withColumns(
                {"release_day": F.lit(day).cast("date"), "basis": F.lit(versions[week])}
            )
            scored_df = replace(model, cleaner=None).score(week_df, "cleaned")
            prediction_dfs.append(scored_df.select(prediction_dfs[0].columns))
        return reduce(DataFrame.union, prediction_dfs)

    def _state(self) -> dict:
        return self._predictions.notes() or {"n_batches": 0, "basis": {}, "waiting": []}
