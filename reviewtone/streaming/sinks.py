"""Trigger settings and a table sink that commits each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reviewtone.sources.segments import SegmentedTable
from reviewtone.sources.tables import read_table_stream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MAX_LISTED_FILES = 10_000


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger, rate limit and deduplication settings for a streaming query.

    Without an ``interval``, such as ``1 minute``, the query processes all available data and stops.

    Rows are processed in their input partition, so a micro-batch of one small file runs as a single
    task. If such batches are common, set ``tasks_per_batch`` to repartition first (a shuffle).

    Deduplication state is kept indefinitely by default. If the producer stops retrying after some
    time, set ``repeats_within``, such as ``7 days``, to evict older ids. It must also cover the
    stream's longest outage, and cannot be enabled or disabled for an existing checkpoint.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    tasks_per_batch: int | None = None
    repeats_within: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        stream = read_table_stream(spark, data_dir, table, self.files_per_batch)
        return (
            stream.repartition(self.tasks_per_batch) if self.tasks_per_batch else stream
        )

    def list_files(self, spark: SparkSession, folder: str) -> DataFrame:
        """Stream the ``path`` of each new file in a folder, limiting the files per trigger."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        max_files = self.files_per_batch or _MAX_LISTED_FILES
        files = spark.readStream.load(
            folder, "binaryFile", schema, maxFilesPerTrigger=max_files
        )
        return files.select("path")

    def run(self, spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
        """Run a streaming query with its checkpoint in ``folder``.

        Deduplication state is kept on disk in RocksDB, unless the session sets another state store.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            query = writer.start()
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class StreamTable(SegmentedTable):
    """An idempotent table sink with one commit per micro-batch."""

    def follow(
        self,
        stream: DataFrame,
        transform_batch: Callable[[DataFrame], DataFrame],
        pace: TriggerSettings,
    ) -> DataFrame:
        """Transform and write each micro-batch, and return the table when ``stream`` stops."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.has_step(batch_id):
                # A replayed batch must still be fully consumed for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.add(transform_batch(batch_df), batch_id)

        pace.run(self.spark, stream.writeStream.foreachBatch(write_batch), self.folder)
        return self.read()
