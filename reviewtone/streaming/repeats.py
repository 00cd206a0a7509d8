"""Stream deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(
    stream: DataFrame, keys: list[str], within: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late or how often duplicates arrive.

    Spark's stateful deduplication shuffles all rows with the same key to one task. Each Arrow batch
    is deduplicated locally first, so that a hot key does not overload a single executor.

    If all duplicates arrive ``within`` a known duration such as ``7 days``, older keys are evicted
    to bound the state. The watermark uses processing time rather than event time, so a first
    delivery is never dropped as late. A duplicate that arrives after that may be treated as new.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_rows["at_min"].to_numpy())

    locally_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    if within is None:
        return locally_deduped.dropDuplicates(keys)
    watermarked = locally_deduped.withColumn(
        "_read_at", F.current_timestamp()
    ).withWatermark("_read_at", within)
    return watermarked.dropDuplicatesWithinWatermark(keys).drop("_read_at")
