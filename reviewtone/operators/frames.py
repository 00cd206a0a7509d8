"""DataFrame utilities shared by the operators."""

import hashlib
from collections.abc import Iterable
from dataclasses import fields, is_dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few non-empty partitions.

    Text processing costs far more than the shuffle. Large tables already have enough partitions
    and are returned unchanged. Use this only on scans: getting the partition count of a join
    would execute it.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > 2 * n_cores:
        return df
    if n_partitions > n_cores / 2:
        # Check for skew: a file with a few large row groups has many splits, most of them empty.
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        if max(sizes, default=0) * n_cores <= 1.5 * sum(sizes):
            return df
    return df.repartition(n_cores)


def explode_non_null(
    df: DataFrame, items_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode the non-null elements of ``items_col`` into ``output_col``, retaining ``keep_cols``.

    With a plain ``explode``, the optimizer infers a non-empty filter and pushes it down to the
    scan, which evaluates the whole tokenizer twice. ``explode_outer`` avoids this.
    """
    return df.select(*keep_cols, F.explode_outer(items_col).alias(output_col)).where(
        F.isnotnull(output_col)
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raises ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{description} must not have more than {max_rows:,} rows")
    return rows


def literal_table(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from in-memory values, with one keyword argument per column."""
    return spark.createDataFrame(pa.table(columns))


def checksum_expr(*columns: str) -> str:
    """Return a SQL aggregate expression that checksums ``columns``, independent of row order."""
    return f"sum(xxhash64({', '.join(columns)})::decimal(20))"


def digest(*objects: object) -> str:
    """Return a short content hash of settings, models and DataFrames, independent of row order."""

    def canonicalize(obj: object) -> object:
        if isinstance(obj, DataFrame):
            return tuple(obj.selectExpr("count(*)", checksum_expr("*")).first())
        if is_dataclass(obj):
            return {
                field.name: canonicalize(getattr(obj, field.name))
                for field in fields(obj)
            }
        # Convert to built-in types because repr() truncates large arrays.
        if isinstance(obj, pa.Table):
            return obj.to_pydict()
        return obj.tolist() if isinstance(obj, np.ndarray) else obj

    return hashlib.sha256(repr([*map(canonicalize, objects)]).encode()).hexdigest()[:16]
