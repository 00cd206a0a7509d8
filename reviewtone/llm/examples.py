"""Bounded stratified sampling for classifiers that train on a subset of the labelled rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtone.operators.frames import collect_bounded

MAX_LABELS = 1_000


def count_labels(df: DataFrame, distinct: str | None = None) -> dict:
    """Count rows per non-null ``label``, raising if there are more than :data:`MAX_LABELS` labels.

    If ``distinct`` is given, return that column's approximate distinct count per label instead.
    """
    count_expr = F.approx_count_distinct(distinct) if distinct else F.count("*")
    counts = df.where(F.isnotnull("label")).groupBy("label").agg(count_expr)
    return dict(sorted(collect_bounded(counts, MAX_LABELS, "the list of labels")))


def sample_per_label(df: DataFrame, counts: dict, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``(label, key)`` rows per label, ranked from 1 in ``place``.

    Keys with the smallest hashes are selected, so the sample is independent of partitioning and
    row order. The ``counts`` from :func:`count_labels` set a threshold that filters out nearly all
    other rows before the shuffle.
    """
    hash_fraction = F.pmod(F.xxhash64(key), 2**53) / 2**53
    oversample_size = limit + 5 * limit**0.5
    rates = [
        F.when(F.col("label") == label, oversample_size / max(n, 1))
        for label, n in counts.items()
    ]
    candidates = (
        df.where(hash_fraction < F.coalesce(*rates, F.lit(0.0)))
        .select("label", key)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(hash_fraction))
    return candidates.withColumn("place", row_number).where(F.col("place") <= limit)
