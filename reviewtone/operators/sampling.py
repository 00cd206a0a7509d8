"""Deterministic sampling: synthetic rows, exact holdout splits and equal-sized folds.

Randomness comes from hashing ids with a seed, so results are independent of row order,
partitioning and task retries.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.arrays import constant
from reviewtone.functions.labels import NEGATIVE
from reviewtone.operators.frames import collect_bounded

SEED = 42
TEST_FRACTION = 0.2
SYNTHETIC_ROWS = 500

_MAX_TEMPLATES = 100_000
_BITS_PER_STEP = 10
_MAX_ROWS_AT_A_CUT = 50_000


def sample_negatives(
    templates: DataFrame, count: int = SYNTHETIC_ROWS, seed: int = SEED
) -> DataFrame:
    """``(draw, review, sentiment)``: negative rows 1 to ``count``, drawn with replacement."""
    rows = collect_bounded(
        templates.select("sentence"), _MAX_TEMPLATES, "the template table"
    )
    sentences = sorted(sentence for (sentence,) in rows)
    if count and not sentences:
        raise ValueError("synthetic rows need at least one template")
    template_index = F.pmod(
        F.xxhash64(F.lit("template"), F.lit(seed), "id"), len(sentences) or 1
    )
    return templates.sparkSession.range(
        1, count + 1, numPartitions=count // 10**6 + 1
    ).select(
        F.col("id").alias("draw"),
        F.get(constant(sentences, "array<string>"), template_index.cast("int")).alias(
            "review"
        ),
        F.lit(NEGATIVE).alias("sentiment"),
    )


def synthetic_reviews(
    reviews: DataFrame,
    templates: DataFrame,
    count: int = SYNTHETIC_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic reviews with ids starting after the maximum ``review_id`` in ``reviews``."""
    max_id = reviews.agg(F.max("review_id")).first()[0] or 0
    return sample_negatives(templates, count, seed).select(
        (F.col("draw") + max_id).alias("review_id"), "review", "sentiment"
    )


def append_synthetic(real_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union real and synthetic rows by column name, adding a ``synthetic`` flag."""
    return real_df.withColumn("synthetic", F.lit(False)).unionByName(
        synthetic_df.withColumn("synthetic", F.lit(True)), allowMissingColumns=True
    )


def assign_holdout_split(
    df: DataFrame,
    id_columns: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign exactly ``ceil(test_share * N)`` of the N rows to ``test`` and the rest to ``train``."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1: {test_share}")
    fraction = Fraction(str(test_share))
    split_index = _assign_random_splits(
        df, id_columns, lambda total: [math.ceil(fraction * total)], seed
    )
    return F.when(split_index == 0, "test").otherwise("train")


def assign_folds(
    df: DataFrame, id_columns: Sequence[str], n_folds: int, seed: int = SEED
) -> Column:
    """Assign each row a zero-based fold index. Fold sizes differ by at most one."""

    def get_boundaries(total: int) -> list[int]:
        return [total * fold // n_folds for fold in range(1, n_folds)]

    return _assign_random_splits(df, id_columns, get_boundaries, seed)


def _assign_random_splits(
    df: DataFrame,
    id_columns: Sequence[str],
    get_boundaries: Callable[[int], list[int]],
    seed: int,
) -> Column:
    """Assign split indices by dividing the hash-ordered rows at the ranks from ``get_boundaries``.

    Only the boundary rows are looked up. Each row's split is then found by comparing its sort key
    with theirs, so the table is neither sorted nor shuffled, and only the id columns are read here.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), *id_columns).alias("hash"), *id_columns)
    keys_df = df.select(sort_key.alias("position")).select("position.*")
    split_index = F.lit(0)
    for boundary in _find_rows_at_ranks(keys_df, get_boundaries):
        split_index += (
            sort_key >= F.struct(*map(F.lit, boundary)).cast(keys_df.schema)
        ).cast("int")
    return split_index


class _RankLocation(NamedTuple):
    """A target row's ``rank`` within the bucket of ``size`` rows that share a hash ``prefix``."""

    prefix: int
    rank: int
    size: int


def _find_rows_at_ranks(
    keys_df: DataFrame, get_boundaries: Callable[[int], list[int]]
) -> list[tuple]:
    """Find the rows at the boundary ranks using histograms of successively longer hash prefixes."""
    shift = 64 - _BITS_PER_STEP
    histogram = _hash_prefix_histogram(keys_df, shift)
    total = sum(size for _, size in histogram)
    locations = [
        _locate_rank(histogram, rank) for rank in get_boundaries(total) if rank < total
    ]
    while locations:
        candidates = keys_df.where(
            F.shiftright("hash", shift).isin([loc.prefix for loc in locations])
        )
        if shift < _BITS_PER_STEP or all(
            loc.size <= _MAX_ROWS_AT_A_CUT for loc in locations
        ):
            limit = len(locations) * _MAX_ROWS_AT_A_CUT
            rows = sorted(
                map(tuple, collect_bounded(candidates, limit, "a group of equal ids"))
            )
            return [
                [row for row in rows if row[0] >> shift == loc.prefix][loc.rank]
                for loc in locations
            ]
        shift -= _BITS_PER_STEP
        histogram = _hash_prefix_histogram(candidates, shift)
        locations = [
            _locate_rank(
                [
                    bucket
                    for bucket in histogram
                    if bucket[0] >> _BITS_PER_STEP == loc.prefix
                ],
                loc.rank,
            )
            for loc in locations
        ]
    return []


def _hash_prefix_histogram(keys_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(
        map(tuple, keys_df.groupBy(F.shiftright("hash", shift)).count().collect())
    )


def _locate_rank(histogram: list[tuple[int, int]], rank: int) -> _RankLocation:
    for prefix, size in histogram:
        if rank < size:
            return _RankLocation(prefix, rank, size)
        rank -= size
    raise RuntimeError("the table changed while it was being split")
