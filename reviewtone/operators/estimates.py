"""Approximate aggregations with error bounds, for when exact results are too expensive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.labels import NEGATIVE, POSITIVE
from reviewtone.functions.metrics import COUNT_METRICS, COUNTS, metric
from reviewtone.operators.sampling import SEED


def frequent_items(df: DataFrame, items_col: str, k: int, resolution: int) -> DataFrame:
    """Estimate the ``k`` most frequent strings in the array column ``items_col`` as ``(item, n)``.

    With T elements in total, counts are never overestimated and are underestimated by at most
    ``T / resolution``. Each task emits a summary of at most ``max(k, resolution)`` counters
    (Misra and Gries, 1982), so the long tail of rare items is never shuffled.
    """
    capacity = max(k, resolution)

    def merge_and_prune(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("item", use_threads=False)
        totals = grouped.aggregate([("n", "sum")])
        counts = totals["n_sum"].to_numpy()
        if len(counts) <= capacity:
            return pa.table({"item": totals["item"], "n": counts})
        order = np.argsort(-counts, kind="stable")
        top_indices = order[:capacity]
        decrement = counts[order[capacity]]
        return pa.table(
            {
                "item": totals["item"].take(top_indices),
                "n": counts[top_indices] - decrement,
            }
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            batch_counts = pc.value_counts(batch[items_col].flatten())
            partial_counts.append(pa.table(batch_counts.flatten(), names=["item", "n"]))
            if sum(map(len, partial_counts)) > 4 * capacity:
                partial_counts = [merge_and_prune(partial_counts)]
        if partial_counts:
            yield from merge_and_prune(partial_counts).to_batches()

    summaries_df = df.select(items_col).mapInArrow(
        summarize_partition, "item string, n bigint"
    )
    estimates_df = summaries_df.groupBy("item").agg(F.sum("n").alias("n"))
    return estimates_df.orderBy(F.desc("n"), "item").limit(k)


def approximate_auc(
    scored_df: DataFrame, by: Sequence[str], n_quantiles: int = 400
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and a ``roc_auc`` accurate to ``1.5 / n_quantiles``.

    Each class's scores are summarized as evenly spaced quantiles using a mergeable sketch.
    Unlike fixed bins, quantiles adapt to skewed score distributions.
    """
    levels = f"from_json('{[(i + 0.5) / n_quantiles for i in range(n_quantiles)]}', 'array<double>')"
    agg_exprs = []
    for label in (POSITIVE, NEGATIVE):
        class_score = f"if(label = '{label}', p_positive, NULL)"
        agg_exprs.append(F.expr(f"count({class_score}) AS n_{label}"))
        agg_exprs.append(
            F.expr(
                f"percentile_approx({class_score}, {levels}, {10 * n_quantiles}) AS {label}"
            )
        )
    concordant_pairs = f"""
        aggregate({POSITIVE}, 0D, (all, high) ->
            aggregate({NEGATIVE}, all, (sum, low) -> sum + (1 + sign(high - low)) / 2))
    """
    return (
        scored_df.groupBy(*by)
        .agg(*agg_exprs)
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            f"{concordant_pairs} / {n_quantiles**2} AS roc_auc",
        )
    )


def bootstrap_intervals(
    counts_df: DataFrame,
    by: Sequence[str],
    confidence: float = 0.95,
    n_resamples: int = 4000,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap confidence intervals from confusion counts.

    Returns ``(metric, n, value, low, high)`` rows for each group. Resampling n rows with
    replacement affects the metrics only through the four counts, which are multinomial. The
    counts are sampled directly, so the cost does not depend on n.
    """

    @F.arrow_udf("array<array<bigint>>")
    def resample(group_counts: pa.Array) -> pa.Array:
        samples = [
            np.random.default_rng(seed).multinomial(
                counts.sum(), counts / counts.sum(), n_resamples
            )
            for counts in group_counts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(
            [group.tolist() for group in samples], pa.list_(pa.list_(pa.int64()))
        )

    def compute_count_metrics(df: DataFrame) -> DataFrame:
        wide_df = df.select(
            *by, F.expr("tp + fn + fp + tn AS n"), *map(metric, COUNT_METRICS)
        )
        return wide_df.unpivot([*by, "n"], list(COUNT_METRICS), "metric", "value")

    samples_df = counts_df.select(
        *by, F.explode_outer(resample(F.array(*COUNTS))).alias("cells")
    ).select(*by, *[F.col("cells")[i].alias(name) for i, name in enumerate(COUNTS)])
    tail_prob = (1 - confidence) / 2
    low = F.percentile("value", tail_prob)
    high = F.percentile("value", 1 - tail_prob)
    intervals_df = (
        compute_count_metrics(samples_df)
        .groupBy(*by, "metric")
        .agg(low.alias("low"), high.alias("high"))
    )
    joined_df = compute_count_metrics(counts_df).join(intervals_df, [*by, "metric"])
    return joined_df.select(*by, "metric", "n", "value", "low", "high")
