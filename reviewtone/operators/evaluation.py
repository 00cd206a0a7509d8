"""Evaluation metrics for DataFrames with a true ``label`` and a probability ``p_positive``.

Functions group by the columns in ``by``, or evaluate the whole DataFrame if ``by`` is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtone.functions.labels import NEGATIVE, POSITIVE, is_labelled
from reviewtone.functions.metrics import (
    COUNT_METRICS,
    COUNTS,
    METRICS,
    as_percent,
    metric,
)
from reviewtone.operators.ordered import RANGE, cut_into_ranges, running_totals
from reviewtone.sources.storage import Release, checkpoint

THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) classes, positive class first.
_CONFUSION_CELLS = {
    "tp": (POSITIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "fp": (NEGATIVE, POSITIVE),
    "tn": (NEGATIVE, NEGATIVE),
}


def is_valid_score() -> Column:
    """Return whether a logged row has a known label and a probability between 0 and 1."""
    return is_labelled(F.col("label")) & F.col("p_positive").between(0, 1)


def select_valid_scores(log_df: DataFrame) -> DataFrame:
    """Filter a score log to its valid rows and deduplicate them."""
    return (
        log_df.where(is_valid_score())
        .select("run_name", "review_id", "label", "p_positive")
        .distinct()
    )


def count_rows_by_status(log_df: DataFrame) -> DataFrame:
    """Count the total, used, duplicate and invalid (bad label or score) rows for each run."""
    counts_df = log_df.groupBy(
        "run_name", "review_id", is_valid_score().alias("usable")
    ).count()
    return counts_df.groupBy("run_name").agg(
        F.expr("sum(count) AS n_logged"),
        F.expr("count_if(usable) AS n_used"),
        F.expr("sum(count - 1) AS n_repeated"),
        F.expr("count_if(usable IS NOT TRUE) AS n_unusable"),
    )


def is_correct_prediction() -> Column:
    """Return whether the prediction at the default threshold matches the true label."""
    return (F.col("p_positive") > THRESHOLD) == (F.col("label") == POSITIVE)


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str] = (), prediction_col: str | None = None
) -> DataFrame:
    """Count ``tp``, ``fn``, ``fp`` and ``tn`` for each group.

    If ``prediction_col`` is omitted, scores above 0.5 are predicted positive.
    """
    prediction_col = (
        prediction_col or f"if(p_positive > {THRESHOLD}, '{POSITIVE}', '{NEGATIVE}')"
    )
    return scored_df.groupBy(*by).agg(
        *[
            F.expr(
                f"count_if(label = '{actual}' AND {prediction_col} = '{predicted}') AS {name}"
            )
            for name, (actual, predicted) in _CONFUSION_CELLS.items()
        ]
    )


def confusion_cells(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts.

    ``is_high`` flags counts above half of the group's largest count.
    """
    stack_args = ", ".join(
        f"'{actual}', '{predicted}', {name}"
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *by,
        "greatest(tp, fn, fp, tn) AS largest",
        f"stack(4, {stack_args}) AS (actual, predicted, n)",
    ).selectExpr(*by, "actual", "predicted", "n", "2 * n > largest AS is_high")


def count_labels_by_score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the positive (``pos``) and negative (``neg``) rows at each distinct score."""
    return scored_df.groupBy(*by, "p_positive").agg(
        F.count_if(F.col("label") == POSITIVE).alias("pos"),
        F.count_if(F.col("label") == NEGATIVE).alias("neg"),
    )


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with ``n``, the four confusion counts and the five metrics.

    ``roc_auc`` is exact: the fraction of positive-negative pairs ranked correctly, with ties
    counting as half. It is null if either class is missing. Pairs are counted without being
    materialized: first within each score range, then across ranges using their totals.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("pos", "neg", "tp", "fp", "wins")]

    def count_negatives_below(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.zeroifnull(
            F.sum("neg").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def aggregate_pairs(
        df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        concordant_pairs = F.col("wins") + F.col("pos").cast(
            "double"
        ) * count_negatives_below(partition_cols, order_col)
        return (
            df.withColumn("wins", concordant_pairs)
            .groupBy(*partition_cols)
            .agg(*sum_exprs)
        )

    score_counts_df = cut_into_ranges(
        count_labels_by_score(scored_df, by), by, ["p_positive"]
    ).selectExpr(
        "*",
        f"if(p_positive > {THRESHOLD}, pos, 0) AS tp",
        f"if(p_positive > {THRESHOLD}, neg, 0) AS fp",
        "double(pos) * neg / 2 AS wins",
    )
    totals_df = aggregate_pairs(
        aggregate_pairs(score_counts_df, [*by, RANGE], "p_positive"), by, RANGE
    ).selectExpr(
        "*",
        "pos + neg AS n",
        "pos - tp AS fn",
        "neg - fp AS tn",
        "try_divide(wins, double(pos) * neg) AS roc_auc",
    )
    return totals_df.select(*by, "n", *COUNTS, *map(metric, COUNT_METRICS), "roc_auc")


def metric_summary(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`evaluate` output into five ``(metric, n, value, percent)`` rows per group."""
    long_df = metrics_df.unpivot([*by, "n"], list(METRICS), "metric", "value")
    return long_df.select(
        *by, "metric", "n", "value", as_percent(F.col("value")).alias("percent")
    )


def threshold_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts using each distinct score as the ``threshold``.

    Scores at or above the threshold are predicted positive.
    """
    totals_df = running_totals(
        count_labels_by_score(scored_df, by), by, [F.desc("p_positive")], ["pos", "neg"]
    )
    return totals_df.selectExpr(
        *by,
        "p_positive AS threshold",
        "pos_so_far AS tp",
        "pos_total - pos_so_far AS fn",
        "neg_so_far AS fp",
        "neg_total - neg_so_far AS tn",
    )


def write_report(
    scored_df: DataFrame, by: Sequence[str], release: Release, **extra_tables: DataFrame
) -> DataFrame:
    """Write ``metrics``, ``confusion_matrix`` and any extra tables, and return the metrics."""
    metrics_df = checkpoint(evaluate(scored_df, by))
    written_tables = release.write_all(
        metrics=metric_summary(metrics_df, by),
        confusion_matrix=confusion_cells(metrics_df, by),
        **extra_tables,
    )
    return written_tables["metrics"]
