"""Jobs that evaluate training runs from their logged hold-out scores.

Rows with an invalid label or score are excluded, and the remaining rows are deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.labels import POSITIVE, binarize
from reviewtone.functions.metrics import METRICS, metric
from reviewtone.functions.negation import has_negation
from reviewtone.functions.text import normalize, null_to_empty
from reviewtone.functions.tokens import split_tokens
from reviewtone.operators.evaluation import (
    THRESHOLD,
    confusion_cells,
    confusion_counts,
    evaluate,
    is_correct_prediction,
    count_rows_by_status,
    threshold_counts,
    write_report,
)
from reviewtone.operators.ordered import top_per_group
from reviewtone.plans import inputs
from reviewtone.sources.storage import job_folder, materialize, publish
from reviewtone.sources.tables import read_table

_RUN_KEY = ["run_name"]


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each run's five metrics, confusion matrix and excluded row counts."""
    status_counts = count_rows_by_status(read_table(spark, data_dir, "score_log"))
    with publish(spark, job_folder(spark, output_dir, "report")) as release:
        return write_report(
            inputs.scores(spark, data_dir), _RUN_KEY, release, left_out=status_counts
        )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and flag the high-count cells."""
    return confusion_cells(
        confusion_counts(inputs.scores(spark, data_dir), _RUN_KEY), _RUN_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves, one point per distinct score."""
    return threshold_counts(inputs.scores(spark, data_dir), _RUN_KEY).select(
        "run_name",
        "threshold",
        "tp",
        "fp",
        F.expr("try_divide(tp, tp + fn) AS tpr"),
        F.expr("try_divide(fp, fp + tn) AS fpr"),
        metric("precision"),
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest threshold that maximizes each run's F1, plus the default-threshold F1."""
    candidates = threshold_counts(inputs.scores(spark, data_dir), _RUN_KEY).select(
        "*", metric("f1")
    )

    # The default threshold gives the same predictions as the lowest candidate above 0.5.
    best_per_run = candidates.groupBy("run_name").agg(
        F.expr("max(struct(f1, threshold, tp, fp, fn)) AS best"),
        F.expr(
            f"min_by(f1, threshold) FILTER (WHERE threshold > {THRESHOLD}) AS default_f1"
        ),
    )
    return best_per_run.selectExpr(
        "run_name",
        *[f"best.{name}" for name in ("threshold", "tp", "fp", "fn", "f1")],
        "coalesce(default_f1, 0D) AS default_f1",
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare each run's probabilities with the observed positive rate in equal-width bins."""
    p = F.col("p_positive")
    target = binarize(F.col("label"))
    score_bin = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int").alias("bin")
    return (
        inputs.scores(spark, data_dir)
        .groupBy("run_name", score_bin)
        .agg(
            F.count("*").alias("n"),
            F.avg(p).alias("mean_p"),
            F.avg(target).alias("positive_share"),
            F.avg((p - target) ** 2).alias("brier"),
        )
    )


def metrics_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run per film to find where it performs poorly."""
    reviews = read_table(spark, data_dir, "reviews").where("film_id IS NOT NULL")
    return _metrics_by_segment(inputs.scores(spark, data_dir), reviews, "film_id")


def metrics_by_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run separately on reviews with and without negated words."""
    negated = has_negation(normalize(F.col("review")))
    reviews = inputs.reviews(spark, data_dir).withColumn("negated", negated)
    return _metrics_by_segment(inputs.scores(spark, data_dir), reviews, "negated")


def metrics_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run by review length to see whether it performs worse on short reviews.

    Each bucket starts at ``min_words`` (0 or a power of two) and ends before the next power of two.
    """
    n_words = F.size(split_tokens(null_to_empty(F.col("review"))))
    length_bucket = F.expr("if(n_words = 0, 0, shiftleft(1, length(bin(n_words)) - 1))")
    reviews = inputs.reviews(spark, data_dir).withColumn("n_words", n_words)
    bucketed = reviews.withColumn("min_words", length_bucket)
    return _metrics_by_segment(inputs.scores(spark, data_dir), bucketed, "min_words")


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of runs, count correct and incorrect predictions on the reviews both scored.

    Reviews are first grouped by their pattern of per-run outcomes. Runs are paired once per
    distinct pattern, so the cost of pairing does not grow with the number of reviews.
    """
    outcome = F.struct("run_name", is_correct_prediction().alias("right"))
    pattern_counts = (
        inputs.scores(spark, data_dir)
        .groupBy("review_id")
        .agg(F.sort_array(F.collect_list(outcome)).alias("runs"))
        .groupBy("runs")
        .agg(F.count("*").alias("reviews"))
    )
    run_pairs = pattern_counts.selectExpr(
        "*", "posexplode(runs) AS (at, a)"
    ).selectExpr("reviews", "a", "explode(slice(runs, at + 2, size(runs))) AS b")
    return run_pairs.groupBy(
        F.expr("a.run_name AS run_a"), F.expr("b.run_name AS run_b")
    ).agg(
        F.sum("reviews").alias("n"),
        F.expr("sum(if(a.right AND b.right, reviews, 0)) AS both_right"),
        F.expr("sum(if(a.right AND NOT b.right, reviews, 0)) AS only_a"),
        F.expr("sum(if(NOT a.right AND b.right, reviews, 0)) AS only_b"),
        F.expr("sum(if(NOT a.right AND NOT b.right, reviews, 0)) AS both_wrong"),
    )


def confident_errors(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """List each run's most confident false positives and false negatives, with the review text."""
    p = F.col("p_positive")
    order_by = [F.when(F.col("label") == POSITIVE, p).otherwise(-p), "review_id"]
    errors = inputs.scores(spark, data_dir).where(~is_correct_prediction())
    top_errors = materialize(
        top_per_group(errors, ["run_name", "label"], order_by, top)
    )

    # The materialized errors have a known size, so Spark can broadcast their ids for the semi join.
    # The outer join alone would shuffle every review's text.
    texts = read_table(spark, data_dir, "reviews").join(
        top_errors, "review_id", "left_semi"
    )
    return top_errors.join(texts, "review_id", "left").select(
        "run_name", "label", "rank", "review_id", "p_positive", "review"
    )


def _metrics_by_segment(
    scores: DataFrame, reviews: DataFrame, segment: str
) -> DataFrame:
    segmented = scores.join(reviews.select("review_id", segment), "review_id")
    return evaluate(segmented, ["run_name", segment]).select(
        "run_name", segment, "n", *METRICS
    )
