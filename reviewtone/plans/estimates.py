"""Jobs that estimate sizes and metrics from mergeable summaries, with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtone.functions.tokens import ngrams
from reviewtone.operators.estimates import (
    approximate_auc,
    bootstrap_intervals,
    frequent_items,
)
from reviewtone.operators.evaluation import confusion_counts
from reviewtone.operators.frames import literal_table
from reviewtone.operators.sampling import SEED
from reviewtone.plans import inputs

# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4%.
_SKETCH_BITS = 16

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
_INTERMEDIATE_PARTITIONS = 256


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of the embedding, phrase and term tables, shuffling only sketches."""
    items_by_kind = {
        "words": F.col("tokens"),
        "pairs": ngrams(F.col("tokens"), (2, 2)),
        "terms": inputs.load_term_settings(spark, data_dir).terms("review"),
    }
    sizes = (
        inputs.negated_reviews(spark, data_dir)
        .select(
            F.posexplode_outer(F.array(*items_by_kind.values())).alias("at", "items")
        )
        .select("at", F.explode_outer("items").alias("item"))
        .withColumn("relay", F.spark_partition_id() % _INTERMEDIATE_PARTITIONS)
        .groupBy("at", "relay")
        .agg(
            F.count("item").alias("n"),
            F.hll_sketch_agg("item", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("at")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )
    kind_names = literal_table(
        spark, at=range(len(items_by_kind)), kind=list(items_by_kind)
    )
    return kind_names.join(sizes, "at", "left").drop("at").fillna(0)


def approx_top_terms(
    spark: SparkSession, data_dir: str, *, top: int = 10_000, resolution: int = 500_000
) -> DataFrame:
    """Find the most frequent terms, with a count error of at most total count / ``resolution``."""
    terms = inputs.load_term_settings(spark, data_dir).terms("review")
    documents = inputs.reviews(spark, data_dir).select(terms.alias("terms"))
    return frequent_items(documents, "terms", top, resolution).toDF("term", "cf")


def approx_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: tuple[int, ...] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute per-class percentiles of cleaned review length from a length histogram.

    A corpus of T tokens has at most about ``sqrt(2 * T)`` distinct lengths, so the histogram stays
    small without bucketing.
    """
    reviews = inputs.labelled(inputs.negated_reviews(spark, data_dir))
    length = F.size("tokens").cast("long").alias("length")
    class_window = Window.partitionBy("sentiment")
    histogram = reviews.groupBy("sentiment", length).count()
    candidates = histogram.withColumns(
        {
            "n": F.sum("count").over(class_window),
            "up_to_here": F.sum("count").over(class_window.orderBy("length")),
        }
    ).withColumn("percentile", F.explode(F.lit(list(percentiles))))
    eligible = candidates.where("100 * up_to_here >= percentile * n")
    return eligible.groupBy("sentiment", "percentile", "n").agg(
        F.min("length").alias("n_tokens")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.004, without sorting the scores."""
    return approximate_auc(inputs.scores(spark, data_dir), ["run_name"])


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute bootstrap confidence intervals for each run's accuracy, precision, recall and F1."""
    counts = confusion_counts(inputs.scores(spark, data_dir), ["run_name"])
    return bootstrap_intervals(counts, ["run_name"], confidence, seed=seed)
