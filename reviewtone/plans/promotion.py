"""Retrain both models and promote each only if it outperforms the current version."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.concurrency import run_concurrently
from reviewtone.functions.labels import POSITIVE
from reviewtone.models.dense import DenseModel
from reviewtone.models.pair import unpivot_margins, with_model_margins
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.evaluation import THRESHOLD, write_report
from reviewtone.operators.frames import digest, literal_table
from reviewtone.operators.skipgram import SkipGramSettings
from reviewtone.plans import inputs, training
from reviewtone.sources.storage import Release, job_folder, latest_release, publish
from reviewtone.sources.tables import read_table
from reviewtone.sources.word_lists import WORD_LISTS, read_word_list

log = logging.getLogger(__name__)

_MODEL_KINDS = ("sparse", "dense")
_PREDICTION_KEY = ["review_id", "model"]


def promote_and_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    run_name: str | None = None,
    embedding: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Train a candidate for each model, release the better ones and rescore the archive.

    A candidate is promoted if it correctly classifies strictly more held-out reviews than the
    baseline. The baseline is loaded from ``model_dir``, falling back to the latest release in
    ``output_dir`` and then to ``data_dir``. Afterwards any job can use ``output_dir`` as its
    ``model_dir``. If the latest release was built from the same reviews and ``run_name``, only
    the rescoring is repeated. The result compares the probabilities for each review, and
    ``flipped`` flags the predicted labels that the release changes.
    """
    promotion_dir = job_folder(spark, output_dir, "promotion")
    run_info = {
        "name": run_name,
        "reviews": digest(read_table(spark, data_dir, "reviews")),
    }
    release = latest_release(spark, promotion_dir)
    if not (
        release
        and release.has("run.json")
        and release.read_json("run.json") == run_info
    ):
        candidate_dir = f"{promotion_dir}/candidates"
        baseline_dir = model_dir or (release and promotion_dir)
        *training_results, baseline_models = run_concurrently(
            spark,
            lambda: training.sparse_train_split_first(spark, data_dir, candidate_dir),
            lambda: training.dense_train_split_first(
                spark, data_dir, candidate_dir, embedding=embedding
            ),
            lambda: inputs.load_models(spark, data_dir, baseline_dir),
        )
        sparse_scores, dense_scores = (
            df.selectExpr(
                "review_id", f"'{kind}' AS model", "split", "label", "p_positive"
            )
            for kind, df in zip(_MODEL_KINDS, training_results)
        )
        candidate_scores = sparse_scores.union(dense_scores).withColumnRenamed(
            "p_positive", "p_candidate"
        )
        comparison = candidate_scores.join(
            _predict_probabilities(spark, data_dir, baseline_models, "p_saved"),
            _PREDICTION_KEY,
        )
        with publish(spark, promotion_dir) as release:
            promoted = _decide_promotions(
                release.write("comparison", comparison), release
            )
            model_versions = zip(
                _MODEL_KINDS,
                inputs.load_models(spark, data_dir, candidate_dir),
                baseline_models,
            )
            selected_models = [
                new if kind in promoted else old for kind, new, old in model_versions
            ]
            _save_models(*selected_models, data_dir, release)
            release.write_json("run.json", run_info)

    live_scores = _predict_probabilities(
        spark, data_dir, inputs.load_models(spark, data_dir, promotion_dir), "p_live"
    )
    with publish(spark, f"{promotion_dir}/archive") as archive:
        live_scores = archive.write("predictions", live_scores)
    promoted = [
        row.model for row in release.read("decisions").where("promoted").collect()
    ]
    return (
        release.read("comparison")
        .join(live_scores, _PREDICTION_KEY)
        .withColumn("promoted", F.col("model").isin(promoted))
        .withColumn(
            "flipped", (F.col("p_live") > THRESHOLD) != (F.col("p_saved") > THRESHOLD)
        )
        .select(
            *_PREDICTION_KEY,
            "split",
            "p_saved",
            "p_candidate",
            "promoted",
            "p_live",
            "flipped",
        )
    )


def _predict_probabilities(
    spark: SparkSession,
    data_dir: str,
    models: tuple[SparseModel, DenseModel],
    name: str,
) -> DataFrame:
    margins = with_model_margins(inputs.reviews(spark, data_dir), *models)
    return unpivot_margins(margins, "review_id").select(
        *_PREDICTION_KEY, F.col("p_positive").alias(name)
    )


def _decide_promotions(comparison: DataFrame, release: Release) -> list[str]:
    """Write the decisions and test metrics for all four models, and return the promoted kinds."""
    test_df = comparison.where("split = 'test'")
    correct_count_exprs = [
        F.count_if((F.col(prob_col) > THRESHOLD) == (F.col("label") == POSITIVE))
        for prob_col in ("p_saved", "p_candidate")
    ]
    counts = {
        kind: pair
        for kind, *pair in test_df.groupBy("model").agg(*correct_count_exprs).collect()
    }
    saved_correct, candidate_correct = zip(*(counts[kind] for kind in _MODEL_KINDS))
    decisions = literal_table(
        release.spark,
        model=_MODEL_KINDS,
        saved_right=saved_correct,
        candidate_right=candidate_correct,
    ).withColumn("promoted", F.expr("candidate_right > saved_right"))
    unpivot_expr = (
        "stack(2, 'saved', p_saved, 'candidate', p_candidate) AS (version, p_positive)"
    )
    scored = test_df.selectExpr("model", "label", unpivot_expr)
    write_report(scored, ["model", "version"], release, decisions=decisions)
    promoted = [
        kind for kind, (saved, candidate) in counts.items() if candidate > saved
    ]
    log.info("promoted: %s", ", ".join(promoted) or "neither model")
    return promoted


def _save_models(
    sparse: SparseModel, dense: DenseModel, data_dir: str, release: Release
) -> None:
    """Save each model with its cleaner and settings, in the format that jobs load.

    Also export the model parameters and word lists in the data directory layout.
    """
    spark = release.spark
    classifiers = (sparse.classifier, dense.classifier)
    tables = {name: read_word_list(spark, data_dir, name) for name in WORD_LISTS} | {
        "saved_vocabulary": sparse.vectorizer.table(spark).select(
            "term", "term_index", "idf"
        ),
        "word_vectors": dense.vectors.select("word", "vector"),
        "word_idf": dense.idf.select("term", "idf"),
        "saved_classifiers": literal_table(
            spark,
            model_name=_MODEL_KINDS,
            intercept=[classifier.intercept for classifier in classifiers],
            weights=[classifier.weights for classifier in classifiers],
        ),
    }
    run_concurrently(
        spark,
        lambda: sparse.save(release.part("sparse_model")),
        lambda: dense.save(release.part("dense_model")),
        lambda: release.write_all(
            **{f"{name}.parquet": table for name, table in tables.items()}
        ),
    )
