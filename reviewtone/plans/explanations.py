"""Jobs that attribute the released models' scores to individual terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.arrays import total, bind_once
from reviewtone.functions.labels import class_name
from reviewtone.functions.vectors import sparse_cells
from reviewtone.operators.feed import once_per_message
from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.lookup import Lookup
from reviewtone.operators.ordered import top_per_group
from reviewtone.plans import inputs


def explain_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, top: int = 5
) -> DataFrame:
    """Return the top terms by absolute contribution to each new review's sparse model score."""
    model = inputs.load_sparse_model(spark, data_dir, model_dir)

    def to_sortable_struct(cell: Column) -> Column:
        return F.struct(
            (-F.abs(cell["value"])).alias("order"),
            model.vectorizer.term_at(cell["index"]).alias("term"),
            cell["value"].alias("contribution"),
        )

    ranked = F.sort_array(
        F.transform(sparse_cells(F.col("contributions")), to_sortable_struct)
    )
    top_terms = model.contributions(inputs.read_messages(spark, data_dir)).select(
        "message_id", F.slice(ranked, 1, top).alias("strongest")
    )
    return (
        once_per_message(top_terms)
        .select("message_id", F.posexplode("strongest").alias("at", "entry"))
        .selectExpr("message_id", "at + 1 AS rank", "entry.term", "entry.contribution")
    )


def film_sentiment_terms(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Return each film's top positive and negative terms by contribution to predicted sentiment."""
    model = inputs.load_sparse_model(spark, data_dir, model_dir)
    reviews = model.contributions(
        inputs.reviews(spark, data_dir).where("film_id IS NOT NULL")
    )
    term_totals = (
        explode_non_null(
            reviews, sparse_cells(F.col("contributions")), "cell", "film_id"
        )
        .groupBy("film_id", "cell.index")
        .agg(F.sum("cell.value").alias("contribution"), F.count("*").alias("n_reviews"))
        .where("contribution != 0")
        .withColumn("direction", class_name(F.col("contribution") > 0))
        .withColumn("term", model.vectorizer.term_at(F.col("index")))
    )
    order_by = [F.abs("contribution").desc(), "term"]
    ranked = top_per_group(term_totals, ["film_id", "direction"], order_by, top)
    return ranked.select(
        "film_id", "direction", "rank", "term", "contribution", "n_reviews"
    )


def dense_word_influence(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute each word's dense model polarity and total contribution to the corpus's scores.

    A word's ``mass`` is its fraction of each review's total weight, summed over all reviews.
    """
    model = inputs.saved_dense_model(spark, data_dir, model_dir)
    reviews = model.cleaner.negated(inputs.reviews(spark, data_dir))
    weight_lookup = Lookup(model.polarities().select("word", "weight"))

    def normalize_weights(review_weight: Column) -> Column:
        def build_entry(word: Column, weight: Column) -> Column:
            entry = F.struct(
                word.alias("word"), (weight / review_weight).alias("share")
            )
            return F.when(weight.isNotNull(), entry)

        return F.zip_with("tokens", "weights", build_entry)

    weighted = weight_lookup.attach(reviews, F.col("tokens"), "weights")
    occurrences = explode_non_null(
        weighted, bind_once(total(F.array_compact("weights")), normalize_weights), "use"
    )
    word_totals = occurrences.groupBy("use.word").agg(
        F.count("*").alias("n"), F.sum("use.share").alias("mass")
    )
    return word_totals.join(model.polarities(), "word").selectExpr(
        "word", "n", "polarity", "mass", "mass * polarity AS influence"
    )
