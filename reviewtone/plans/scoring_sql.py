"""DuckDB reference queries for the scoring jobs."""

from reviewtone.plans.shared_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    F1,
    LABELLED,
    MESSAGES,
    PRECISION,
    RECALL,
    REVIEWS,
    over,
)

SPARSE_SCORE_TEXTS = over(
    MESSAGES, "SELECT id AS message_id, * EXCLUDE id FROM sparse_scores"
)

DENSE_SCORE_TEXTS = over(
    MESSAGES, "SELECT id AS message_id, * EXCLUDE id FROM dense_scores"
)

EVALUATE_SAVED_MODELS = over(
    f"SELECT review_id AS id, review, sentiment AS label FROM reviews WHERE {LABELLED}",
    f"""
    SELECT *, {ACCURACY} AS accuracy, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1
    FROM (SELECT model, {CONFUSION_COUNTS} FROM model_scores JOIN documents USING (id)
          GROUP BY model)
    """,
)

FILM_SENTIMENT = over(
    f"{REVIEWS} WHERE film_id IS NOT NULL",
    """
    SELECT film_id, count(*) AS n_reviews, count(*) FILTER (predicted = 'positive') AS n_positive,
           n_positive / n_reviews AS positive_share,
           avg(p_positive) AS mean_p, median(p_positive) AS median_p
    FROM sparse_scores JOIN documents USING (id) GROUP BY film_id
    """,
)

RAW_VS_CLEAN_SCORING = over(
    REVIEWS,
    """
    SELECT id AS review_id, raw_scores.p_positive AS p_raw, sparse_scores.p_positive AS p_clean,
           raw_scores.predicted != sparse_scores.predicted AS flipped
    FROM raw_scores JOIN sparse_scores USING (id)
    """,
)

MODEL_DISAGREEMENT = over(
    MESSAGES,
    """
    SELECT message_id, review_id, sparse.p_positive AS p_sparse, dense.p_positive AS p_dense,
           sparse.predicted AS sparse_predicted,
           id IN (SELECT id FROM scoped WHERE marked) AS negated
    FROM documents JOIN sparse_scores AS sparse USING (id) JOIN dense_scores AS dense USING (id)
    WHERE sparse.predicted != dense.predicted
    """,
)
