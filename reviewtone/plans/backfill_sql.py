"""DuckDB SQL equivalent of the prediction backfill."""

from reviewtone.plans.shared_sql import REVIEWS, over

BACKFILL_PREDICTIONS = over(
    REVIEWS,
    """
    SELECT review_id, model, coalesce(strftime(posted_at, '%Y-%m'), 'unknown') AS month,
           p_positive, predicted
    FROM model_scores JOIN documents USING (id)
    """,
)
