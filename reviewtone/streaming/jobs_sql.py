"""DuckDB reference queries for the streaming jobs' expected output once all input has arrived."""

from reviewtone.plans.corpus_sql import INGEST_REVIEW_FILES
from reviewtone.plans.embeddings_sql import FUSED_IDF
from reviewtone.plans.evaluation_sql import SCORES
from reviewtone.plans.shared_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    CURRENT_MESSAGES,
    F1,
    MESSAGES,
    over,
)

STREAM_INGEST_FILES = f"""
SELECT file_id, record_no, uploaded_at::DATE AS upload_day, review, sentiment
FROM ({INGEST_REVIEW_FILES}) JOIN review_files USING (file_id)
"""

STREAM_SPARSE_SCORING = over(
    MESSAGES,
    """
    SELECT message_id, review_id, p_positive, predicted
    FROM documents JOIN sparse_scores USING (id)
    """,
)

STREAM_DENSE_SCORING = over(
    MESSAGES,
    """
    SELECT message_id, review_id, n_known, p_positive, predicted
    FROM documents JOIN dense_scores USING (id)
    """,
)

STREAM_CURRENT_PREDICTIONS = over(
    f"SELECT message_id AS id, * FROM ({CURRENT_MESSAGES})",
    """
    SELECT review_id, message_id, p_positive, predicted
    FROM documents JOIN sparse_scores USING (id)
    """,
)

STREAM_DAILY_FILM_SENTIMENT = over(
    f"{MESSAGES} WHERE film_id IS NOT NULL AND written_at IS NOT NULL",
    """
    SELECT film_id, written_at::DATE AS day, count(*) AS n_messages,
           count(*) FILTER (predicted = 'positive') AS n_positive, avg(p_positive) AS mean_p
    FROM documents JOIN sparse_scores USING (id) GROUP BY film_id, day
    """,
)

STREAM_DAILY_METRICS = f"""
SELECT *, {ACCURACY} AS accuracy, {F1} AS f1
FROM (SELECT run_name, scored_at::DATE AS day, {CONFUSION_COUNTS} FROM {SCORES}
      GROUP BY run_name, day)
"""

STREAM_WORD_IDF = over(MESSAGES, FUSED_IDF)

_TRAINING_EXAMPLES = f"""
SELECT file_id || '/' || record_no AS id, *, (sentiment = 'positive')::INT AS target
FROM ({STREAM_INGEST_FILES}) WHERE sentiment IS NOT NULL
"""

WEEKLY_EXAMPLES = over(
    _TRAINING_EXAMPLES,
    """
    SELECT file_id, record_no, date_trunc('week', upload_day)::DATE + 7 AS day, target,
           text AS cleaned
    FROM documents JOIN plain_text USING (id)
    """,
)

ONLINE_EVIDENCE = over(
    _TRAINING_EXAMPLES,
    """
    SELECT term_index::BIGINT AS term_index, sum((p_positive - target) * feature) AS gradient,
           sum(h * feature) AS first_moment, sum(h * feature * feature) AS second_moment
    FROM (SELECT id, term_index, feature FROM sparse_features
          UNION ALL SELECT id, -1, 1 FROM documents)
    JOIN (SELECT *, if(margin = 0, 0.25, tanh(margin / 2) / (2 * margin)) AS h FROM sparse_scores)
        USING (id)
    JOIN documents USING (id)
    GROUP BY term_index
    """,
)
