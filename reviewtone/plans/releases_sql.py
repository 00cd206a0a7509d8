"""DuckDB reference queries for the release job outputs that do not depend on model fitting."""

from reviewtone.plans.corpus_sql import INGEST_REVIEW_FILES
from reviewtone.plans.scoring_sql import SPARSE_SCORE_TEXTS
from reviewtone.plans.shared_sql import over

FIRST_SPARSE_RELEASE = (
    f"SELECT 1 AS release, * EXCLUDE margin FROM ({SPARSE_SCORE_TEXTS})"
)

# A word has a vector starting with the first release whose training data contains it.
KNOWN_TOKENS_BY_RELEASE = over(
    f"""
    SELECT 'review ' || review_id AS id, review_id, review, NULL AS teaches FROM reviews
    UNION ALL SELECT file_id || '/' || record_no, NULL, review, 1 FROM ({INGEST_REVIEW_FILES})
    UNION ALL SELECT DISTINCT 'message ' || message_id, NULL, review, 2 FROM review_feed
    """,
    """
    SELECT review_id, release, count(*) FILTER (since <= release) AS n_known
    FROM (SELECT id, review_id, unnest([0, 1, 2]) AS release FROM documents WHERE teaches IS NULL)
    LEFT JOIN (negated_tokens JOIN first_known USING (token)) USING (id)
    GROUP BY review_id, release
    """,
    """
    first_known AS (
        SELECT token, min(teaches) AS since
        FROM (SELECT token, teaches FROM negated_tokens JOIN documents USING (id)
              UNION ALL SELECT word, 0 FROM word_vectors)
        GROUP BY token)
    """,
)
