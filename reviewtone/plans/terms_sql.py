"""DuckDB reference queries for the term and TF-IDF jobs."""

from reviewtone.plans.corpus_sql import CORPUS_UPSERT
from reviewtone.plans.shared_sql import (
    LABELLED,
    MESSAGES,
    NEGATORS,
    REVIEWS,
    over,
    terms,
)

TERM_COUNTS = over(REVIEWS, "SELECT id AS review_id, term, tf FROM raw_terms")

TERM_STATS = over(
    REVIEWS,
    """
    SELECT *, CASE WHEN df < 2 THEN 'rare' WHEN df > 0.95 * (SELECT count(*) FROM reviews)
                   THEN 'common' ELSE 'kept' END AS status
    FROM raw_stats
    """,
)

FIT_VOCABULARY = over(REVIEWS, "SELECT * FROM fresh_vocabulary")

TFIDF_FEATURES = over(
    REVIEWS,
    """
    SELECT id AS review_id, term, term_index,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM raw_terms JOIN fresh_vocabulary USING (term)
    """,
)

TFIDF_SAVED_VOCABULARY = over(
    MESSAGES,
    "SELECT id AS message_id, term, term_index, feature AS weight FROM sparse_features",
)

FEATURE_MATRIX_SHAPE = over(
    REVIEWS,
    """
    SELECT *, n_nonzero / nullif(n_rows * n_features, 0) AS density FROM (
        SELECT count(*) AS n_rows, (SELECT count(*) FROM fresh_vocabulary) AS n_features,
               coalesce(sum(filled), 0)::BIGINT AS n_nonzero,
               count(*) - count(filled) AS n_zero_rows,
               coalesce(max(filled), 0) AS max_nonzero
        FROM documents LEFT JOIN (
            SELECT id, count(*) AS filled FROM raw_terms JOIN fresh_vocabulary USING (term)
            GROUP BY id) USING (id))
    """,
)

NEGATION_BIGRAMS = over(
    f"{REVIEWS} WHERE {LABELLED}",
    f"""
    SELECT term, count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative, sum(tf)::BIGINT AS cf
    FROM with_negators JOIN documents USING (id)
    WHERE contains(term, ' ') AND split_part(term, ' ', 1) IN {NEGATORS}
    GROUP BY term HAVING count(*) >= 2
    """,
    terms("with_negators", "documents", "review", protected=f"word IN {NEGATORS}"),
)

VOCABULARY_DRIFT = over(
    REVIEWS,
    """
    SELECT term, CASE WHEN saved.idf IS NULL THEN 'added' WHEN fresh.idf IS NULL THEN 'dropped'
                      ELSE 'kept' END AS status,
           saved.idf AS saved_idf, fresh.idf AS fresh_idf, coalesce(raw_stats.df, 0) AS df
    FROM saved_vocabulary AS saved FULL JOIN fresh_vocabulary AS fresh USING (term)
    LEFT JOIN raw_stats USING (term)
    """,
)

VOCABULARY_COVERAGE = over(
    MESSAGES,
    """
    SELECT received_at::DATE AS day, count(DISTINCT id) AS n_messages,
           coalesce(sum(tf) FILTER (NOT is_pair), 0)::BIGINT AS n_words,
           coalesce(sum(tf) FILTER (NOT is_pair AND known), 0)::BIGINT AS n_known_words,
           coalesce(sum(tf) FILTER (is_pair), 0)::BIGINT AS n_pairs,
           coalesce(sum(tf) FILTER (is_pair AND known), 0)::BIGINT AS n_known_pairs,
           count(DISTINCT id) - count(DISTINCT id) FILTER (known) AS n_uncovered
    FROM documents LEFT JOIN (
        SELECT id, tf, contains(term, ' ') AS is_pair, idf IS NOT NULL AS known
        FROM plain_terms LEFT JOIN saved_vocabulary USING (term)) USING (id)
    GROUP BY day
    """,
)

REFRESH_TERM_STATS = over(
    f"SELECT review_id AS id, review FROM ({CORPUS_UPSERT})", "SELECT * FROM raw_stats"
)
