"""DuckDB SQL equivalents of the embedding jobs that do not train a model."""

from reviewtone.plans.shared_sql import REVIEWS, over

FUSED_IDF = """
SELECT term, count(DISTINCT id) AS df,
       ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1 AS idf
FROM (SELECT id, unnest(string_split(replace(text, 'not bad', 'not_bad'), ' ')) AS term
      FROM negated_text WHERE text != '')
GROUP BY term
"""

FIT_WORD_IDF = over(REVIEWS, FUSED_IDF)

REVIEW_VECTORS = over(
    REVIEWS,
    """
    SELECT review_id, coalesce(any_value(n_known), 0) AS n_known,
           coalesce(any_value(total_weight), 0) AS total_weight,
           coalesce(list(mean ORDER BY dimension) FILTER (mean IS NOT NULL),
                    list_resize([]::DOUBLE[], 200, 0)) AS vector
    FROM documents LEFT JOIN (
        SELECT id, dimension, count(*) AS n_known, sum(weight) AS total_weight,
               sum(weight * value) / sum(weight) AS mean
        FROM dense_uses JOIN (
            SELECT word AS token, unnest(vector)::DOUBLE AS value,
                   generate_subscripts(vector, 1) AS dimension
            FROM word_vectors) USING (token)
        GROUP BY id, dimension) USING (id)
    GROUP BY review_id
    """,
)

WORDS_WITHOUT_VECTORS = over(
    REVIEWS,
    """
    SELECT * FROM (
        SELECT token AS word, token IN (SELECT word FROM word_vectors) AS has_vector,
               token IN (SELECT term FROM word_idf) AS has_idf,
               count(*) AS n, count(DISTINCT id) AS df
        FROM negated_tokens GROUP BY token)
    WHERE NOT (has_vector AND has_idf)
    """,
)
