"""DuckDB reference queries for the text cleaning jobs."""

from reviewtone.plans.shared_sql import (
    LABELLED,
    NEGATION_TRIGGERS,
    REVIEWS,
    TAG_PATTERN,
    URL_PATTERN,
    over,
)

STRIP_MARKUP = over(
    REVIEWS,
    f"""
    SELECT review_id, stripped.text AS stripped,
           len(regexp_extract_all(coalesce(review, ''), '{TAG_PATTERN}')) AS n_tags,
           len(regexp_extract_all(lowered.text, '{URL_PATTERN}')) AS n_urls
    FROM documents JOIN lowered USING (id) JOIN stripped USING (id)
    """,
)

EXPAND_CONTRACTIONS = over(
    REVIEWS, "SELECT id AS review_id, text AS expanded FROM expanded"
)

MARK_NEGATION = over(
    REVIEWS,
    """
    SELECT id AS review_id,
           string_agg(if(s.marked, 'NOT_', '') || piece, ' ' ORDER BY place) AS marked,
           count(*) FILTER (s.marked) AS n_marked
    FROM scoped AS s GROUP BY id
    """,
)

CONTENT_TOKENS = over(
    REVIEWS,
    """
    SELECT id AS review_id,
           coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens,
           count(*) FILTER (token IS NULL AND regexp_matches(piece, '[a-z]')) AS n_dropped
    FROM pieces LEFT JOIN plain_words USING (id, place) GROUP BY id
    """,
)

LEMMA_TABLE = over(REVIEWS, "SELECT token, lemma, n FROM plain_lemmas")

CLEAN_PLAIN = over(
    REVIEWS, "SELECT id AS review_id, text AS cleaned, n_tokens FROM plain_text"
)

CLEAN_NEGATED = over(
    REVIEWS, "SELECT id AS review_id, text AS cleaned, n_tokens FROM negated_text"
)

FUSE_NOT_BAD = over(
    REVIEWS,
    """
    SELECT id AS review_id, replace(text, 'not bad', 'not_bad') AS fused,
           len(string_split(text, 'not bad')) - 1 AS n_fused
    FROM negated_text
    """,
)

NEGATION_SCOPES = over(
    REVIEWS,
    f"""
    SELECT boundary AS negator,
           CASE WHEN following IN {NEGATION_TRIGGERS} THEN 'negator' ELSE following END AS ended_by,
           count(*) AS n_scopes, sum(length)::BIGINT AS n_marked, max(length) AS max_marked
    FROM (
        SELECT boundary, lead(boundary) OVER along AS following,
               lead(place) OVER along - place - 1 AS length
        FROM (SELECT id, place, boundary FROM scoped WHERE boundary IS NOT NULL
              UNION ALL SELECT id, max(place) + 1, 'end' FROM pieces GROUP BY id)
        WINDOW along AS (PARTITION BY id ORDER BY place))
    WHERE boundary IN {NEGATION_TRIGGERS} GROUP BY ALL
    """,
)

NEGATED_WORD_SENTIMENT = over(
    f"{REVIEWS} WHERE {LABELLED}",
    """
    SELECT plain.token AS word, plain.n AS n_plain, negated.n AS n_negated,
           plain.share AS plain_share, negated.share AS negated_share
    FROM shares AS plain JOIN shares AS negated ON negated.token = '_' || plain.token
    WHERE NOT starts_with(plain.token, '_')
    """,
    """
    shares AS (
        SELECT token, count(*) AS n, avg((sentiment = 'positive')::INT) AS share
        FROM (SELECT DISTINCT id, token FROM negated_tokens) JOIN documents USING (id)
        GROUP BY token)
    """,
)
