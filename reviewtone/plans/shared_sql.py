"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each ``*_sql`` module defines the expected output of the corresponding jobs in plain SQL, over
views named after the input tables. The queries favour clarity over performance and share no code
with the jobs, so tests can use them as an independent reference implementation.
"""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
URL_PATTERN = f"(http|www)[^{WHITESPACE_CHARS}]+"
TAG_PATTERN = r"<[^>\n]*>"
NEGATORS = "('not', 'no', 'nor', 'never', 'neither', 'nobody', 'nothing', 'nowhere', 'without')"
NEGATION_TRIGGERS = "('not', 'no', 'never', 'neither', 'without')"
NEGATION_TERMINATORS = "('.', '!', '?', 'but')"
LABELLED = "sentiment IN ('positive', 'negative')"

REVIEWS = "SELECT review_id AS id, * FROM reviews"
MESSAGES = "SELECT DISTINCT message_id AS id, * FROM review_feed"

CURRENT_MESSAGES = """
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY written_at DESC NULLS LAST, message_id DESC) = 1
"""


def unicode_lower(text_expr: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's lacks the dotted I and final sigma rules."""
    sigma_expr = rf"regexp_replace({text_expr}, '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{L}}])', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


ACCURACY = safe_divide("tp + tn", "tp + fn + fp + tn")
PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")

CONFUSION_COUNTS = """
    count(*) FILTER (label = 'positive' AND predicted = 'positive') AS tp,
    count(*) FILTER (label = 'positive' AND predicted = 'negative') AS fn,
    count(*) FILTER (label = 'negative' AND predicted = 'positive') AS fp,
    count(*) FILTER (label = 'negative' AND predicted = 'negative') AS tn
"""

_PREDICTION_COLUMNS = """
    margin, 1 / (1 + exp(-margin)) AS p_positive,
    CASE WHEN margin > 0 THEN 'positive' ELSE 'negative' END AS predicted
"""

_TEXT_CTES = f"""
lowered AS (
    SELECT id, {unicode_lower(f"regexp_replace(coalesce(review, ''), '{TAG_PATTERN}', ' ', 'g')")} AS text
    FROM documents),
stripped AS (
    SELECT id, trim(regexp_replace(regexp_replace(text, '{URL_PATTERN}', '', 'g'), '[{WHITESPACE_CHARS}]+', ' ', 'g'),
                    ' ') AS text
    FROM lowered),
expanded AS (
    SELECT id, trim(regexp_replace(
        text.replace('n''t', ' not').replace('''s', '').replace('''ve', ' have')
            .replace('''re', ' are').replace('''ll', ' will').replace('''d', ' would')
            .replace('''m', ' am'), ' +', ' ', 'g'), ' ') AS text
    FROM stripped),
pieces AS (
    SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, string_split(text, ' ') AS parts FROM expanded)),
scoped AS (
    SELECT *, boundary IS NULL AND coalesce(
        last_value(boundary IGNORE NULLS) OVER (PARTITION BY id ORDER BY place) IN {NEGATION_TRIGGERS},
        false) AS marked
    FROM (SELECT *, CASE WHEN piece IN {NEGATION_TRIGGERS} OR piece IN {NEGATION_TERMINATORS} THEN piece END AS boundary
          FROM pieces))
"""


def _cleaning_ctes(prefix: str, token_expr: str) -> str:
    """Build the ``<prefix>_words``, ``_lemmas``, ``_tokens`` and ``_text`` CTEs for ``token_expr``."""
    return f"""
{prefix}_words AS (
    SELECT * FROM (SELECT id, place, {token_expr} AS token FROM scoped)
    WHERE token != '' AND (token IN {NEGATORS}
        OR token NOT IN (SELECT word FROM stop_words WHERE list_name = 'cleaner'))),
{prefix}_counts AS (SELECT token, count(*) AS n FROM {prefix}_words GROUP BY token),
{prefix}_candidates AS (
    SELECT token, token AS lemma FROM {prefix}_counts
    UNION ALL SELECT form, lemma FROM irregular_nouns
    UNION ALL
    SELECT token, left(token, length(token) - length(plural)) || singular
    FROM {prefix}_counts
    JOIN (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
                 ('shes', 'sh'), ('men', 'man'), ('ies', 'y')) AS rules(plural, singular)
        ON ends_with(token, plural)
    WHERE token NOT IN (SELECT form FROM irregular_nouns)),
{prefix}_lemmas AS (
    SELECT token, coalesce(lemma, token) AS lemma, n
    FROM {prefix}_counts LEFT JOIN (
        SELECT token, first(lemma ORDER BY length(lemma), lemma != token, lemma) AS lemma
        FROM {prefix}_candidates JOIN noun_lemmas USING (lemma) GROUP BY token) USING (token)),
{prefix}_tokens AS (
    SELECT id, place, lemma AS token FROM {prefix}_words JOIN {prefix}_lemmas USING (token)
    WHERE length(lemma) >= 3 OR lemma = 'no'),
{prefix}_text AS (
    SELECT id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS text, count(token) AS n_tokens
    FROM documents LEFT JOIN {prefix}_tokens USING (id) GROUP BY id)
"""


def terms(cte_name: str, source: str, text_expr: str, protected: str = "false") -> str:
    """Build the CTE ``<cte_name>(id, term, tf)`` of unigram and bigram counts in ``text_expr``.

    Words matching the ``protected`` predicate are exempt from stop word removal.
    """
    words_expr = (
        rf"regexp_extract_all({unicode_lower(text_expr)}, '[\p{{L}}\p{{N}}_]{{2,}}')"
    )
    return f"""
{cte_name} AS (
    SELECT id, term, count(*) AS tf FROM (
        SELECT id, unnest([word, pair]) AS term FROM (
            SELECT id, word, word || ' ' || lead(word) OVER (PARTITION BY id ORDER BY place) AS pair
            FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                  FROM (SELECT id, {words_expr} AS words FROM {source}))
            WHERE {protected}
               OR word NOT IN (SELECT word FROM stop_words WHERE list_name = 'vectorizer')))
    WHERE term IS NOT NULL GROUP BY id, term)
"""


def _sparse_scoring_ctes(prefix: str, term_counts_cte: str) -> str:
    """Build the ``<prefix>_features`` and ``<prefix>_scores`` CTEs for the released sparse model."""
    return f"""
{prefix}_features AS (
    SELECT id, term, term_index,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS feature,
           feature * weight AS contribution
    FROM {term_counts_cte} JOIN saved_vocabulary USING (term) JOIN sparse_weights USING (term_index)),
{prefix}_scores AS (
    SELECT id, n_terms, {_PREDICTION_COLUMNS} FROM (
        SELECT id, count(term) AS n_terms, coalesce(sum(contribution), 0)
               + (SELECT intercept FROM saved_classifiers WHERE model_name = 'sparse') AS margin
        FROM documents LEFT JOIN {prefix}_features USING (id) GROUP BY id))
"""


_MODEL_CTES = f"""
raw_stats AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf FROM raw_terms GROUP BY term),
fresh_vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, df, cf,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1 AS idf
    FROM (SELECT * FROM raw_stats WHERE df BETWEEN 2 AND 0.95 * (SELECT count(*) FROM documents)
          ORDER BY cf DESC, term LIMIT 10000)),
sparse_weights AS (
    SELECT unnest(weights) AS weight, generate_subscripts(weights, 1) - 1 AS term_index
    FROM saved_classifiers WHERE model_name = 'sparse'),
{_sparse_scoring_ctes("sparse", "plain_terms")},
{_sparse_scoring_ctes("raw", "raw_terms")},
dense_words AS (
    SELECT word AS token, coalesce(idf, 1) AS weight, list_dot_product(vector::DOUBLE[],
        (SELECT weights FROM saved_classifiers WHERE model_name = 'dense')) AS polarity
    FROM word_vectors LEFT JOIN word_idf ON term = word),
dense_uses AS (SELECT * FROM negated_tokens JOIN dense_words USING (token)),
dense_scores AS (
    SELECT id, n_known, {_PREDICTION_COLUMNS} FROM (
        SELECT id, count(token) AS n_known, coalesce(sum(weight * polarity) / sum(weight), 0)
               + (SELECT intercept FROM saved_classifiers WHERE model_name = 'dense') AS margin
        FROM documents LEFT JOIN dense_uses USING (id) GROUP BY id)),
model_scores AS (
    SELECT id, 'sparse' AS model, p_positive, predicted FROM sparse_scores
    UNION ALL SELECT id, 'dense', p_positive, predicted FROM dense_scores)
"""

_SHARED_CTES = [
    _TEXT_CTES,
    _cleaning_ctes("plain", "regexp_replace(piece, '[^a-z]', '', 'g')"),
    _cleaning_ctes(
        "negated", "if(marked, '_', '') || regexp_replace(piece, '[^a-z_]', '', 'g')"
    ),
    terms("raw_terms", "documents", "review"),
    terms("plain_terms", "plain_text", "text"),
    _MODEL_CTES,
]


def over(documents_sql: str, select_sql: str, *extra_ctes: str) -> str:
    """Build a query over ``documents(id, review, ...)``; DuckDB skips any unused CTEs."""
    return f"WITH documents AS ({documents_sql}), {', '.join([*_SHARED_CTES, *extra_ctes])} {select_sql}"
