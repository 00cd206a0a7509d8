"""DuckDB reference queries used in tests to verify the results of :mod:`reviewtone.llm.jobs`."""

EXACT_TOP_K = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 20 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 20
"""

_FOLDED_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERM = rf"unnest(regexp_extract_all({_FOLDED_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

SEARCH_DOCUMENTS = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERM} AS term FROM documents)
        GROUP BY ALL
    ),
    lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
    totals AS (SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_terms FROM lengths),
    normalisers AS (SELECT doc_id, 75 + 25 * n * n_documents // n_terms AS m FROM lengths, totals),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM counts, totals
        GROUP BY term, n_documents
    ),
    scores AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
        FROM (SELECT item_id, {_TERM} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
        JOIN weights USING (term) JOIN counts USING (term) JOIN normalisers USING (doc_id)
        GROUP BY ALL
    )
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score
    FROM scores
    WHERE score > 0
    QUALIFY rank <= 20
"""

LETTER_RUNS = rf"""
    SELECT doc_id, unnest(regexp_extract_all({_FOLDED_TEXT}, '[a-z\xC0-\xFF]+')) AS word
    FROM documents
"""

# Requires a preceding CTE named "uses". Finds words at edit distance 1 by deleting single letters.
VARIANTS_OF_USES = """
    words AS (
        SELECT word, count(*) AS n FROM uses WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
    ),
    shortened AS (
        SELECT word, n, place, word[:place - 1] || word[place + 1:] AS rest
        FROM (SELECT *, unnest(generate_series(1, length(word))) AS place FROM words)
    ),
    near AS (
        SELECT a.word, b.word AS other, b.n
        FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
        UNION SELECT a.word, b.word, b.n FROM shortened a JOIN words b ON a.rest = b.word
        UNION SELECT b.word, a.word, a.n FROM shortened a JOIN words b ON a.rest = b.word
    ),
    nearest AS (
        SELECT word, count(*) AS n_near, max(n) AS most,
               first(other ORDER BY n DESC, other) AS other
        FROM near
        GROUP BY word
    ),
    forms AS (
        SELECT word, if(most >= 10 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
               if(most >= 10 * n, most, NULL) AS form_n
        FROM words LEFT JOIN nearest USING (word)
    ),
    roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

GROUP_SPELLINGS = f"WITH RECURSIVE uses AS ({LETTER_RUNS}), {VARIANTS_OF_USES}"
