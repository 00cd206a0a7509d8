"""DuckDB reference queries for the phrase jobs."""

from reviewtone.plans.shared_sql import REVIEWS, over


def _phrase_round_ctes(round_no: int, tokens_cte: str) -> str:
    """Build the CTEs for one round of phrase detection and merging.

    In a run of overlapping phrases, the first, third and so on are merged.
    """
    return f"""
neighbours_{round_no} AS MATERIALIZED (
    SELECT id, row_number() OVER along AS place, token AS w1, lead(token) OVER along AS w2
    FROM {tokens_cte} WINDOW along AS (PARTITION BY id ORDER BY place)),
words_{round_no} AS (SELECT w1 AS word, count(*) AS n FROM neighbours_{round_no} GROUP BY w1),
pairs_{round_no} AS MATERIALIZED (
    SELECT w1, w2, count(*) AS n, one.n AS n1, two.n AS n2
    FROM neighbours_{round_no}
    JOIN words_{round_no} AS one ON one.word = w1 JOIN words_{round_no} AS two ON two.word = w2
    GROUP BY w1, w2, one.n, two.n),
phrases_{round_no} AS MATERIALIZED (
    SELECT w1, w2, n, (n - 2) * ((SELECT count(*) FROM words_{round_no})
                                 + (SELECT count(*) FROM pairs_{round_no})) / (n1 * n2) AS score
    FROM pairs_{round_no} WHERE score > 5),
merged_{round_no} AS (
    SELECT id, place, joins, if(joins, w1 || '_' || w2, w1) AS token FROM (
        SELECT *, (place - max(if(score IS NULL, place, 0))
                           OVER (PARTITION BY id ORDER BY place)) % 2 = 1 AS joins
        FROM neighbours_{round_no} LEFT JOIN phrases_{round_no} USING (w1, w2))
    QUALIFY NOT lag(joins, 1, false) OVER (PARTITION BY id ORDER BY place))
"""


_FIRST_ROUND_CTES = _phrase_round_ctes(1, "negated_tokens")

PHRASE_COUNTS = over(REVIEWS, "SELECT * FROM pairs_1", _FIRST_ROUND_CTES)

DETECT_PHRASES = over(REVIEWS, "SELECT * FROM phrases_1", _FIRST_ROUND_CTES)

MERGE_PHRASES = over(
    REVIEWS,
    """
    SELECT review_id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS merged,
           count(*) FILTER (joins) AS n_merged
    FROM documents LEFT JOIN merged_1 USING (id) GROUP BY review_id
    """,
    _FIRST_ROUND_CTES,
)

GROW_PHRASES = over(
    REVIEWS,
    """
    SELECT 1 AS round_no, * FROM phrases_1
    UNION ALL SELECT 2, * FROM phrases_2
    UNION ALL SELECT 3, * FROM phrases_3
    """,
    _FIRST_ROUND_CTES,
    _phrase_round_ctes(2, "merged_1"),
    _phrase_round_ctes(3, "merged_2"),
)
