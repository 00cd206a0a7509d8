"""DuckDB SQL equivalents of the explanation jobs."""

from reviewtone.plans.shared_sql import MESSAGES, REVIEWS, over

EXPLAIN_PREDICTIONS = over(
    MESSAGES,
    """
    SELECT id AS message_id,
           row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, term)::INT AS rank,
           term, contribution
    FROM sparse_features QUALIFY rank <= 5
    """,
)

FILM_SENTIMENT_TERMS = over(
    f"{REVIEWS} WHERE film_id IS NOT NULL",
    """
    SELECT film_id, if(total > 0, 'positive', 'negative') AS direction,
           row_number() OVER (PARTITION BY film_id, total > 0 ORDER BY abs(total) DESC, term)::INT
               AS rank,
           term, total AS contribution, n_reviews
    FROM (SELECT film_id, term, sum(contribution) AS total, count(*) AS n_reviews
          FROM sparse_features JOIN documents USING (id) GROUP BY film_id, term)
    WHERE total != 0 QUALIFY rank <= 10
    """,
)

DENSE_WORD_INFLUENCE = over(
    REVIEWS,
    """
    SELECT token AS word, count(*) AS n, polarity, sum(share) AS mass, mass * polarity AS influence
    FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY id) AS share FROM dense_uses)
    GROUP BY token, polarity
    """,
)
