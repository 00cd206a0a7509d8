"""DuckDB SQL equivalents of the evaluation jobs."""

from reviewtone.plans.shared_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    F1,
    PRECISION,
    RECALL,
    WHITESPACE_CHARS,
)
from reviewtone.plans.text_sql import MARK_NEGATION

SCORES = """(
    SELECT DISTINCT *, if(p_positive > 0.5, 'positive', 'negative') AS predicted FROM score_log
    WHERE label IN ('positive', 'negative') AND p_positive BETWEEN 0 AND 1
)"""


def _metrics_sql(from_clause: str, group_by: str) -> str:
    """Build SQL for the five metrics per group; AUC is the mid-rank Mann-Whitney statistic."""
    return f"""
    SELECT {group_by}, n, {ACCURACY} AS accuracy, {PRECISION} AS precision, {RECALL} AS recall,
           {F1} AS f1,
           (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM (
        SELECT {group_by}, count(*) AS n, {CONFUSION_COUNTS},
               sum(mid_rank) FILTER (label = 'positive') AS rank_sum
        FROM (SELECT {group_by}, label, predicted, rank() OVER (PARTITION BY {group_by} ORDER BY p_positive)
                     + (count(*) OVER (PARTITION BY {group_by}, p_positive) - 1) / 2 AS mid_rank
              FROM {from_clause})
        GROUP BY {group_by})
    """


_THRESHOLDS = f"""(
    SELECT DISTINCT run_name, p_positive AS threshold,
           count(*) FILTER (label = 'positive') OVER at_least AS tp,
           count(*) FILTER (label = 'negative') OVER at_least AS fp,
           count(*) FILTER (label = 'positive') OVER run AS positives,
           count(*) FILTER (label = 'negative') OVER run AS negatives
    FROM {SCORES}
    WINDOW run AS (PARTITION BY run_name),
           at_least AS (PARTITION BY run_name ORDER BY p_positive DESC)
)"""

EVALUATION_REPORT = f"""
SELECT *, round(100 * value, 2) AS percent FROM (
    SELECT run_name, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric, n,
           unnest([accuracy, precision, recall, f1, roc_auc]) AS value
    FROM ({_metrics_sql(SCORES, "run_name")}))
"""

CONFUSION_MATRIX = f"""
SELECT *, n > max(n) OVER (PARTITION BY run_name) / 2 AS is_high FROM (
    SELECT run_name, unnest(['positive', 'positive', 'negative', 'negative']) AS actual,
           unnest(['positive', 'negative', 'positive', 'negative']) AS predicted,
           unnest([tp, fn, fp, tn]) AS n
    FROM (SELECT run_name, {CONFUSION_COUNTS} FROM {SCORES} GROUP BY run_name))
"""

ROC_CURVE = f"""
SELECT run_name, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
       fp / nullif(negatives, 0) AS fpr, tp / (tp + fp) AS precision
FROM {_THRESHOLDS}
"""

BEST_THRESHOLD = f"""
SELECT *
FROM (SELECT run_name, threshold, tp, fp, positives - tp AS fn, {F1} AS f1 FROM {_THRESHOLDS})
JOIN (SELECT run_name, {F1} AS default_f1
      FROM (SELECT run_name, {CONFUSION_COUNTS} FROM {SCORES} GROUP BY run_name)) USING (run_name)
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold DESC) = 1
"""

SCORE_CALIBRATION = f"""
SELECT run_name, least(floor(10 * p_positive), 9)::INT AS bin, count(*) AS n,
       avg(p_positive) AS mean_p, avg((label = 'positive')::INT) AS positive_share,
       avg((p_positive - (label = 'positive')::INT) ** 2) AS brier
FROM {SCORES} GROUP BY run_name, bin
"""

METRICS_BY_FILM = _metrics_sql(
    f"{SCORES} JOIN reviews USING (review_id) WHERE film_id IS NOT NULL",
    "run_name, film_id",
)

METRICS_BY_NEGATION = _metrics_sql(
    f"""{SCORES} JOIN (SELECT review_id, n_marked > 0 AS negated FROM ({MARK_NEGATION}))
        USING (review_id)""",
    "run_name, negated",
)

METRICS_BY_LENGTH = _metrics_sql(
    f"""{SCORES} JOIN (
        SELECT review_id, len(regexp_extract_all(coalesce(review, ''), '[^{WHITESPACE_CHARS}]+')) AS n_words,
               if(n_words = 0, 0, 2 ** floor(log2(n_words)))::INT AS min_words
        FROM reviews) USING (review_id)""",
    "run_name, min_words",
)

COMPARE_RUNS = f"""
WITH outcomes AS (SELECT run_name, review_id, label = predicted AS hit FROM {SCORES})
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM outcomes AS a JOIN outcomes AS b ON a.review_id = b.review_id AND a.run_name < b.run_name
GROUP BY run_a, run_b
"""

CONFIDENT_ERRORS = f"""
SELECT run_name, label,
       row_number() OVER (PARTITION BY run_name, label
           ORDER BY if(label = 'positive', p_positive, -p_positive), review_id)::INT AS rank,
       review_id, p_positive, review
FROM {SCORES} LEFT JOIN reviews USING (review_id)
WHERE label != predicted QUALIFY rank <= 100
"""
