"""DuckDB SQL equivalents of the corpus jobs."""

from reviewtone.plans.shared_sql import CURRENT_MESSAGES, LABELLED

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'


def _csv_field_sql(group_index: int) -> str:
    field = f"regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', {group_index})"
    return f"""nullif(if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field}), '')"""


# A physical line starts a record if the quotes before it are balanced.
_RECORDS_CTE = rf"""
WITH physical AS (
    SELECT file_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place,
           len(parts) AS last
    FROM (SELECT file_id, string_split(regexp_replace(content, '^\x{{feff}}', ''), chr(10)) AS parts
          FROM review_files)),
balanced AS (
    SELECT *, coalesce(sum(len(string_split(part, '"')) - 1) OVER (PARTITION BY file_id
        ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM physical),
logical AS (
    SELECT file_id, record, regexp_replace(
        string_agg(part || if(place < last, chr(10), ''), '' ORDER BY place), '\r?\n$', '') AS line
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY file_id ORDER BY place) AS record
          FROM balanced)
    GROUP BY file_id, record),
lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record) - 1 AS record_no,
           regexp_full_match(line, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}') AS well_formed,
           {_csv_field_sql(1)} AS review, {_csv_field_sql(2)} AS sentiment
    FROM logical WHERE line != ''),
headed AS (
    SELECT file_id FROM lines
    WHERE record_no = 0 AND review = 'review' AND sentiment = 'sentiment'),
records AS (SELECT * FROM lines JOIN headed USING (file_id) WHERE record_no > 0)
"""

INGEST_REVIEW_FILES = f"""
{_RECORDS_CTE}
SELECT file_id, record_no, review, sentiment FROM records
WHERE well_formed AND (sentiment IS NULL OR {LABELLED})
"""

REVIEW_FILE_AUDIT = f"""
{_RECORDS_CTE}
SELECT file_id,
       CASE WHEN file_id IN (SELECT file_id FROM headed) THEN 'ok'
            WHEN file_id IN (SELECT file_id FROM lines) THEN 'bad_header'
            ELSE 'empty' END AS status,
       count(record_no) AS n_records,
       count(*) FILTER (NOT well_formed) AS n_malformed,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (well_formed AND sentiment IS NULL) AS n_unlabelled,
       count(*) FILTER (NOT {LABELLED}) AS n_bad_label
FROM review_files LEFT JOIN records USING (file_id) GROUP BY file_id
"""

CORPUS_PROFILE = """
SELECT unnest(['review_id', 'film_id', 'posted_at', 'review', 'sentiment']) AS column_name,
       unnest([0, 1, 2, 3, 4]) AS position, n_rows, 5 AS n_columns,
       n_rows - unnest(filled) AS n_null
FROM (SELECT count(*) AS n_rows,
             [count(review_id), count(film_id), count(posted_at), count(review), count(sentiment)]
             AS filled
      FROM reviews)
"""

LABEL_COUNTS = """
SELECT sentiment, n, n / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, sentiment) AS rank
FROM (SELECT sentiment, count(*) AS n FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment)
"""

VALIDATE_LABELS = f"""
SELECT review_id,
       CASE WHEN sentiment IS NULL THEN 'unlabelled' WHEN {LABELLED} THEN 'labelled'
            ELSE 'unknown_label' END AS status,
       CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS target,
       review IS NULL AS null_text
FROM reviews
"""

CORPUS_UPSERT = f"""
SELECT review_id, if(message_id IS NULL, stored.review, message.review) AS review, sentiment,
       CASE WHEN message_id IS NULL THEN 'kept' WHEN stored.review_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM reviews AS stored FULL JOIN ({CURRENT_MESSAGES}) AS message USING (review_id)
"""
