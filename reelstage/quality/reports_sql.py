"""DuckDB SQL reference implementations of the quality reports, used in tests."""

from reelstage.plans import logs_sql, purchases_sql, reviews_sql
from reelstage.schemas import PURCHASE_COLUMNS

ELEMENT_COUNTS_SQL = f"""
    SELECT path, count(*) AS documents, sum(elements)::BIGINT AS occurrences,
           min(arrived_at) AS first_arrived_at
    FROM log_reviews
    JOIN (SELECT doc, path, count(*) AS elements FROM ({logs_sql.ELEMENTS}) GROUP BY ALL)
        ON md5_number(log) = doc
    WHERE path IS NOT NULL GROUP BY path
"""

FIELD_ERRORS_SQL = f"""
    SELECT source_file, count(*) AS log_rows, count(*) FILTER (malformed) AS malformed_rows,
           count(date_text) - count(log_date) AS bad_dates,
           log_rows - malformed_rows - count(date_text) AS no_date,
           log_rows - malformed_rows - count(device) AS no_device,
           log_rows - malformed_rows - count(location) AS no_location,
           log_rows - malformed_rows - count(os) AS no_os,
           log_rows - malformed_rows - count(ip) AS no_ip,
           log_rows - malformed_rows - count(phone_number) AS no_phone
    FROM ({logs_sql.PARSED}) GROUP BY source_file
"""

ARRIVAL_DELAYS_SQL = f"""
    SELECT log_month, len(delays) AS logs, len(list_filter(delays, lambda d: d > 14)) AS late_logs,
           delays[(len(delays) + 1) // 2] AS median_days,
           delays[(95 * len(delays) + 99) // 100] AS p95_days, delays[-1] AS max_days
    FROM (SELECT date_trunc('month', log_date)::DATE AS log_month,
                 list_sort(list((arrived_at::DATE - log_date)::INT)) AS delays
          FROM ({logs_sql.PARSED}) WHERE log_date IS NOT NULL GROUP BY ALL)
"""

UNRECONCILED_IDS_SQL = """
    WITH reviews AS (SELECT nullif(id_review, '') AS id, count(*) AS n FROM movie_reviews
        GROUP BY ALL),
         logs AS (SELECT nullif(id_review, '') AS id, count(*) AS n FROM log_reviews GROUP BY ALL)
    SELECT coalesce(r.id, l.id) AS id_review, coalesce(r.n, 0) AS review_rows,
           coalesce(l.n, 0) AS log_rows,
           CASE WHEN id_review IS NULL THEN 'no_id' WHEN log_rows = 0 THEN 'no_log'
                WHEN review_rows = 0 THEN 'no_review' ELSE 'repeated' END AS status
    FROM reviews r FULL JOIN logs l ON r.id IS NOT DISTINCT FROM l.id
    WHERE id_review IS NULL OR review_rows <> 1 OR log_rows <> 1
"""

# Unpivot the purchase feed to one row per cell: its ``text`` and ``misfit`` (conversion failed).
_CELLS = "WITH converted AS ({}) {}".format(
    purchases_sql.CONVERTED,
    " UNION ALL ".join(
        f"""SELECT source_file, '{name}' AS column_name, given_{name} AS text,
                   {name} IS NULL AND given_{name} IS NOT NULL AS misfit FROM converted"""
        for name in PURCHASE_COLUMNS
    ),
)

INFERRED_TYPES_SQL = f"""
    SELECT source_file, column_name,
           CASE WHEN count(text) = count(*) FILTER (regexp_full_match(text, {purchases_sql.INTEGER_PATTERN})
                                                    AND try_cast(text AS BIGINT) IS NOT NULL)
                     AND count(text) > 0 THEN 'bigint'
                WHEN count(text) = count(*) FILTER (regexp_full_match(text,
                    {purchases_sql.DECIMAL_PATTERN}))
                THEN 'double' ELSE 'string' END AS inferred_type,
           count(*) - count(text) AS missing_count, count(text) AS value_count
    FROM ({_CELLS}) GROUP BY source_file, column_name
"""

COLUMN_PROFILE_SQL = f"""
    SELECT column_name, count(*) - count(text) AS missing_count,
           count(DISTINCT text) AS distinct_count,
           max(length(text))::INT AS max_length, count(*) FILTER (misfit) AS misfit_count
    FROM ({_CELLS}) GROUP BY column_name
"""

DROPPED_VALUE_SQL = f"""
    SELECT given_country AS country, count(*) AS line_count,
           coalesce(sum(amount), 0)::DECIMAL(38, 3) AS total_amount,
           count(*) - count(given_customer_id) AS dropped_lines,
           coalesce(sum(amount) FILTER (given_customer_id IS NULL), 0)::DECIMAL(38, 3)
               AS dropped_amount
    FROM (SELECT *, quantity * unit_price::DECIMAL(28, 3) AS amount
        FROM ({purchases_sql.CONVERTED}))
    GROUP BY given_country
"""

PRICE_OUTLIERS_SQL = """
    WITH medians AS (
        SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
        FROM user_purchase WHERE unit_price > 0 GROUP BY stock_code HAVING count(*) >= 5)
    SELECT invoice_number, stock_code, unit_price, median_price,
           CASE WHEN unit_price > 10 * median_price THEN 'high'
                WHEN 10 * unit_price < median_price THEN 'low' END AS direction
    FROM user_purchase JOIN medians USING (stock_code) WHERE direction IS NOT NULL
"""

RULE_ACCURACY_SQL = f"""
    WITH agreed AS (
        SELECT id_review, min(label) AS label FROM review_labels WHERE label IN (0, 1)
        GROUP BY id_review HAVING count(DISTINCT label) = 1)
    SELECT count(*) FILTER (positive_review = 1 AND label = 1) AS true_positives,
           count(*) FILTER (positive_review = 1 AND label = 0) AS false_positives,
           count(*) FILTER (positive_review = 0 AND label = 1) AS false_negatives,
           count(*) FILTER (positive_review = 0 AND label = 0) AS true_negatives,
           (true_positives + true_negatives) / nullif(count(*), 0) AS accuracy,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
           true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
    FROM ({reviews_sql.CURRENT_REVIEWS}) JOIN agreed USING (id_review)
"""

# One row per non-empty token, with its review's row number and its position in the review.
_TOKENS_SQL = f"""
    SELECT * FROM (
        SELECT review, positive_review, generate_subscripts(tokens, 1) AS place,
               unnest(tokens) AS token
        FROM (SELECT *, row_number() OVER () AS review FROM ({reviews_sql.TOKENIZED})))
    WHERE token <> ''
"""

NEAR_MISSES_SQL = f"""
    SELECT token, count(*) AS occurrences, count(DISTINCT review) AS review_rows,
           count(DISTINCT review) FILTER (positive_review = 0) AS unflagged_rows
    FROM ({_TOKENS_SQL}) WHERE contains(token, 'good') AND token <> 'good' GROUP BY token
"""

PREVIOUS_TOKENS_SQL = f"""
    SELECT previous_token, count(*) AS occurrences, count(DISTINCT review) AS review_rows
    FROM (SELECT *, lag(token) OVER (PARTITION BY review ORDER BY place) AS previous_token
        FROM ({_TOKENS_SQL}))
    WHERE token = 'good' GROUP BY previous_token
"""

WORD_COUNTS_SQL = f"""
    SELECT token AS word, count(*) AS occurrences,
           count(DISTINCT review) FILTER (positive_review = 1) AS positive_rows,
           count(DISTINCT review) FILTER (positive_review = 0) AS other_rows
    FROM ({_TOKENS_SQL}) WHERE NOT list_contains({reviews_sql.STOP_WORDS}, token) GROUP BY token
"""

_FILES_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, source_file, min(arrived_at) AS arrived_at, count(*) AS rows_read,
               list_sort(list(to_json(row({columns}))::VARCHAR)) AS content
        FROM {table} GROUP BY source_file"""
    for feed, table, columns in (
        ("reviews", "movie_reviews", "id_review, cid, review_str"),
        ("logs", "log_reviews", "id_review, log"),
        ("purchases", "purchase_raw", purchases_sql.COLUMNS),
    )
)

DELIVERY_AUDIT_SQL = f"""
    SELECT feed, source_file, arrived_at, rows_read,
           nullif(first(source_file) OVER same_rows, source_file) AS resend_of
    FROM ({_FILES_SQL})
    WINDOW same_rows AS (PARTITION BY feed, content ORDER BY arrived_at, source_file)
"""

DUPLICATED_DAYS_SQL = f"""
    SELECT invoice_date::DATE AS invoice_day, count(*) AS line_count,
           count(*) FILTER (copy > 1) AS surplus_lines,
           coalesce(sum(amount) FILTER (copy > 1), 0)::DECIMAL(38, 3) AS surplus_amount,
           count(*) FILTER (copy = 2) / count(*) FILTER (copy = 1) > 0.5 AS loaded_twice
    FROM (SELECT *, quantity * unit_price::DECIMAL(28, 3) AS amount,
                 row_number() OVER (PARTITION BY {purchases_sql.COLUMNS}) AS copy
          FROM user_purchase)
    GROUP BY invoice_day
"""

EDITED_REVIEWS_SQL = f"""
    SELECT id_review, count(*) AS versions, min(arrived_at) AS first_arrived_at,
           max(arrived_at) AS last_edited_at, count(DISTINCT positive_review) > 1 AS label_changed,
           count(DISTINCT coalesce(cid, '')) > 1 AS author_changed
    FROM (SELECT id_review, cid, review_str, positive_review, min(arrived_at) AS arrived_at
          FROM ({reviews_sql.LABELLED}) WHERE id_review IS NOT NULL GROUP BY ALL)
    GROUP BY id_review HAVING count(*) > 1
"""

UNMATCHED_AUTHORS_SQL = f"""
    WITH buyers AS (SELECT DISTINCT customer_id FROM user_purchase),
    authors AS (
        SELECT cid, count(*) AS review_rows,
               CASE WHEN regexp_full_match(cid, {purchases_sql.DECIMAL_PATTERN})
                    THEN try_cast(trunc(try_cast(cid AS DECIMAL(38, 24))) AS INT) END AS key
        FROM ({reviews_sql.LABELLED}) ANTI JOIN buyers ON cid = customer_id::VARCHAR GROUP BY cid)
    SELECT cid, review_rows,
           CASE WHEN cid IS NULL THEN 'missing' WHEN key IS NULL THEN 'not_a_number'
                WHEN customer_id IS NULL THEN 'never_bought' ELSE 'misspelt' END AS reason,
           customer_id
    FROM authors LEFT JOIN buyers ON key = customer_id
"""
