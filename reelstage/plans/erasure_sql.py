"""DuckDB reference query for erasing inactive customers, used for expected results in tests."""


def _numeric_id_sql(column: str) -> str:
    return rf"nullif(regexp_extract({column}, '^ *0*([0-9]+)(\.0)? *$', 1), '')"


ROWS_AROUND_ERASURE_SQL = f"""
    WITH erased AS (
        SELECT customer_id::VARCHAR AS id FROM user_purchase WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING max(invoice_date) < TIMESTAMP '2021-07-01'
    ), theirs AS (
        SELECT {_numeric_id_sql("id_review")} AS id FROM movie_reviews
        WHERE {_numeric_id_sql("cid")} IN (FROM erased)
    ), stored AS (
        SELECT 'purchases' AS dataset, customer_id::VARCHAR AS stored_id,
               (stored_id IN (FROM erased)) IS TRUE AS goes
        FROM user_purchase
        UNION ALL
        SELECT 'reviews', nullif(cid, ''), ({_numeric_id_sql("cid")} IN (FROM erased)) IS TRUE
        FROM movie_reviews
        UNION ALL
        SELECT 'logs', nullif(id_review, ''), ({_numeric_id_sql("id_review")} IN (FROM theirs)) IS TRUE
        FROM log_reviews
    )
    SELECT dataset, stored_id, sum(was)::BIGINT AS rows_before, sum(stays)::BIGINT AS rows_after
    FROM (SELECT dataset, stored_id, 1 AS was, (NOT goes)::INT AS stays FROM stored
          UNION ALL SELECT dataset, NULL, 0, 1 FROM stored WHERE goes AND dataset = 'purchases')
    GROUP BY ALL
"""
