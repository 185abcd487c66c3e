"""DuckDB reference queries for the warehouse tables and reports, used to verify them in tests."""

from reelstage.plans import logs_sql, reviews_sql

# Purchase lines with derived ``amount``, ``day`` and ``cid`` (the join key to reviews).
LINES = """
    SELECT *, quantity * unit_price::DECIMAL(28, 3) AS amount, invoice_date::DATE AS day,
           customer_id::VARCHAR AS cid
    FROM user_purchase
"""
_SALES = f"""
    SELECT * FROM ({LINES}) WHERE quantity > 0 AND customer_id IS NOT NULL AND day IS NOT NULL
"""
_ITEMS = """
    SELECT DISTINCT invoice_number, stock_code FROM user_purchase
    WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
"""
_TOTALS = "count(*) AS review_count, sum(positive_review)::BIGINT AS review_score"


def total(amount_expr: str, clause: str = "") -> str:
    """Build SQL for a monetary sum that defaults to 0. ``clause`` is a FILTER or OVER clause."""
    return f"coalesce(sum({amount_expr}) {clause}, 0)::DECIMAL(38, 3)"


REVIEWS_WITH_LOGS_SQL = f"""
    SELECT r.id_review, cid, positive_review, l.id_review IS NOT NULL AS has_log, {logs_sql.FIELDS}
    FROM ({reviews_sql.CURRENT_REVIEWS}) r LEFT JOIN ({logs_sql.CURRENT_LOGS}) l USING (id_review)
"""
_DATED_REVIEWS = f"""
    SELECT * FROM ({REVIEWS_WITH_LOGS_SQL}) WHERE cid IS NOT NULL AND log_date IS NOT NULL
"""

# Surrogate keys are omitted because any stable, unique values are valid.
DIMENSION_MEMBERS_SQL = f"""
    SELECT dimension, member, count(*) AS log_rows, min(arrived_at) AS first_arrived_at
    FROM (SELECT arrived_at, log_date::VARCHAR AS log_date, device, location, os
        FROM ({logs_sql.PARSED}))
    UNPIVOT (member FOR dimension IN (log_date, device, location, os))
    GROUP BY dimension, member
"""

FACT_SQL = f"""
    SELECT cid, device, location, os, {_TOTALS},
           (SELECT {total("amount")} FROM ({LINES}) p WHERE p.cid = r.cid) AS amount_spent
    FROM ({REVIEWS_WITH_LOGS_SQL}) r WHERE cid IS NOT NULL GROUP BY cid, device, location, os
"""

CUSTOMER_METRICS_SQL = f"""
    SELECT cid AS customer, count(*) - count(positive_review) AS purchase_lines,
           {total("amount")} AS amount_spent, count(positive_review) AS review_count,
           coalesce(sum(positive_review), 0)::BIGINT AS review_score
    FROM (SELECT cid, amount FROM ({LINES})
          UNION ALL BY NAME SELECT cid, positive_review FROM ({reviews_sql.CURRENT_REVIEWS}))
    WHERE cid IS NOT NULL GROUP BY cid
"""

DEVICE_HISTORY_SQL = f"""
    WITH days AS (
        SELECT * FROM ({_DATED_REVIEWS}) WHERE device IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cid, log_date ORDER BY id_review DESC) = 1),
    changes AS (
        SELECT * FROM days WINDOW dates AS (PARTITION BY cid ORDER BY log_date)
        QUALIFY device IS DISTINCT FROM lag(device) OVER dates OR os IS DISTINCT FROM lag(os)
            OVER dates)
    SELECT cid, log_date AS valid_from,
           lead(log_date) OVER (PARTITION BY cid ORDER BY log_date) AS valid_to, device, os
    FROM changes
"""

SENTIMENT_CUBE_SQL = f"""
    SELECT grouping(location, device, os)::INT AS rolled_up, location, device, os, {_TOTALS},
           review_score / review_count AS positive_share
    FROM ({REVIEWS_WITH_LOGS_SQL}) GROUP BY CUBE (location, device, os) HAVING count(*) > 0
"""

DAILY_TREND_SQL = f"""
    SELECT *, sum(review_score) OVER week / sum(review_count) OVER week AS share_7_days
    FROM (SELECT log_date, {_TOTALS} FROM ({REVIEWS_WITH_LOGS_SQL})
          WHERE log_date IS NOT NULL GROUP BY log_date)
    WINDOW week AS (ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

SPEND_BANDS_SQL = f"""
    SELECT CASE WHEN review_count = 0 THEN 'no_reviews' WHEN review_score = 0 THEN 'none_positive'
                WHEN review_score = review_count THEN 'all_positive'
                WHEN review_score / review_count < 0.5 THEN 'under_half'
                    ELSE 'half_or_more' END AS band,
           count(*) AS customers, {total("amount_spent")} AS total_spend,
           list_sort(list(amount_spent))[(count(*) + 1) // 2] AS median_spend
    FROM ({CUSTOMER_METRICS_SQL}) WHERE purchase_lines > 0 GROUP BY band
"""

LAST_PURCHASES_SQL = f"""
    SELECT id_review, r.cid, log_date, day IS NOT NULL AS verified_buyer, invoice_number,
           invoice_date,
           (log_date - day)::INT AS days_since
    FROM ({_DATED_REVIEWS}) r LEFT JOIN ({_SALES}) p ON r.cid = p.cid AND day <= log_date
    QUALIFY row_number() OVER (
        PARTITION BY id_review ORDER BY invoice_date DESC, invoice_number DESC NULLS LAST) = 1
"""

SPEND_AROUND_SQL = f"""
    SELECT id_review, r.cid, log_date, positive_review,
           {total("amount", "FILTER (log_date - day BETWEEN 1 AND 30)")} AS spend_before,
           {total("amount", "FILTER (day - log_date BETWEEN 1 AND 30)")} AS spend_after
    FROM ({_DATED_REVIEWS}) r LEFT JOIN ({LINES}) p ON r.cid = p.cid
    GROUP BY id_review, r.cid, log_date, positive_review
"""

BURSTS_SQL = f"""
    SELECT ip, log_date, count(*) AS review_count, count(DISTINCT cid) AS accounts,
           sum(positive_review)::BIGINT AS review_score
    FROM ({REVIEWS_WITH_LOGS_SQL}) WHERE ip IS NOT NULL AND log_date IS NOT NULL
    GROUP BY ip, log_date HAVING review_count >= 5 AND accounts >= 3
"""

ACCOUNT_GROUPS_SQL = f"""
    WITH RECURSIVE
    authors AS (SELECT DISTINCT cid, id_review FROM ({reviews_sql.LABELLED}) WHERE cid IS NOT NULL),
    uses AS (
        SELECT DISTINCT cid, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
        FROM authors JOIN ({logs_sql.PARSED}) USING (id_review)
            WHERE regexp_matches(phone, '[1-9]')),
    links AS (SELECT DISTINCT a.cid, b.cid AS other FROM uses a JOIN uses b USING (phone)),
    reached AS (
        SELECT DISTINCT cid, cid AS member FROM authors
        UNION SELECT r.cid, l.other FROM reached r JOIN links l ON r.member = l.cid)
    SELECT cid, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY cid
"""

REVENUE_SQL = f"""
    SELECT ['month', 'country', NULL, 'total'][grouping(country, invoice_month) + 1] AS level,
           country, invoice_month,
           {total("amount", "FILTER (quantity > 0)")} AS sales_amount,
           {total("amount", "FILTER (quantity < 0)")} AS returns_amount,
           {total("amount")} AS net_amount,
           count(DISTINCT invoice_number) AS invoices, count(DISTINCT customer_id) AS customers
    FROM (SELECT *, date_trunc('month', day)::DATE AS invoice_month FROM ({LINES}))
    GROUP BY ROLLUP (country, invoice_month)
"""

TOP_PRODUCTS_SQL = f"""
    SELECT country,
           (row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, stock_code))::INT
               AS place,
           stock_code, {total("amount")} AS net_amount, sum(quantity)::BIGINT AS net_units
    FROM ({LINES}) WHERE stock_code IS NOT NULL AND amount IS NOT NULL
    GROUP BY country, stock_code QUALIFY place <= 10
"""

MATCHED_RETURNS_SQL = """
    SELECT r.invoice_number, r.customer_id, r.stock_code, r.invoice_date, r.quantity,
           s.invoice_number AS sale_invoice_number, s.invoice_date AS sale_date,
           s.unit_price AS sale_price
    FROM (SELECT *, row_number() OVER () AS line FROM user_purchase WHERE quantity < 0) r
    LEFT JOIN (SELECT * FROM user_purchase WHERE quantity > 0) s
        ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code
            AND s.invoice_date <= r.invoice_date
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY s.invoice_date DESC,
                               s.invoice_number DESC NULLS LAST, s.unit_price DESC NULLS LAST) = 1
"""

RFM_SCORES_SQL = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
               AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM (SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
                 count(DISTINCT invoice_number) AS frequency, {total("amount")} AS monetary
          FROM ({_SALES}) GROUP BY customer_id)
"""

RETENTION_SQL = f"""
    WITH lines AS (
        SELECT customer_id, day,
               date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM ({_SALES})),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines
        GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention
    FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

RUNNING_SPEND_SQL = f"""
    SELECT *, row_number() OVER invoices AS invoice_index,
           {total("amount", "OVER invoices")} AS running_amount,
           (invoice_date::DATE - lag(invoice_date::DATE) OVER invoices)::INT AS days_since_previous
    FROM (SELECT customer_id, invoice_number, min(invoice_date) AS invoice_date,
        {total("amount")} AS amount
          FROM ({LINES})
          WHERE customer_id IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL
          GROUP BY customer_id, invoice_number)
    WINDOW invoices AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_number)
"""

PAIR_LIFT_SQL = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM ({_ITEMS}))
    SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b,
           count(*) * (SELECT count(DISTINCT invoice_number) FROM items)
               / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.invoice_number = b.invoice_number AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets HAVING count(*) >= 5
"""

FREQUENT_SETS_SQL = f"""
    WITH RECURSIVE
    items AS ({_ITEMS}),
    baskets AS (SELECT count(DISTINCT invoice_number) AS n FROM items),
    held AS (
        SELECT invoice_number, [stock_code] AS codes FROM items
        UNION ALL
        SELECT h.invoice_number, list_append(h.codes, i.stock_code)
        FROM (SELECT invoice_number, codes FROM held
              QUALIFY count(*) OVER (PARTITION BY codes)
                  >= greatest(5, (SELECT 0.002 * n FROM baskets))) h
        JOIN items i ON h.invoice_number = i.invoice_number AND i.stock_code > h.codes[-1])
    SELECT array_to_string(codes, ',') AS products, len(codes)::INT AS set_size,
           count(*) AS baskets,
           count(*) / (SELECT n FROM baskets) AS support
    FROM held WHERE len(codes) > 1 GROUP BY codes
    HAVING count(*) >= greatest(5, (SELECT 0.002 * n FROM baskets))
"""
