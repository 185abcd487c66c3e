"""DuckDB reference queries that give tests the expected results of the purchase jobs."""

from reelstage.functions.values import MISSING_MARKERS
from reelstage.schemas import PURCHASE_COLUMNS

COLUMNS = ", ".join(PURCHASE_COLUMNS)
MARKERS = "({})".format(", ".join(f"'{marker}'" for marker in MISSING_MARKERS))
INTEGER_PATTERN = r"' *[+-]?\d+ *'"
DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def _varchar(name: str, length: int) -> str:
    return f"CASE WHEN length(rtrim({name}, ' ')) <= {length} THEN left({name}, {length}) END"


_CONVERSIONS = {
    "invoice_number": _varchar("invoice_number", 10),
    "stock_code": _varchar("stock_code", 20),
    "detail": _varchar("detail", 1000),
    "quantity": f"""
        CASE WHEN regexp_full_match(quantity, {INTEGER_PATTERN}) THEN try_cast(quantity AS INT) END""",
    "invoice_date": r"""
        CASE WHEN regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
             THEN try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(invoice_date, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d *')
             THEN try_strptime(trim(invoice_date), '%m/%d/%Y %H:%M') END""",
    "unit_price": f"""
        CASE WHEN regexp_full_match(unit_price, {DECIMAL_PATTERN})
             THEN try_cast(round(try_cast(unit_price AS DECIMAL(38, 12)), 3)
                 AS DECIMAL(8, 3)) END""",
    "customer_id": f"""
        CASE WHEN regexp_full_match(customer_id, {DECIMAL_PATTERN})
             THEN try_cast(trunc(try_cast(customer_id AS DECIMAL(38, 24))) AS INT) END""",
    "country": _varchar("country", 20),
}

# The feed with missing-value markers converted to null.
NULL_NORMALIZED = "SELECT {}, source_file, arrived_at FROM purchase_raw".format(
    ", ".join(
        f"CASE WHEN {name} NOT IN {MARKERS} THEN {name} END AS {name}"
        for name in PURCHASE_COLUMNS
    )
)

# The feed cast to the table schema, plus raw strings (``given_<column>``) and invalid column names.
CONVERTED = """
    SELECT *, nullif(concat_ws(',', {misfits}), '') AS misfits
    FROM (SELECT {typed}, {given}, source_file, arrived_at FROM ({present}))
""".format(
    misfits=", ".join(
        f"CASE WHEN {name} IS NULL AND given_{name} IS NOT NULL THEN '{name}' END"
        for name in PURCHASE_COLUMNS
    ),
    typed=", ".join(
        f"{conversion} AS {name}" for name, conversion in _CONVERSIONS.items()
    ),
    given=", ".join(f"{name} AS given_{name}" for name in PURCHASE_COLUMNS),
    present=NULL_NORMALIZED,
)

VALIDATED = f"""
    SELECT *, bool_or(outcome = 'rejected') OVER (PARTITION BY source_file) AS refused
    FROM (SELECT *, CASE WHEN given_customer_id IS NULL THEN 'no_customer'
                         WHEN misfits IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome
          FROM ({CONVERTED}))
"""

LOADED_FILES_SQL = (
    f"SELECT {COLUMNS} FROM ({VALIDATED}) WHERE outcome = 'loaded' AND NOT refused"
)

PURCHASES_SQL = f"SELECT {COLUMNS} FROM user_purchase"

APPENDED_PURCHASES_SQL = f"""
    {PURCHASES_SQL} UNION ALL SELECT {COLUMNS} FROM ({VALIDATED}) WHERE outcome = 'loaded'
"""

# CSV can't distinguish an empty string from null.
PURCHASES_AS_CSV_SQL = """
    SELECT * REPLACE (nullif(invoice_number, '') AS invoice_number,
           nullif(stock_code, '') AS stock_code,
                      nullif(detail, '') AS detail, nullif(country, '') AS country)
    FROM user_purchase
"""

EXPORT_SQL = "SELECT customer_id, quantity, unit_price FROM user_purchase"

EXPORT_AFTER_LOAD_SQL = f"""
    {EXPORT_SQL} UNION ALL SELECT customer_id, quantity, unit_price FROM ({LOADED_FILES_SQL})
"""

WITH_CUSTOMER_SQL = (
    f"SELECT {COLUMNS} FROM ({NULL_NORMALIZED}) WHERE customer_id IS NOT NULL"
)

CUSTOMER_KEYS_SQL = f"""
    SELECT given_invoice_number AS invoice_number, given_customer_id, customer_id
    FROM ({CONVERTED}) WHERE given_customer_id IS NOT NULL
"""

TYPED_PURCHASES_SQL = f"SELECT {COLUMNS}, misfits AS bad_columns FROM ({CONVERTED})"

LOAD_FILE_SQL = "SELECT {} FROM ({}) c WHERE c.customer_id IS NOT NULL".format(
    ", ".join(
        name if name == "customer_id" else f"given_{name} AS {name}"
        for name in PURCHASE_COLUMNS
    ),
    CONVERTED,
)

ROW_OUTCOMES_SQL = f"""
    SELECT source_file, given_invoice_number AS invoice_number, given_stock_code AS stock_code,
           outcome,
           CASE WHEN outcome = 'rejected' THEN misfits END AS bad_columns
    FROM ({VALIDATED})
"""

LEDGER_SQL = f"""
    WITH contents AS (
        SELECT source_file, list_sort(list(to_json(row({COLUMNS}))::VARCHAR)) AS content
        FROM purchase_raw GROUP BY source_file),
    files AS (
        SELECT source_file, min(arrived_at) AS arrived_at, bool_or(refused) AS refused,
               count(*) AS rows_read, count(given_customer_id) AS with_customer
        FROM ({VALIDATED}) GROUP BY source_file),
    judged AS (
        SELECT *, nullif(first(source_file)
               OVER (PARTITION BY content ORDER BY arrived_at, source_file),
                         source_file) AS duplicate_of
        FROM files JOIN contents USING (source_file))
    SELECT source_file, arrived_at,
           CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
                WHEN refused THEN 'refused' ELSE 'loaded' END AS status,
           duplicate_of, rows_read,
           CASE WHEN status = 'loaded' THEN with_customer ELSE 0 END AS rows_loaded
    FROM judged
"""

MERGED_PURCHASES_SQL = f"""
    WITH winners AS (
        SELECT {COLUMNS} FROM ({VALIDATED})
        WHERE outcome = 'loaded' AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
        QUALIFY rank() OVER (
            PARTITION BY invoice_number, stock_code ORDER BY arrived_at DESC, source_file DESC) = 1)
    SELECT * FROM user_purchase ANTI JOIN winners USING (invoice_number, stock_code)
    UNION ALL SELECT * FROM winners
"""

DISTINCT_PURCHASES_SQL = (
    f"SELECT {COLUMNS}, count(*) AS copies FROM user_purchase GROUP BY ALL"
)

TWO_EXPORTS_SQL = f"""
    SELECT 1 AS export_no, * FROM ({EXPORT_SQL})
    UNION ALL SELECT 2, * FROM ({EXPORT_AFTER_LOAD_SQL})
"""

MERGE_CHANGES_SQL = f"""
    SELECT {COLUMNS},
           CASE WHEN NOT EXISTS (SELECT 1 FROM user_purchase p WHERE p.stock_code = c.stock_code
                                 AND p.invoice_number = c.invoice_number) THEN 'insert'
                WHEN copies_after > copies_before THEN 'update_new' ELSE 'update_old' END AS change,
           copies_before, copies_after
    FROM (
        SELECT {COLUMNS}, count(*) FILTER (NOT is_after) AS copies_before,
               count(*) FILTER (is_after) AS copies_after
        FROM (SELECT {COLUMNS}, false AS is_after FROM user_purchase
              UNION ALL SELECT {COLUMNS}, true FROM ({MERGED_PURCHASES_SQL}))
        GROUP BY ALL
    ) c WHERE copies_before <> copies_after
"""

TABLE_AFTER_LOAD_SQL = f"{PURCHASES_SQL} UNION ALL {LOADED_FILES_SQL}"

COMPACTED_MONTHS_SQL = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(*) AS lines_before, count(*) AS lines_after,
           coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 3) AS net_amount
    FROM ({TABLE_AFTER_LOAD_SQL}) GROUP BY invoice_month
"""

TABLE_AFTER_ROLLBACK_SQL = f"""
    {PURCHASES_SQL} UNION ALL {LOADED_FILES_SQL} AND source_file IN (
        SELECT source_file FROM purchase_raw GROUP BY source_file
        HAVING min(arrived_at) < '2022-02-01' OR min(arrived_at) >= '2022-03-01')
"""
