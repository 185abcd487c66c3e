"""DuckDB reference queries that tests use to verify the records parsed from raw uploads."""

from reelstage.plans.purchases_sql import MARKERS
from reelstage.schemas import PURCHASE_COLUMNS

_REVIEW_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^",]*)'

REVIEW_RECORDS_SQL = rf"""
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '(?s){_REVIEW_FIELD_PATTERN}(?:,{_REVIEW_FIELD_PATTERN})*')
                  THEN list_transform(
                      regexp_extract_all(',' || line_text, '(?s),({_REVIEW_FIELD_PATTERN})', 1),
                      lambda f: CASE WHEN f LIKE '"%'
                          THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g')
                                     ELSE f END)
                  END AS fields
        FROM review_csv_lines),
    headed AS (
        SELECT *, first(fields) OVER file AS names, row_number() OVER file AS place
        FROM split WINDOW file AS (PARTITION BY source_file ORDER BY line_no))
    SELECT source_file, line_no,
           nullif(fields[list_position(names, 'cid')], '') AS cid,
           nullif(fields[list_position(names, 'id_review')], '') AS id_review,
           nullif(fields[list_position(names, 'review_str')], '') AS review_str,
           fields IS NULL AS malformed
    FROM headed WHERE place > 1 AND NOT regexp_full_match(line_text, ' *')
"""

_PURCHASE_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)'
_PURCHASE_VALUES = ", ".join(
    f"CASE WHEN fields[{position}] NOT IN {MARKERS} THEN fields[{position}] END AS {name}"
    for position, name in enumerate(PURCHASE_COLUMNS, start=1)
)

PURCHASE_RECORDS_SQL = rf"""
    WITH texts AS (
        SELECT source_file, string_agg(line_text, e'\n' ORDER BY line_no) || e'\n' AS text
        FROM purchase_csv_lines GROUP BY source_file),
    files AS (
        SELECT source_file, list_filter(
                   regexp_extract_all(text, '({_PURCHASE_FIELD_PATTERN}(?:,{_PURCHASE_FIELD_PATTERN})*)\n', 1),
                   lambda r: r <> '') AS records
        FROM texts WHERE regexp_full_match(text, '(?:{_PURCHASE_FIELD_PATTERN}[,\n])*')),
    split AS (
        SELECT source_file, record_no, list_transform(
                   regexp_extract_all(',' || record, ',({_PURCHASE_FIELD_PATTERN})', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
                       AS fields
        FROM (SELECT source_file, generate_subscripts(records, 1) - 1 AS record_no,
                     unnest(records) AS record FROM files)),
    accepted AS (
        SELECT source_file FROM split GROUP BY source_file
        HAVING max(len(fields)) = 8
           AND bool_or(record_no = 0 AND len(fields) = 8 AND fields[7] = 'CustomerID'))
    SELECT source_file, record_no, {_PURCHASE_VALUES}
    FROM split SEMI JOIN accepted USING (source_file) WHERE record_no > 0
"""
