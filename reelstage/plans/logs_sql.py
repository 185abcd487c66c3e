"""DuckDB reference queries for the log jobs, used for expected results in tests.

DuckDB has no XML functions, so documents are tokenized into tags and text, tracking nesting depth.
"""

# One row per element of each distinct well-formed ``log``: its ``position``, ``path`` and ``text``.
# The root has a null path.
ELEMENTS = r"""
    WITH RECURSIVE
    pieces AS (
        SELECT doc, generate_subscripts(cut, 1) AS position, unnest(cut) AS piece
        FROM (SELECT md5_number(log) AS doc,
                     regexp_extract_all(replace(replace(log, e'\r\n', e'\n'), e'\r', e'\n'),
                         '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<[^<>]*>|[^<]+|<') AS cut
              FROM (SELECT DISTINCT log FROM log_reviews))),
    kinds AS (
        SELECT *, regexp_extract(piece, '^</?([^\s/>]+)', 1) AS name,
               CASE WHEN regexp_full_match(piece, '(?s)<!--.*-->|<\?.*\?>') THEN 'ignored'
                    WHEN regexp_full_match(piece, '(?s)<!\[CDATA\[.*\]\]>') THEN 'cdata'
                    WHEN regexp_full_match(piece, '</[\pL_][\pL\d_.:-]*\s*>') THEN 'close'
                    WHEN regexp_full_match(
                        piece, '<[\pL_][\pL\d_.:-]*(\s+[\w.:-]+\s*=\s*("[^"]*"|''[^'']*''))*\s*/?>')
                        THEN CASE WHEN piece LIKE '%/>' THEN 'empty' ELSE 'open' END
                    WHEN regexp_full_match(piece,
                        '([^<&\x00-\x08\x0B\x0C\x0E-\x1F]'
                        || '|&(amp|lt|gt|quot|apos|#\d+|#x[\da-fA-F]+);)+')
                        THEN 'text'
                    ELSE 'broken' END AS kind
        FROM pieces),
    nested AS (
        SELECT *, kind IN ('open', 'empty') AS starts,
               sum((kind = 'open')::INT - (kind = 'close')::INT) OVER so_far
                   + (kind IN ('close', 'empty'))::INT AS level,
               count(*) FILTER (kind IN ('open', 'empty', 'close')) OVER so_far AS tags_seen
        FROM kinds WINDOW so_far AS (PARTITION BY doc ORDER BY position)),
    sound AS (
        SELECT doc FROM (
            SELECT *, last_value(CASE WHEN kind = 'open' THEN name END IGNORE NULLS)
                      OVER (PARTITION BY doc, level ORDER BY position) AS opened
            FROM nested)
        GROUP BY doc
        HAVING count(*) FILTER (kind = 'open') = count(*) FILTER (kind = 'close')
           AND count(*) FILTER (starts AND level = 1) = 1
           AND NOT bool_or(kind = 'broken'
               OR (kind = 'close' AND name IS DISTINCT FROM opened)
               OR (level < 1 AND kind <> 'ignored' AND NOT regexp_full_match(piece, '\s+')))),
    texts AS (
        SELECT doc, tags_seen,
               string_agg(CASE kind WHEN 'cdata' THEN piece[10:-4]
                   ELSE array_to_string(list_transform(
                   regexp_extract_all(piece, '&[^;]+;|[^&]+'),
                   lambda p: CASE WHEN p LIKE '&#x%' THEN chr(('0x' || p[4:-2])::INT)
                                  WHEN p LIKE '&#%' THEN chr(p[3:-2]::INT)
                                  ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>',
                                                     '&quot;': '"', '&apos;': ''''}[p], p) END), '')
                   END, '' ORDER BY position) AS text
        FROM nested WHERE kind IN ('text', 'cdata') GROUP BY ALL),
    tags AS (
        SELECT n.doc, n.position, n.name, n.level, parent.position AS parent,
               CASE WHEN n.kind = 'open' THEN nullif(t.text, '') END AS text
        FROM (SELECT * FROM nested SEMI JOIN sound USING (doc) WHERE starts) n
        LEFT JOIN texts t USING (doc, tags_seen)
        ASOF LEFT JOIN (SELECT doc, level + 1 AS level, position FROM nested
            WHERE kind = 'open') parent
            ON n.doc = parent.doc AND n.level = parent.level AND n.position > parent.position),
    paths AS (
        SELECT doc, position, NULL::VARCHAR AS path, text FROM tags WHERE level = 1
        UNION ALL
        SELECT t.doc, t.position, concat_ws('/', p.path, t.name), t.text
        FROM tags t JOIN paths p ON t.doc = p.doc AND t.parent = p.position)
    SELECT * FROM paths
"""


def build_field_extraction_sql(**paths: str) -> str:
    """Build a query for all log rows, with ``malformed`` and the first element's text per path."""
    field_exprs = ", ".join(
        f"first(text ORDER BY position) FILTER (path = '{path}') AS {name}"
        for name, path in paths.items()
    )
    return f"""
        SELECT l.*, e.doc IS NULL AS malformed, e.* EXCLUDE (doc)
        FROM log_reviews l
        LEFT JOIN (SELECT doc, {field_exprs} FROM ({ELEMENTS}) GROUP BY doc) e
            ON md5_number(l.log) = e.doc
    """


_PATHS = dict(
    date_text="log/logDate",
    device="log/device",
    location="log/location",
    os="log/os",
    ip="log/ipAddress",
    phone_number="log/phoneNumber",
)
FIELD_TEXTS = build_field_extraction_sql(**_PATHS)
_DATE = r"""
    CASE WHEN regexp_full_match(date_text, '\d\d-\d\d-\d{4}') AND date_text NOT LIKE '%-0000'
         THEN try_strptime(date_text, '%m-%d-%Y')::DATE END
"""
FIELDS = "log_date, device, location, os, ip, phone_number"

# All log rows with their typed fields, with empty strings converted to null.
PARSED = f"""
    SELECT * REPLACE (nullif(id_review, '') AS id_review, nullif(log, '') AS log),
           {_DATE} AS log_date
    FROM ({FIELD_TEXTS})
"""

CURRENT_LOGS = f"""
    SELECT * FROM ({PARSED}) WHERE id_review IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_review ORDER BY arrived_at DESC,
        log DESC NULLS LAST) = 1
"""

TYPED_LOGS_SQL = f"SELECT id_review, {FIELDS} FROM ({PARSED})"

FLAGGED_LOGS_SQL = f"SELECT id_review, source_file, {FIELDS}, malformed FROM ({PARSED})"

FIELD_TEXTS_SQL = f"""
    SELECT id_review, date_text AS log_date, device, location, os, ip, phone_number
           FROM ({FIELD_TEXTS})
"""

LOG_DATES_SQL = f"SELECT id_review, date_text, {_DATE} AS log_date FROM ({FIELD_TEXTS})"

LOCATIONS_SQL = f"SELECT id_review, location FROM ({FIELD_TEXTS})"

SESSIONS_SQL = "SELECT id_review, channel, seconds FROM ({})".format(
    build_field_extraction_sql(
        channel="log/session/channel", seconds="log/session/seconds"
    )
)

FURTHER_FIELDS_SQL = (
    "SELECT id_review, app_version, channel, proxy_ip, trace FROM ({})".format(
        build_field_extraction_sql(
            app_version="log/appVersion",
            channel="log/session/channel",
            proxy_ip="log/proxy/ipAddress",
            trace="log/trace",
        )
    )
)

REFRESHED_DATES_SQL = f"""
    SELECT log_date, count(*) FILTER (arrived_at < '2021-10-01') AS rows_before,
           count(*) AS rows_after, rows_after > rows_before AS changed
    FROM ({PARSED}) GROUP BY log_date
"""

EVOLVED_LOGS_SQL = f"""
    SELECT nullif(id_review, '') AS id_review, {FIELDS},
           CASE WHEN is_new THEN version END AS app_version,
           CASE WHEN is_new AND regexp_full_match(seconds, '[0-9]{{1,9}}') THEN seconds::INT END
               AS session_seconds,
           1 + is_new::INT AS schema_version
    FROM (SELECT *, {_DATE} AS log_date, arrived_at >= '2021-10-01' AS is_new
          FROM ({build_field_extraction_sql(**_PATHS, version="log/appVersion", seconds="log/session/seconds")}))
    WHERE NOT malformed
"""
