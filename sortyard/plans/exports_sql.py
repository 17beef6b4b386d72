"""DuckDB reference SQL for :mod:`sortyard.plans.exports`. Assumes well-formed CSV quoting."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.messages_sql import PARSED_RECORDS
from sortyard.plans.sql_parts import FIELDS_SQL, FIELD_LITERALS_SQL

SELECTED_FILES = """
SELECT * FROM export_files WHERE readable
QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY in_store DESC, file_id) = 1
"""

_CSV_ROWS = f"""
WITH lines AS (
    SELECT file_id, line_no, try(decode(raw_line)) IS NOT NULL AS is_utf8,
           coalesce(try(decode(raw_line)), replace(CAST(raw_line AS VARCHAR), '\\x22', '"'))
               AS text,
           len(text) - len(replace(text, '"', '')) AS n_quotes
    FROM export_lines WHERE file_id IN (SELECT file_id FROM export_files WHERE readable)),
flagged AS (
    SELECT *, (sum(n_quotes) OVER (PARTITION BY file_id ORDER BY line_no) - n_quotes) % 2 = 0
              AS starts_record
    FROM lines),
placed AS (
    SELECT *, max(line_no) FILTER (starts_record) OVER (PARTITION BY file_id ORDER BY line_no)
              AS first_line
    FROM flagged)
SELECT file_id, first_line AS line_no, string_agg(text, chr(10) ORDER BY placed.line_no) AS record,
       bool_and(is_utf8) AS is_utf8,
       first_line = min(first_line) OVER (PARTITION BY file_id) AS is_header
FROM placed GROUP BY file_id, first_line
"""

_CSV_HEADERS = f"""
SELECT file_id, if(names = '', [], {sql.cells("names", ",")}) AS header
FROM (SELECT file_id, regexp_replace(record, '^\\x{{FEFF}}', '') AS names
      FROM ({_CSV_ROWS}) WHERE is_header)
"""

CSV_RECORDS = f"""
SELECT *, {sql.extract_fields_by_name("header", "cells")}
FROM (SELECT *, {sql.cells("record", ",")} AS cells
      FROM ({_CSV_ROWS}) JOIN ({_CSV_HEADERS}) USING (file_id) WHERE NOT is_header AND record <> '')
"""

PUBLISHED_RECORDS = f"SELECT * FROM ({CSV_RECORDS}) JOIN ({SELECTED_FILES}) USING (file_id) WHERE is_utf8"

PARSE_EXPORTS = (
    f"SELECT file_id, line_no, {FIELDS_SQL} FROM ({CSV_RECORDS}) WHERE is_utf8"
)

VALID_UTF8_RECORDS = f"SELECT file_id, line_no, record FROM ({PUBLISHED_RECORDS})"

INGEST_EXPORTS_TO_TOPIC = f"""
SELECT {FIELDS_SQL}, CAST(len(list_distinct(header)) AS INTEGER) AS n_members FROM ({PUBLISHED_RECORDS})
"""

PUBLISH_WITH_RECORD_IDS = f"SELECT record_id, {FIELDS_SQL} FROM customer_records"

CHOOSE_EXPORT_FILES = f"""
SELECT export_id, file_id,
       CASE WHEN in_store THEN 'store' WHEN NOT in_store THEN 'local' ELSE 'none' END AS origin,
       (SELECT count(*) FROM export_lines WHERE export_lines.file_id = chosen.file_id) AS n_lines
FROM (SELECT DISTINCT export_id FROM export_files) LEFT JOIN ({SELECTED_FILES}) chosen USING (export_id)
"""

COUNT_PUBLISHED = f"""
SELECT (SELECT count(*) FROM ({PUBLISHED_RECORDS})) AS n_published,
       (SELECT count(*) FROM ({CHOOSE_EXPORT_FILES}) WHERE origin = 'none') AS n_unreadable
"""

PUBLISH_EXPORT_CHANGES = f"""
WITH files AS (
    SELECT *, lag(file_id) OVER (PARTITION BY feed_id ORDER BY exported_at, export_id) AS previous
    FROM ({SELECTED_FILES})),
records AS ({PARSE_EXPORTS}),
present AS (SELECT export_id, feed_id, {FIELDS_SQL} FROM files JOIN records USING (file_id)),
past AS (SELECT export_id, feed_id, {FIELDS_SQL} FROM files JOIN records ON records.file_id = previous)
SELECT export_id, feed_id, 'added' AS change_kind, {FIELDS_SQL} FROM (FROM present EXCEPT FROM past)
UNION ALL
SELECT export_id, feed_id, 'removed', {FIELDS_SQL} FROM (FROM past EXCEPT FROM present)
"""

EXPORT_HEADER_DRIFT = f"""
WITH headers AS ({_CSV_HEADERS}),
names AS (
    SELECT file_id, unnest(header) AS column_name, 1 AS n FROM headers
    UNION ALL
    SELECT file_id, unnest([{FIELD_LITERALS_SQL}]), 0 FROM headers),
issues AS (
    SELECT file_id, column_name,
           CASE WHEN column_name NOT IN ({FIELD_LITERALS_SQL}) THEN 'unknown'
                WHEN sum(n) = 0 THEN 'missing' WHEN sum(n) > 1 THEN 'repeated' END AS issue
    FROM names GROUP BY file_id, column_name),
sizes AS (SELECT file_id, count(*) AS n FROM ({PARSE_EXPORTS}) GROUP BY file_id)
SELECT file_id, column_name, issue, coalesce(n, 0) AS n_records
FROM issues LEFT JOIN sizes USING (file_id) WHERE issue IS NOT NULL
"""

INGEST_ACCOUNTING = f"""
SELECT export_id, count(line_no) AS n_records,
       count(*) FILTER (is_utf8) AS n_published, count(*) FILTER (NOT is_utf8) AS n_skipped,
       count(*) FILTER (is_utf8 AND len(cells) < len(header)) AS n_short,
       count(*) FILTER (is_utf8 AND len(cells) > len(header)) AS n_surplus
FROM ({CHOOSE_EXPORT_FILES}) LEFT JOIN ({CSV_RECORDS}) USING (file_id)
GROUP BY export_id
"""

RECONCILE_EXPORTS_WITH_TOPIC = f"""
WITH arrived AS (SELECT id, to_json([{FIELDS_SQL}]) AS fields FROM ({PARSED_RECORDS}))
SELECT file_id, line_no, export_id, id,
       coalesce(id IN (SELECT id FROM arrived WHERE id <> ''), false) AS id_on_topic
FROM ({PUBLISHED_RECORDS}) WHERE to_json([{FIELDS_SQL}]) NOT IN (SELECT fields FROM arrived)
"""
