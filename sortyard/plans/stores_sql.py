"""DuckDB SQL equivalents of the queries in :mod:`sortyard.plans.stores`."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.messages_sql import COMPACT_ALERT_ARCHIVE
from sortyard.plans.sql_parts import CUSTOMER_COLUMNS_SQL
from sortyard.schema import CUSTOMER_COLUMNS

_ACCEPTED_ENTRIES = f"""
WITH entries AS (
    SELECT encode(raw_line) AS bytes, true AS in_folder FROM accepted_archive
    UNION ALL SELECT payload, false FROM routed_messages WHERE sink = 'usa_topic'),
objects AS (
    SELECT *, {sql.decode_utf8("bytes")} AS text,
           CASE WHEN {sql.json_type("text")} = 'OBJECT' THEN text END AS object
    FROM entries)
SELECT 'accepted' AS route, in_folder, object IS NULL AS is_damaged,
       CASE WHEN object IS NULL THEN bytes END AS payload,
       {", ".join(f"object ->> '{name}' AS {name}" for name in CUSTOMER_COLUMNS)}
FROM objects
"""

_ALERT_ENTRIES = f"""
SELECT 'alert' AS route, true AS in_folder, written_date IS NULL AS is_damaged,
       if(is_damaged, encode(raw_line), payload) AS payload
FROM alert_archive LEFT JOIN ({COMPACT_ALERT_ARCHIVE}) USING (line_id)
UNION ALL SELECT 'alert', false, false, payload FROM routed_messages WHERE sink = 'alerts_topic'
"""

COMPARE_TWIN_SINKS = f"""
SELECT route, is_damaged, {CUSTOMER_COLUMNS_SQL}, payload,
       count(*) FILTER (in_folder) AS n_in_folder, count(*) FILTER (NOT in_folder) AS n_in_topic
FROM (({_ACCEPTED_ENTRIES}) UNION ALL BY NAME ({_ALERT_ENTRIES}))
GROUP BY ALL HAVING n_in_folder <> n_in_topic
"""

BACKFILL_TABLE_FROM_FOLDER = f"""
SELECT {CUSTOMER_COLUMNS_SQL} FROM ({_ACCEPTED_ENTRIES}) WHERE in_folder AND NOT is_damaged
EXCEPT SELECT {CUSTOMER_COLUMNS_SQL} FROM stored_customers
"""
