"""DuckDB SQL equivalents of the final results of :mod:`sortyard.plans.streams`."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.customers_sql import LATEST_STORED_CUSTOMERS
from sortyard.plans.exports_sql import PUBLISHED_RECORDS
from sortyard.plans.messages_sql import (
    STRICT_ROUTED,
    STRICT_ROUTED_REVISED,
    TOTAL_ROUTED,
)
from sortyard.plans.operations_sql import COMMITTED_OFFSETS
from sortyard.plans.sql_parts import CUSTOMER_COLUMNS_SQL, SINK_VALUES
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE

ACCEPTED_MESSAGES = f"SELECT * FROM ({STRICT_ROUTED}) WHERE route = 'accepted'"

SINK_MESSAGES = f"""
SELECT * FROM ({STRICT_ROUTED}) JOIN {SINK_VALUES} ON route = if(sink LIKE 'usa%', 'accepted', 'alert')
"""

ROUTE_TOPIC_TO_FOLDERS_AND_TOPICS = f"""
WITH sunk AS ({SINK_MESSAGES})
SELECT sink, {CUSTOMER_COLUMNS_SQL}, if(route = 'alert', payload, NULL) AS payload
FROM sunk WHERE sink <> 'alerts_topic'
UNION ALL BY NAME
SELECT sink, payload FROM sunk WHERE sink = 'alerts_topic'
"""

ROUTE_TOPIC_TO_TABLES = (
    f"SELECT target_table, {CUSTOMER_COLUMNS_SQL} FROM ({TOTAL_ROUTED})"
)

EXPORTS_TO_ALL_DESTINATIONS = f"""
WITH records AS (SELECT *, location AS country FROM ({sql.match_cities(f"({PUBLISHED_RECORDS})")}))
SELECT if(city_key IS NULL, '{ALERT_TABLE}', '{ACCEPTED_TABLE}') AS destination, {CUSTOMER_COLUMNS_SQL}
FROM records
UNION ALL
SELECT 'usa_folder', {CUSTOMER_COLUMNS_SQL} FROM records WHERE city_key IS NOT NULL AND id IS NOT NULL
UNION ALL
SELECT 'alerts_folder', {CUSTOMER_COLUMNS_SQL} FROM records WHERE match_kind = 'missing'
"""

REPLAY_WITH_REVISED_CITIES = f"""
SELECT 'first' AS run_name, {CUSTOMER_COLUMNS_SQL} FROM ({ACCEPTED_MESSAGES})
UNION ALL
SELECT 'replay', {CUSTOMER_COLUMNS_SQL} FROM ({STRICT_ROUTED_REVISED}) WHERE route = 'accepted'
"""

_PENDING_MESSAGES = f"""
SELECT * FROM ({SINK_MESSAGES}) LEFT JOIN ({COMMITTED_OFFSETS}) USING (sink, partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

RESUME_SINKS_FROM_CHECKPOINTS = f"""
SELECT sink, message_id, partition_id, msg_offset, id, country FROM ({_PENDING_MESSAGES})
"""

CAPTURE_DROPPED_MESSAGES = f"""
SELECT message_id, partition_id, msg_offset, reason, id, location, payload
FROM ({STRICT_ROUTED}) WHERE route = 'dropped'
"""

RELEASE_QUARANTINED_MESSAGES = f"""
SELECT message_id, {CUSTOMER_COLUMNS_SQL} FROM ({STRICT_ROUTED_REVISED})
WHERE route = 'accepted' AND message_id IN (SELECT message_id FROM ({CAPTURE_DROPPED_MESSAGES}))
"""

ACCEPTED_TO_PARQUET = f"""
SELECT message_id, {sql.utc_date("sent_at")} AS sent_date, {CUSTOMER_COLUMNS_SQL} FROM ({ACCEPTED_MESSAGES})
"""

STREAM_CITY_LIST_SWITCH = f"""
SELECT message_id, 'current' AS edition, route, reason
FROM ({STRICT_ROUTED}) WHERE sent_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
UNION ALL
SELECT message_id, 'revised', route, reason
FROM ({STRICT_ROUTED_REVISED}) WHERE sent_at >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
"""

UPSERT_ACCEPTED_CUSTOMERS = f"""
WITH stored AS ({LATEST_STORED_CUSTOMERS}),
winners AS (
    SELECT * FROM ({ACCEPTED_MESSAGES}) WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1)
SELECT {CUSTOMER_COLUMNS_SQL}, message_id,
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN held = to_json([{CUSTOMER_COLUMNS_SQL}]) THEN 'unchanged' ELSE 'updated' END AS outcome
FROM winners LEFT JOIN (SELECT id, to_json([{CUSTOMER_COLUMNS_SQL}]) AS held FROM stored) USING (id)
UNION ALL
SELECT {CUSTOMER_COLUMNS_SQL}, NULL, 'unchanged' FROM stored ANTI JOIN winners USING (id)
"""

STREAM_CUSTOMER_STATUS = f"""
SELECT id, count(*) AS n_messages, arg_max(route, place) AS last_route,
       arg_max(reason, place) AS last_reason,
       max(sent_at) FILTER (route = 'accepted') AS last_accepted_at,
       count(*) - coalesce(max(place) FILTER (route = 'accepted'), 0) AS n_failed_since
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at, message_id) AS place
      FROM ({STRICT_ROUTED}) WHERE id <> '')
GROUP BY id
"""

STREAM_ALERT_RESOLUTION = f"""
WITH routed AS (SELECT message_id, id, sent_at, reason, country FROM ({STRICT_ROUTED}) WHERE id <> '')
SELECT alert.message_id, alert.id, alert.sent_at, later.message_id AS resolved_by,
       later.sent_at AS resolved_at, later.country
FROM (FROM routed WHERE reason = 'no_location') alert
LEFT JOIN (FROM routed WHERE reason = 'ok') later
  ON later.id = alert.id AND later.sent_at > alert.sent_at
 AND epoch_us(later.sent_at) <= epoch_us(alert.sent_at) + 86400000000
QUALIFY row_number() OVER (PARTITION BY alert.message_id ORDER BY resolved_at, resolved_by) = 1
"""

STREAM_ROUTE_COUNTS = f"""
SELECT to_timestamp(floor(epoch_us(sent_at) / 5000000) * 5) AS window_start,
       count(*) FILTER (route = 'accepted') AS n_accepted,
       count(*) FILTER (route = 'alert') AS n_alert
FROM ({TOTAL_ROUTED}) GROUP BY window_start
"""

STREAM_REJECTION_SHARE = f"""
SELECT to_timestamp((floor(epoch_us(sent_at) / 900000000) - back) * 900) AS window_start,
       count(*) AS n_messages, count(*) FILTER (route = 'alert') AS n_alert,
       count(*) FILTER (route = 'dropped') AS n_dropped,
       (n_alert + n_dropped) / n_messages AS share, n_messages >= 20 AND share > 0.5 AS is_surge
FROM (SELECT sent_at, route, unnest([0, 1, 2, 3]) AS back FROM ({STRICT_ROUTED})) GROUP BY window_start
"""

STREAM_PRODUCER_RUNS = """
WITH gaps AS (
    SELECT *, epoch_us(sent_at)
              - lag(epoch_us(sent_at)) OVER (PARTITION BY producer ORDER BY sent_at) AS gap
    FROM topic_messages),
runs AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY producer ORDER BY sent_at) AS run
    FROM gaps)
SELECT producer, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS n_bytes
FROM runs GROUP BY producer, run
"""
