"""DuckDB SQL equivalents of the queries in :mod:`sortyard.plans.rejections`."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.messages_sql import (
    STRICT_ROUTED,
    STRICT_ROUTED_REVISED,
    TOTAL_ROUTED,
)
from sortyard.plans.sql_parts import FIELDS_SQL, FIELD_LITERALS_SQL

POLICY_DISAGREEMENT = f"""
WITH totals AS (
    SELECT message_id, count(*) AS n, if(min(route) = max(route), min(route), 'mixed') AS taken
    FROM ({TOTAL_ROUTED}) GROUP BY message_id)
SELECT reason AS strict_reason, coalesce(taken, 'none') AS total_route, route AS strict_route,
       count(*) AS n_messages, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records
FROM ({STRICT_ROUTED}) LEFT JOIN totals USING (message_id) GROUP BY ALL
"""

REJECTION_REASONS_BY_PRODUCER = f"""
SELECT sent_date, producer, reason, count(*) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY sent_date, producer) AS share,
       min(message_id) AS example_message_id
FROM (SELECT *, {sql.utc_date("sent_at")} AS sent_date FROM ({STRICT_ROUTED}))
GROUP BY sent_date, producer, reason QUALIFY reason <> 'ok'
"""

TOP_UNMATCHED_LOCATIONS = f"""
SELECT first_token,
       CAST(row_number() OVER (ORDER BY count(*) DESC, first_token) AS INTEGER) AS place_rank,
       count(*) AS n_messages, count(DISTINCT nullif(id, '')) AS n_ids
FROM ({STRICT_ROUTED}) WHERE reason = 'unknown_city' GROUP BY first_token QUALIFY place_rank <= 100
"""

CITY_LIST_CHANGE_IMPACT = f"""
WITH old_keys AS (SELECT city_key FROM ({sql.city_keys()})),
new_keys AS (SELECT city_key FROM ({sql.city_keys("city_lines_revised")})),
old_accepted AS (SELECT message_id, id, city_key FROM ({STRICT_ROUTED}) WHERE route = 'accepted'),
new_accepted AS (SELECT message_id, id, city_key FROM ({STRICT_ROUTED_REVISED}) WHERE route = 'accepted'),
changes AS (
    SELECT city_key, 'added' AS change_kind FROM (FROM new_keys EXCEPT FROM old_keys)
    UNION ALL
    SELECT city_key, 'removed' FROM (FROM old_keys EXCEPT FROM new_keys)),
affected AS (
    FROM new_accepted ANTI JOIN old_accepted USING (message_id)
    UNION ALL
    FROM old_accepted ANTI JOIN new_accepted USING (message_id))
SELECT city_key, change_kind, count(message_id) AS n_messages,
       count(DISTINCT nullif(id, '')) AS n_ids
FROM changes LEFT JOIN affected USING (city_key) GROUP BY city_key, change_kind
"""

DOUBTFUL_CITY_KEYS = f"""
WITH first_line AS (FROM city_lines_revised WHERE raw_line <> '' ORDER BY line_no LIMIT 1),
doubts AS (
    SELECT city_key,
           CASE WHEN city_key = '' THEN 'empty'
                WHEN count(*) = 1
                 AND city_key IN (SELECT city_key FROM ({sql.parse_city_lines("first_line")}))
                THEN 'header'
                WHEN count(*) FILTER (state_code <> '') = 0 THEN 'no_state' END AS doubt
    FROM ({sql.parse_city_lines("city_lines_revised")}) GROUP BY city_key),
accepted AS (SELECT message_id, city_key FROM ({STRICT_ROUTED_REVISED}) WHERE route = 'accepted')
SELECT city_key, doubt, count(message_id) AS n_messages
FROM doubts LEFT JOIN accepted USING (city_key) WHERE doubt IS NOT NULL GROUP BY ALL
"""

FIELD_QUALITY_PROFILE = f"""
SELECT route, field_name, count(*) AS n_messages, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (value <> {sql.strip_whitespace("value")}) AS n_padded,
       count(DISTINCT value) AS n_distinct, CAST(max(length(value)) AS INTEGER) AS max_length
FROM (SELECT route, unnest([{FIELD_LITERALS_SQL}]) AS field_name, unnest([{FIELDS_SQL}]) AS value
      FROM ({STRICT_ROUTED}) WHERE status = 'parsed')
GROUP BY route, field_name
"""
