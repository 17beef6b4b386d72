"""DuckDB SQL for the final output of the queries in :mod:`sortyard.plans.stream_steps`."""

from sortyard.plans.locations_sql import MATCHED_CUSTOMERS
from sortyard.plans.messages_sql import (
    STRICT_ROUTED,
    STRICT_ROUTED_REVISED,
    TOTAL_ROUTED,
)
from sortyard.plans.sql_parts import CUSTOMER_COLUMNS_SQL, SINK_VALUES
from sortyard.plans.streams_sql import ACCEPTED_MESSAGES, SINK_MESSAGES
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE

COPY_TOPIC = """
SELECT message_id, partition_id, msg_offset, sent_at, producer, payload FROM topic_messages
"""

MATCH_STREAM = f"SELECT message_id, match_kind, city_key FROM ({STRICT_ROUTED})"

FILL_ACCEPTED_FOLDER = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM ({ACCEPTED_MESSAGES})"

FILL_ACCEPTED_TOPIC = FILL_ACCEPTED_FOLDER

FILL_ALERT_FOLDER = f"SELECT payload, {CUSTOMER_COLUMNS_SQL} FROM ({STRICT_ROUTED}) WHERE route = 'alert'"

FILL_ALERT_TOPIC = f"SELECT payload FROM ({FILL_ALERT_FOLDER})"

COUNT_FAN_OUT = f"""
SELECT sink, count(message_id) AS n_records
FROM {SINK_VALUES} LEFT JOIN ({SINK_MESSAGES}) USING (sink) GROUP BY sink
"""

REPLAY_ACCEPTED_TOPIC = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM ({STRICT_ROUTED_REVISED}) WHERE route = 'accepted'"

ROUTE_CONTINUOUSLY = f"SELECT message_id, route, reason FROM ({STRICT_ROUTED})"

INSERT_EVERY_FIVE_SECONDS = f"""
SELECT target_table, count(message_id) AS n_delivered, CAST(0 AS BIGINT) AS n_failed
FROM (VALUES ('{ACCEPTED_TABLE}'), ('{ALERT_TABLE}')) tables(target_table)
LEFT JOIN ({TOTAL_ROUTED}) USING (target_table) GROUP BY target_table
"""

FILL_STORED_TABLES = f"SELECT message_id, record_no, target_table, {CUSTOMER_COLUMNS_SQL} FROM ({TOTAL_ROUTED})"

POST_CUSTOMER_TABLE = f"""
SELECT if(city_key IS NULL, '{ALERT_TABLE}', '{ACCEPTED_TABLE}') AS target_table, {CUSTOMER_COLUMNS_SQL}
FROM (SELECT *, location AS country FROM ({MATCHED_CUSTOMERS}))
"""
