"""DuckDB reference SQL for :mod:`sortyard.plans.messages`."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.sql_parts import (
    CUSTOMER_COLUMNS_SQL,
    FIELDS_SQL,
    FIELD_LITERALS_SQL,
    TARGET_TABLE_EXPR,
)

_DECODED_MESSAGES = (
    f"SELECT *, {sql.decode_utf8('payload')} AS text FROM topic_messages"
)

PARSED_MESSAGES = f"""
SELECT *,
       CASE WHEN object IS NOT NULL THEN 'parsed'
            WHEN coalesce(regexp_full_match(text, '[ \\t\\r\\n]*'), true) THEN 'blank'
            ELSE 'corrupt' END AS status,
       {sql.extract_json_fields("object")}
FROM (SELECT *, CASE WHEN {sql.json_type("text")} = 'OBJECT' THEN text END AS object FROM ({_DECODED_MESSAGES}))
"""

PARSED_RECORDS = f"""
SELECT *, {sql.extract_json_fields("object")}
FROM (SELECT message_id, partition_id, msg_offset, sent_at, unnest(objects) AS object,
             CAST(generate_subscripts(objects, 1) AS INTEGER) AS record_no
      FROM (SELECT *, {sql.extract_json_objects("text")} AS objects FROM ({_DECODED_MESSAGES})))
"""


def _build_strict_routing_sql(city_table: str) -> str:
    return f"""
    SELECT *, location AS country,
           CASE WHEN reason = 'ok' THEN 'accepted'
                WHEN reason IN ('unknown_city', 'no_id') THEN 'dropped' ELSE 'alert' END AS route
    FROM (SELECT *, CASE WHEN status <> 'parsed' THEN status
                         WHEN match_kind = 'missing' THEN 'no_location'
                         WHEN match_kind = 'none' THEN 'unknown_city'
                         WHEN id IS NULL THEN 'no_id' ELSE 'ok' END AS reason
          FROM ({sql.match_cities(f"({PARSED_MESSAGES})", table=city_table)}))"""


STRICT_ROUTED = _build_strict_routing_sql("city_lines")
STRICT_ROUTED_REVISED = _build_strict_routing_sql("city_lines_revised")

TOTAL_ROUTED = f"""
SELECT *, {TARGET_TABLE_EXPR} AS target_table
FROM (SELECT *, location AS country, if(city_key IS NULL, 'alert', 'accepted') AS route
      FROM ({sql.match_cities(f"({PARSED_RECORDS})")}))
"""

PARSE_MESSAGES = (
    f"SELECT message_id, status, {FIELDS_SQL}, payload FROM ({PARSED_MESSAGES})"
)

PARSE_MESSAGE_RECORDS = (
    f"SELECT message_id, record_no, {FIELDS_SQL} FROM ({PARSED_RECORDS})"
)

ROUTE_MESSAGES_STRICT = (
    f"SELECT message_id, route, reason, {CUSTOMER_COLUMNS_SQL} FROM ({STRICT_ROUTED})"
)

ROUTE_RECORDS_TOTAL = (
    f"SELECT message_id, record_no, route, {CUSTOMER_COLUMNS_SQL} FROM ({TOTAL_ROUTED})"
)

PAYLOAD_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT message_id, producer, sent_at, unnest(json_keys(object)) AS member_name,
           unnest(json_type(object, '$.*')) AS kind,
           generate_subscripts(json_keys(object), 1) AS place
    FROM ({PARSED_MESSAGES})),
typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
                   ELSE 'number' END AS json_type
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY message_id, member_name))
SELECT producer, member_name, json_type, count(*) AS n_messages,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       member_name IN ({FIELD_LITERALS_SQL}) AND json_type IN ('string', 'null') AS is_expected
FROM typed GROUP BY producer, member_name, json_type
"""

_BASE64_PATTERN = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

COMPACT_ALERT_ARCHIVE = f"""
WITH lines AS (
    SELECT *, CASE WHEN {sql.json_type("raw_line")} = 'OBJECT' THEN raw_line END AS object
    FROM alert_archive),
checked AS (
    SELECT *, object ->> 'value' AS encoded,
           json_type(object, '$.value') = 'VARCHAR'
               AND regexp_full_match(encoded, '{_BASE64_PATTERN}') AS is_base64
    FROM lines WHERE object IS NOT NULL)
SELECT line_id, {sql.utc_date("written_at")} AS written_date,
       CASE WHEN is_base64 THEN from_base64(encoded) END AS payload,
       coalesce(json_type(object, '$.p') = 'OBJECT', false) AS was_parsed,
       {sql.extract_json_fields("object")}
FROM checked WHERE encoded IS NULL OR is_base64
"""

REDRIVE_ARCHIVED_ALERTS = f"""
WITH wrapped AS (SELECT line_id, {sql.decode_utf8("payload")} AS text FROM ({COMPACT_ALERT_ARCHIVE})),
texts AS (
    SELECT line_id, if({sql.json_type("text")} = 'VARCHAR', text ->> '$', text) AS text
    FROM wrapped),
records AS (
    SELECT line_id, record_no, {sql.extract_json_fields("object", any_case=True)}
    FROM (SELECT line_id, unnest(objects) AS object,
                 CAST(generate_subscripts(objects, 1) AS INTEGER) AS record_no
          FROM (SELECT line_id, {sql.extract_json_objects("text")} AS objects FROM texts))),
known AS (
    SELECT id, arg_max(location, record_id) AS known_location
    FROM customer_records WHERE id <> '' AND location <> '' GROUP BY id),
repaired AS (
    SELECT * REPLACE (if(was_filled, known_location, location) AS location)
    FROM (SELECT *, coalesce(location, '') = '' AND known_location IS NOT NULL AS was_filled
          FROM records LEFT JOIN known USING (id)))
SELECT line_id, record_no, {FIELDS_SQL}, was_filled
FROM ({sql.match_cities("repaired")}) WHERE id IS NOT NULL AND city_key IS NOT NULL
"""
