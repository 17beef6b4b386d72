"""DuckDB SQL equivalents of the queries in :mod:`sortyard.plans.operations`."""

from sortyard.plans.messages_sql import TOTAL_ROUTED
from sortyard.plans.sql_parts import CUSTOMER_COLUMNS_SQL, SINK_VALUES, utc_date

_DISTINCT_REQUESTS = """
SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded FROM request_log
"""

_RECORD_COVERAGE = f"""
SELECT message_id, record_no, records.target_table, records.partition_id, {CUSTOMER_COLUMNS_SQL},
       sent_at, min(requested_at) FILTER (succeeded) AS delivered_at,
       count(*) FILTER (succeeded) AS n_succeeded, count(*) FILTER (NOT succeeded) AS n_failed
FROM ({TOTAL_ROUTED}) records LEFT JOIN ({_DISTINCT_REQUESTS}) requests
  ON requests.target_table = records.target_table AND requests.partition_id = records.partition_id
 AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY ALL
"""

COMMITTED_OFFSETS = """
SELECT sink, partition_id, arg_max(next_offset, batch_no) AS next_offset
FROM sink_checkpoints WHERE is_committed GROUP BY sink, partition_id
"""

AUDIT_TABLE_DELIVERY = f"""
SELECT target_table, partition_id,
       CASE WHEN n_succeeded = 1 THEN 'once' WHEN n_succeeded > 1 THEN 'repeated'
            WHEN n_failed > 0 THEN 'lost' ELSE 'unsent' END AS outcome,
       count(*) AS n_records, CAST(sum(n_succeeded) AS BIGINT) AS n_deliveries
FROM ({_RECORD_COVERAGE}) GROUP BY ALL
"""

DELIVERY_LATENCY = f"""
SELECT target_table, {utc_date("sent_at")} AS sent_date, count(*) AS n_records,
       count(*) FILTER (seconds > 60) AS n_slow,
       min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(sent_at)) / 1000000 AS seconds FROM ({_RECORD_COVERAGE}))
WHERE n_succeeded > 0 GROUP BY ALL
"""

REDELIVER_FAILED_REQUESTS = f"""
SELECT message_id, record_no, target_table, {CUSTOMER_COLUMNS_SQL}, n_failed
FROM ({_RECORD_COVERAGE}) WHERE n_failed > 0 AND n_succeeded = 0
"""

ENDPOINT_OUTAGES = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (succeeded)
                  OVER (PARTITION BY target_table ORDER BY requested_at, request_id) AS n_successes
    FROM ({_DISTINCT_REQUESTS})),
outages AS (
    SELECT first(request_id ORDER BY requested_at, request_id) AS first_request_id, target_table,
           min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
           count(*) FILTER (http_status IS NULL) AS n_unanswered, n_successes
    FROM counted WHERE NOT succeeded GROUP BY target_table, n_successes),
recoveries AS (
    SELECT target_table, n_successes - 1 AS n_successes, requested_at AS recovered_at
    FROM counted WHERE succeeded)
SELECT * EXCLUDE (n_successes) FROM outages LEFT JOIN recoveries USING (target_table, n_successes)
"""

SINK_BACKLOG = f"""
WITH partitions AS (
    SELECT partition_id FROM topic_messages UNION SELECT partition_id FROM sink_checkpoints),
readers AS (
    SELECT * FROM (FROM {SINK_VALUES}, partitions) LEFT JOIN ({COMMITTED_OFFSETS}) USING (sink, partition_id))
SELECT sink, readers.partition_id, next_offset, count(message_id) AS n_pending,
       CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS pending_bytes,
       min(sent_at) AS oldest_pending_at
FROM readers LEFT JOIN topic_messages
  ON topic_messages.partition_id = readers.partition_id
 AND msg_offset >= coalesce(next_offset, -9223372036854775808)
GROUP BY ALL
"""

EXPIRED_OFFSET_RANGES = f"""
WITH unread AS (
    SELECT sink, partition_id, msg_offset AS until_offset,
           coalesce(lag(msg_offset) OVER (PARTITION BY sink, partition_id ORDER BY msg_offset) + 1,
                    next_offset) AS from_offset
    FROM ({COMMITTED_OFFSETS}) JOIN topic_messages USING (partition_id) WHERE msg_offset >= next_offset)
SELECT sink, partition_id, from_offset, until_offset, until_offset - from_offset AS n_lost
FROM unread WHERE from_offset < until_offset
"""

LATE_MESSAGES = """
SELECT message_id, partition_id, producer, sent_at,
       max(epoch_us(sent_at)) OVER (PARTITION BY partition_id ORDER BY msg_offset
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - epoch_us(sent_at) AS late_micros
FROM topic_messages QUALIFY late_micros > 5000000
"""

APPROX_PAYLOAD_SIZES = """
SELECT producer, len(sizes) AS n_payloads, sizes[(len(sizes) * 50 + 99) // 100] AS p50_bytes,
       sizes[(len(sizes) * 90 + 99) // 100] AS p90_bytes,
       sizes[(len(sizes) * 99 + 99) // 100] AS p99_bytes, sizes[-1] AS max_bytes
FROM (SELECT producer, list_sort(list(octet_length(payload))) AS sizes
      FROM topic_messages WHERE payload IS NOT NULL GROUP BY producer)
"""

PARTITION_LOAD = """
SELECT partition_id, CAST(sum(n) AS BIGINT) AS n_messages, CAST(sum(size) AS BIGINT) AS n_bytes,
       max(n) AS peak_messages, CAST(max(size) AS BIGINT) AS peak_bytes
FROM (SELECT partition_id, count(*) AS n, coalesce(sum(octet_length(payload)), 0) AS size
      FROM topic_messages GROUP BY partition_id, floor(epoch_us(sent_at) / 5000000))
GROUP BY partition_id
"""

REPEATS_BY_PRODUCER = """
SELECT producer, count(*) AS n_payloads, count(*) FILTER (copy_no > 1) AS n_repeats,
       CAST(sum(if(copy_no > 1, octet_length(payload), 0)) AS BIGINT) AS repeated_bytes,
       max(copy_no) AS most_copies
FROM (SELECT *, row_number() OVER (PARTITION BY producer, payload) AS copy_no
      FROM topic_messages WHERE payload IS NOT NULL)
GROUP BY producer
"""
