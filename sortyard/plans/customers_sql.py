"""DuckDB reference SQL for :mod:`sortyard.plans.customers`."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.messages_sql import PARSED_RECORDS, STRICT_ROUTED
from sortyard.plans.sql_parts import CUSTOMER_COLUMNS_SQL, FIELDS_SQL, WHITESPACE_CHARS
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE

CLEAN_CUSTOMER_TYPES = f"""
WITH texts AS (
    SELECT record_id, {sql.strip_whitespace("id")} AS id, {sql.strip_whitespace("age")} AS age,
           {sql.strip_whitespace("email")} AS email
    FROM customer_records)
SELECT record_id,
       CASE WHEN regexp_full_match(id, '[0-9]{{1,18}}') THEN CAST(id AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(age, '[0-9]{{1,3}}') AND TRY_CAST(age AS INTEGER) <= 120
            THEN CAST(age AS INTEGER) END AS age_years,
       CASE WHEN regexp_full_match(email, '[^@]+@[^@.]+([.][^@.]+)+')
                 AND NOT regexp_matches(email, '[{WHITESPACE_CHARS}]') THEN lower(email) END AS clean_email,
       customer_id IS NOT NULL AND age_years IS NOT NULL AND clean_email IS NOT NULL AS is_clean
FROM texts
"""

DEDUPE_STORED_CUSTOMERS = f"""
SELECT row_id, inserted_at, {CUSTOMER_COLUMNS_SQL}, count(*) OVER (PARTITION BY {CUSTOMER_COLUMNS_SQL}) AS n_copies
FROM stored_customers
QUALIFY row_number() OVER (PARTITION BY {CUSTOMER_COLUMNS_SQL} ORDER BY inserted_at, row_id) = 1
"""

REVALIDATE_STORED_CUSTOMERS = f"""
SELECT row_id, if(city_key IS NULL, '{ALERT_TABLE}', '{ACCEPTED_TABLE}') AS target_table,
       inserted_at, {CUSTOMER_COLUMNS_SQL}
FROM ({sql.match_cities("stored_customers", "country", "city_lines_revised")})
"""

LATEST_STORED_CUSTOMERS = """
SELECT * FROM stored_customers WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at DESC, row_id DESC) = 1
"""

RECONCILE_SOURCE_WITH_TABLE = f"""
WITH source AS (
    SELECT id, record_id, city_key IS NOT NULL AS eligible, to_json([{FIELDS_SQL}]) AS entered
    FROM ({sql.match_cities("customer_records")}) WHERE id <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id)),
stored AS (SELECT id, row_id, to_json([{CUSTOMER_COLUMNS_SQL}]) AS held FROM ({LATEST_STORED_CUSTOMERS}))
SELECT id,
       CASE WHEN row_id IS NULL THEN if(eligible, 'missing', NULL)
            WHEN record_id IS NULL THEN 'orphan'
            WHEN NOT eligible THEN 'ineligible'
            WHEN entered <> held THEN 'stale' END AS finding,
       record_id, row_id
FROM source FULL JOIN stored USING (id) WHERE finding IS NOT NULL
"""

CONFLICTING_CUSTOMER_IDS = f"""
SELECT id, count(DISTINCT [given, family]) FILTER (given <> '' AND family <> '') AS n_names,
       count(DISTINCT nullif(address, '')) AS n_emails, count(*) AS n_records
FROM (SELECT id, {sql.normalised("first_name")} AS given, {sql.normalised("last_name")} AS family,
             {sql.normalised("email")} AS address
      FROM ({PARSED_RECORDS}) WHERE id <> '')
GROUP BY id HAVING n_names > 1
"""

CUSTOMER_LOCATION_HISTORY = f"""
WITH moves AS (
    SELECT id, sent_at, message_id, city_key,
           lag(city_key) OVER (PARTITION BY id ORDER BY sent_at, message_id)
               IS DISTINCT FROM city_key AS moved
    FROM ({STRICT_ROUTED}) WHERE route = 'accepted' AND id <> ''),
versions AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY id ORDER BY sent_at, message_id) AS version
    FROM moves)
SELECT id, CAST(version AS INTEGER) AS version_no, city_key, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS n_messages
FROM versions GROUP BY id, version, city_key
"""
