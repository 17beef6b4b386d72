"""DuckDB SQL equivalents of the queries in :mod:`sortyard.plans.steps`."""

from sortyard.plans import sql_parts as sql
from sortyard.plans.locations_sql import CITY_KEYS, MATCHED_CUSTOMERS
from sortyard.plans.messages_sql import (
    PARSED_MESSAGES,
    PARSED_RECORDS,
    STRICT_ROUTED,
    TOTAL_ROUTED,
)
from sortyard.plans.sql_parts import CUSTOMER_COLUMNS_SQL, FIELDS_SQL
from sortyard.plans.streams_sql import ACCEPTED_MESSAGES
from sortyard.schema import CUSTOMER_COLUMNS, FIELDS

LISTED_CELLS = sql.parse_city_lines()

LISTED_KEYS = f"SELECT DISTINCT city_key FROM ({LISTED_CELLS})"

KEYS_WITH_ADDITIONS = f"SELECT city_key, n_lines = 0 AS was_added FROM ({CITY_KEYS})"

COUNT_KEYS = f"SELECT count(*) AS n_keys FROM ({CITY_KEYS})"

MESSAGES_AS_PARSED = f"""
SELECT message_id, if(status = 'parsed', {sql.json_without_nulls(FIELDS)}, NULL) AS record
FROM ({PARSED_MESSAGES})
"""

RECORDS_AS_PARSED = f"""
SELECT message_id, record_no, {sql.json_without_nulls(FIELDS)} AS record FROM ({PARSED_RECORDS})
"""

FLATTENED_MESSAGES = f"""
SELECT message_id, payload, status = 'parsed' AS has_record, {FIELDS_SQL} FROM ({PARSED_MESSAGES})
"""

LOCATIONS_AS_COUNTRIES = (
    f"SELECT message_id, location, location AS country FROM ({PARSED_MESSAGES})"
)

CUSTOMERS_AS_STORED = "SELECT * RENAME (location AS country) FROM customer_records"

CUSTOMERS_AS_PUBLISHED = f"""
SELECT record_id, CAST(to_json(struct_pack({FIELDS_SQL})) AS VARCHAR) AS message FROM customer_records
"""

CUSTOMERS_AS_FORWARDED = f"""
SELECT record_id, {sql.json_without_nulls(CUSTOMER_COLUMNS)} AS message FROM ({CUSTOMERS_AS_STORED})
"""

MISSING_LOCATIONS = """
SELECT record_id, location IS NULL OR location = '' AS is_missing FROM customer_records
"""

NORMALISED_LOCATIONS = (
    f"SELECT record_id, whole AS normalised FROM ({MATCHED_CUSTOMERS})"
)

LOCATION_FIRST_TOKENS = f"SELECT record_id, first_token FROM ({MATCHED_CUSTOMERS})"

WHOLE_MATCHES = f"""
SELECT record_id, location, city_key FROM ({MATCHED_CUSTOMERS}) WHERE match_kind = 'whole'
"""

FIRST_TOKEN_MATCHES = f"""
SELECT record_id, location, city_key FROM ({MATCHED_CUSTOMERS}) WHERE match_kind = 'first_token'
"""

STORED_MATCH_FLAGS = f"""
SELECT row_id, city_key IS NOT NULL AS is_listed FROM ({sql.match_cities("stored_customers", "country")})
"""

TAGGED_RECORDS = f"""
SELECT message_id, record_no, {FIELDS_SQL}, city_key IS NOT NULL AS is_listed FROM ({TOTAL_ROUTED})
"""

STRICTLY_ACCEPTED = (
    f"SELECT message_id, id, location, city_key FROM ({ACCEPTED_MESSAGES})"
)

ACCEPTED_CUSTOMERS = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM ({ACCEPTED_MESSAGES})"

STRICT_ALERTS = f"""
SELECT message_id, status, id, location, payload FROM ({STRICT_ROUTED}) WHERE route = 'alert'
"""

STRICTLY_DROPPED = f"""
SELECT message_id, reason, id, location FROM ({STRICT_ROUTED}) WHERE route = 'dropped'
"""

TOTALLY_ACCEPTED = f"""
SELECT message_id, record_no, {CUSTOMER_COLUMNS_SQL} FROM ({TOTAL_ROUTED}) WHERE route = 'accepted'
"""

TOTAL_ALERTS = f"SELECT message_id, record_no, {CUSTOMER_COLUMNS_SQL} FROM ({TOTAL_ROUTED}) WHERE route = 'alert'"

COUNT_ROUTES = (
    f"SELECT route, count(*) AS n_records FROM ({TOTAL_ROUTED}) GROUP BY route"
)

RECORDS_AFTER_PACKING = (
    f"SELECT target_table, {CUSTOMER_COLUMNS_SQL} FROM ({TOTAL_ROUTED})"
)
