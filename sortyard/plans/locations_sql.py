"""DuckDB reference SQL for :mod:`sortyard.plans.locations`."""

from sortyard.plans import sql_parts as sql

MATCHED_CUSTOMERS = sql.match_cities("customer_records")

CITY_KEYS = sql.city_keys()

MATCH_LOCATIONS = (
    f"SELECT record_id, first_token, match_kind, city_key FROM ({MATCHED_CUSTOMERS})"
)

MATCH_CITY_ALIASES = f"""
WITH aliases AS (
    SELECT city_alias, CAST(count(DISTINCT city_key) AS INTEGER) AS n_cities, min(city_key) AS city
    FROM ({sql.parse_city_lines()}) WHERE city_key <> '' AND city_alias <> '' GROUP BY city_alias),
tried AS (
    SELECT record_id,
           if(whole IN (SELECT city_alias FROM aliases), whole, first_token) AS city_alias
    FROM ({MATCHED_CUSTOMERS}) WHERE match_kind = 'none')
SELECT record_id, city_alias, n_cities, if(n_cities = 1, city, NULL) AS city_key
FROM tried JOIN aliases USING (city_alias)
"""

FIND_CITY_IN_LOCATION = f"""
WITH holding AS (
    SELECT record_id, whole, listed.city_key, unnest(range(1, length(whole) + 1)) AS start
    FROM ({MATCHED_CUSTOMERS}) JOIN ({CITY_KEYS}) listed ON contains(whole, listed.city_key)
    WHERE match_kind = 'none' AND listed.city_key <> '')
SELECT record_id, city_key, CAST(start AS INTEGER) AS start_position
FROM holding
WHERE substr(whole, start, length(city_key)) = city_key
  AND NOT regexp_matches(
      substr(' ' || whole, start, 1) || substr(whole, start + length(city_key), 1),
      '[\\p{{L}}\\p{{Nd}}]')
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY length(city_key) DESC, start) = 1
"""

RESOLVE_CUSTOMER_STATES = f"""
WITH qualified AS (
    SELECT record_id, city_key,
           if(match_kind = 'whole', '', {sql.normalised("split_part(location, ',', 2)")})
               AS qualifier
    FROM ({MATCHED_CUSTOMERS}) WHERE city_key IS NOT NULL),
states AS (SELECT * FROM ({sql.parse_city_lines()}) WHERE state_code <> ''),
evidence AS (
    SELECT record_id, city_key, qualifier, count(DISTINCT state_code) AS n_codes,
           min(state_code) AS any_code,
           min(state_code) FILTER (qualifier IN (state_code, state_name)) AS named_code
    FROM qualified LEFT JOIN states USING (city_key) GROUP BY ALL)
SELECT record_id, city_key,
       CASE WHEN n_codes = 0 THEN 'undecided'
            WHEN qualifier <> '' THEN if(named_code IS NULL, 'contradicted', 'confirmed')
            ELSE if(n_codes = 1, 'implied', 'undecided') END AS status,
       CASE status WHEN 'confirmed' THEN named_code WHEN 'implied' THEN any_code END AS state_code
FROM evidence
"""

CUSTOMERS_BY_STATE_AND_CITY = f"""
SELECT CASE grouping(state_code, city_key) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
           AS grain,
       state_code, city_key, count(*) AS n_records, count(DISTINCT nullif(id, '')) AS n_ids
FROM ({RESOLVE_CUSTOMER_STATES}) JOIN customer_records USING (record_id)
GROUP BY ROLLUP (state_code, city_key)
"""
