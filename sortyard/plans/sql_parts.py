"""DuckDB SQL fragments and builders shared by the ``_sql`` modules."""

from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE, CUSTOMER_COLUMNS, FIELDS

FIELDS_SQL = ", ".join(FIELDS)
FIELD_LITERALS_SQL = ", ".join(f"'{field}'" for field in FIELDS)
CUSTOMER_COLUMNS_SQL = ", ".join(CUSTOMER_COLUMNS)
SINK_VALUES = "(VALUES ('usa_folder'), ('usa_topic'), ('alerts_folder'), ('alerts_topic')) sinks(sink)"
TARGET_TABLE_EXPR = f"if(route = 'accepted', '{ACCEPTED_TABLE}', '{ALERT_TABLE}')"
WHITESPACE_CHARS = r"\p{Z}\x09-\x0d\x1c-\x1f\x{85}"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalised(text: str) -> str:
    """Upper-case and strip ``text``. Expand sharp s to ``SS``, which DuckDB's ``upper`` does not do."""
    return strip_whitespace(f"upper(replace({text}, 'ß', 'SS'))")


def utc_date(timestamp: str) -> str:
    """Convert ``timestamp`` to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def decode_utf8(payload: str) -> str:
    """Decode ``payload`` as UTF-8, substituting a replacement character for each invalid byte."""
    return f"decode({payload}, 'replace')"


def json_type(text: str) -> str:
    """Get the JSON type of ``text``, or ``BROKEN`` if it is null or malformed."""
    return f"coalesce(json_type(TRY_CAST({text} AS JSON)), 'BROKEN')"


def cells(text: str, separator: str) -> str:
    """Split delimited ``text`` into a list of cells, unquoting any quoted values."""
    cell_pattern = f'[{separator}]("(?:[^"]|"")*"|[^{separator}]*)'
    unquote_expr = """if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)"""
    matches_expr = f"regexp_extract_all('{separator}' || {text}, '{cell_pattern}', 1)"
    return f"list_transform({matches_expr}, lambda cell: {unquote_expr})"


def extract_fields_by_name(names: str, values: str) -> str:
    """Extract ``FIELDS`` from parallel name and value lists, using the last of any duplicate names."""
    return ", ".join(
        f"{values}[len({names}) + 1 - list_position(list_reverse({names}), '{field}')] AS {field}"
        for field in FIELDS
    )


def extract_json_fields(json_object: str, *, any_case: bool = False) -> str:
    """Extract ``FIELDS`` from the top-level keys of ``json_object``."""
    names = f"json_keys({json_object})"
    if any_case:
        names = f"list_transform({names}, lambda name: lower(name))"
    return extract_fields_by_name(names, f"json_extract_string({json_object}, '$.*')")


def extract_json_objects(text: str) -> str:
    """Parse ``text`` into a list of JSON records. Corrupt input yields a single ``{}``."""
    return f"""CASE
        WHEN coalesce(regexp_full_match({text}, '[ \\t\\r\\n]*'), true) THEN []
        WHEN {json_type(text)} = 'ARRAY' THEN json_extract({text}, '$[*]')
        WHEN {json_type(text)} = 'OBJECT' THEN [CAST({text} AS JSON)]
        ELSE [CAST('{{}}' AS JSON)] END"""


def json_without_nulls(columns: tuple[str, ...]) -> str:
    """Serialise ``columns`` as a compact JSON object, omitting nulls."""
    members = ", ".join(
        f"""'"{name}":' || CAST(to_json({name}) AS VARCHAR)""" for name in columns
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def parse_city_lines(table: str = "city_lines") -> str:
    """Parse the raw lines of a city list into normalised columns."""
    names = ("city_key", "state_code", "state_name", "county", "city_alias")
    columns = ", ".join(
        f"{normalised(f'cells[{i}]')} AS {name}" for i, name in enumerate(names, 1)
    )
    cells_query = (
        f"SELECT {cells('raw_line', '|')} AS cells FROM {table} WHERE raw_line <> ''"
    )
    return f"SELECT {columns} FROM ({cells_query})"


def city_keys(table: str = "city_lines") -> str:
    """Select the distinct keys of a city list, with the line count for each."""
    return f"""
    SELECT city_key, CAST(sum(n) AS BIGINT) AS n_lines
    FROM (SELECT city_key, 1 AS n FROM ({parse_city_lines(table)}) UNION ALL SELECT 'WASHINGTON', 0)
    GROUP BY city_key"""


def match_cities(
    relation: str, location_col: str = "location", table: str = "city_lines"
) -> str:
    """Add ``whole``, ``first_token``, ``match_kind`` and ``city_key`` columns to ``relation``."""
    return f"""
    WITH listed AS (SELECT city_key FROM ({city_keys(table)})),
    forms AS (
        SELECT *, {normalised(location_col)} AS whole,
               {normalised(f"string_split({location_col}, ',')[1]")} AS first_token
        FROM {relation}),
    kinds AS (
        SELECT *, CASE WHEN coalesce({location_col}, '') = '' THEN 'missing'
                       WHEN whole IN (FROM listed) THEN 'whole'
                       WHEN first_token IN (FROM listed) THEN 'first_token'
                       ELSE 'none' END AS match_kind
        FROM forms)
    SELECT *, CASE match_kind WHEN 'whole' THEN whole WHEN 'first_token' THEN first_token END
              AS city_key
    FROM kinds"""
