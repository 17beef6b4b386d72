"""The two routing policies and the output formats for routed rows.

The *strict* policy routes messages. It accepts a customer with an id and a listed city, routes a
message without a usable location to alerts, and drops the rest.

The *total* policy routes records. It accepts those with a listed city, regardless of id, and
routes every other record to alerts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.payloads import to_json_omitting_nulls
from sortyard.operators.cities import match_cities
from sortyard.operators.parsing import parse_messages, parse_records
from sortyard.operators.staging import Measured
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE, CUSTOMER_COLUMNS, FIELDS

# Routing rules for both policies. The first matching condition takes precedence.
_IS_ALERT_EXPR = "status != 'parsed' OR coalesce(location, '') = ''"
_STRICT_ROUTE_EXPR = f"""
    CASE WHEN {_IS_ALERT_EXPR} THEN 'alert'
         WHEN city_key IS NULL OR id IS NULL THEN 'dropped'
         ELSE 'accepted' END AS route"""
_STRICT_REASON_EXPR = """
    CASE WHEN status != 'parsed' THEN status
         WHEN match_kind = 'missing' THEN 'no_location'
         WHEN city_key IS NULL THEN 'unknown_city'
         WHEN id IS NULL THEN 'no_id'
         ELSE 'ok' END AS reason"""
_TOTAL_ROUTE_EXPR = "if(city_key IS NULL, 'alert', 'accepted') AS route"
_TARGET_TABLE_EXPR = (
    f"if(city_key IS NULL, '{ALERT_TABLE}', '{ACCEPTED_TABLE}') AS target_table"
)


def route_strict(
    messages: DataFrame, cities: Measured, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse each message, match its city and route it under the strict policy."""
    return apply_strict_policy(match_cities(parse_messages(messages, fields), cities))


def route_total(
    messages: DataFrame, cities: Measured, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse messages into records, match their cities and route them under the total policy."""
    return apply_total_policy(match_cities(parse_records(messages, fields), cities))


def apply_strict_policy(matched_df: DataFrame) -> DataFrame:
    """Add ``route``, ``reason`` and ``country``."""
    return with_country(matched_df).selectExpr(
        "*", _STRICT_ROUTE_EXPR, _STRICT_REASON_EXPR
    )


def apply_total_policy(matched_df: DataFrame) -> DataFrame:
    """Add ``route``, the ``target_table`` of that route, and ``country``."""
    return with_country(matched_df).selectExpr(
        "*", _TOTAL_ROUTE_EXPR, _TARGET_TABLE_EXPR
    )


def accepted_messages(
    messages: DataFrame, cities: Measured, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the messages that the strict policy accepts."""
    return route_strict(messages, cities, fields).where("route = 'accepted'")


def dropped_messages(
    messages: DataFrame, cities: Measured, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the messages that the strict policy drops."""
    return route_strict(messages, cities, fields).where("route = 'dropped'")


def filter_alert_messages(
    messages: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the strict policy's alerts, which do not depend on the city list."""
    return with_country(parse_messages(messages, fields)).where(_IS_ALERT_EXPR)


def with_country(records_df: DataFrame) -> DataFrame:
    """Copy ``location`` to ``country``, the column name used by the sinks."""
    return records_df.withColumn("country", F.col("location"))


def as_customer(routed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the customer columns."""
    return routed.select(*keep, *CUSTOMER_COLUMNS)


def as_customer_message(routed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize the customer columns to a JSON ``payload``, omitting nulls."""
    payload = to_json_omitting_nulls(*CUSTOMER_COLUMNS).cast("binary")
    return routed.select(*keep, payload.alias("payload"))


def as_envelope(routed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the alert envelope: the raw payload, the parsed record (if any) and its fields."""
    return routed.select(
        *keep,
        F.col("payload").alias("value"),
        F.col("record").alias("p"),
        *FIELDS,
        "country",
    )


def as_original_message(routed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the original ``payload``, byte for byte."""
    return routed.select(*keep, "payload")
