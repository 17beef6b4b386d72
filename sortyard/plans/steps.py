"""Queries that expose each intermediate routing step, for debugging how a record was routed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions import payloads, text
from sortyard.operators import routing
from sortyard.operators.cities import parse_city_lines, distinct_city_keys, match_cities
from sortyard.operators.packing import pack_bodies, unpack_bodies
from sortyard.operators.parsing import parse_messages, parse_records
from sortyard.schema import FIELDS, ROUTING_FIELDS
from sortyard.sources.tables import DataFolder


def listed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the city list into normalised columns."""
    return parse_city_lines(DataFolder(spark, data_dir)["city_lines"])


def listed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys in the city list, without adding the built-in keys."""
    city_lines = DataFolder(spark, data_dir)["city_lines"]
    return distinct_city_keys(city_lines, always_listed=()).select("city_key")


def keys_with_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all city keys, flagging built-in keys that do not appear in the city list."""
    keys = distinct_city_keys(DataFolder(spark, data_dir)["city_lines"])
    return keys.select("city_key", (F.col("n_lines") == 0).alias("was_added"))


def count_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the city keys that locations are matched against."""
    keys = distinct_city_keys(DataFolder(spark, data_dir)["city_lines"])
    return keys.agg(F.count("*").alias("n_keys"))


def payloads_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to text."""
    decoded = payloads.payload_text(F.col("payload")).alias("text")
    return DataFolder(spark, data_dir).messages.select("message_id", decoded)


def messages_as_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict policy's parsed record for each message as JSON, or null if unparsed."""
    parsed = parse_messages(DataFolder(spark, data_dir).messages)
    return parsed.select("message_id", F.to_json("record").alias("record"))


def records_as_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages with the total policy's parser and return one JSON object per record."""
    records = parse_records(DataFolder(spark, data_dir).messages)
    record_json = payloads.to_json_omitting_nulls(*FIELDS)
    return records.select("message_id", "record_no", record_json.alias("record"))


def flattened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw payload, its parsed fields and whether a record was parsed."""
    parsed = parse_messages(DataFolder(spark, data_dir).messages)
    has_record = F.isnotnull("record").alias("has_record")
    return parsed.select("message_id", "payload", has_record, *FIELDS)


def locations_as_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's location and the ``country`` value that sinks would store for it."""
    parsed = parse_messages(DataFolder(spark, data_dir).messages, ["location"])
    return routing.with_country(parsed).select("message_id", "location", "country")


def customers_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the customer records onto the schema of the database tables."""
    customers = DataFolder(spark, data_dir)["customer_records"]
    return routing.as_customer(routing.with_country(customers), ["record_id"])


def customers_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each customer as the published JSON message, including null fields."""
    customers = DataFolder(spark, data_dir)["customer_records"]
    return customers.select(
        "record_id", payloads.to_json_keeping_nulls(*FIELDS).alias("message")
    )


def customers_as_forwarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each customer as the JSON message sent to sinks, omitting null fields."""
    messages = routing.as_customer_message(
        customers_as_stored(spark, data_dir), ["record_id"]
    )
    return messages.select(
        "record_id", F.col("payload").cast("string").alias("message")
    )


def missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer's location is null or empty."""
    customers = DataFolder(spark, data_dir)["customer_records"]
    return customers.select(
        "record_id", text.is_missing("location").alias("is_missing")
    )


def normalised_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's normalised location, which is the first lookup key tried."""
    customers = DataFolder(spark, data_dir)["customer_records"]
    return customers.select("record_id", text.normalise("location").alias("normalised"))


def location_first_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first token of each customer's location, which is the fallback lookup key."""
    customers = DataFolder(spark, data_dir)["customer_records"]
    return customers.select(
        "record_id", text.first_token("location").alias("first_token")
    )


def whole_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose full location matches a city key."""
    return _filter_by_match_kind(DataFolder(spark, data_dir), "whole")


def first_token_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose location matches only on the text before the first comma."""
    return _filter_by_match_kind(DataFolder(spark, data_dir), "first_token")


def stored_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored customer's ``country`` matches the current city list."""
    data = DataFolder(spark, data_dir)
    matched = match_cities(data["stored_customers"], data.load_cities(), "country")
    return matched.select("row_id", F.isnotnull("city_key").alias("is_listed"))


def tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic record with the ``is_listed`` flag that the total policy routes on."""
    data = DataFolder(spark, data_dir)
    matched = match_cities(parse_records(data.messages), data.load_cities())
    is_listed = F.isnotnull("city_key").alias("is_listed")
    return matched.select("message_id", "record_no", *FIELDS, is_listed)


def strictly_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages accepted by the strict policy, with their matched city keys."""
    data = DataFolder(spark, data_dir)
    accepted = routing.accepted_messages(
        data.messages, data.load_cities(), ROUTING_FIELDS
    )
    return accepted.select("message_id", *ROUTING_FIELDS, "city_key")


def accepted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the messages accepted by the strict policy onto the customer output schema."""
    data = DataFolder(spark, data_dir)
    return routing.as_customer(
        routing.accepted_messages(data.messages, data.load_cities())
    )


def strict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the strict policy routes to alerts."""
    alerts = routing.filter_alert_messages(
        DataFolder(spark, data_dir).messages, ROUTING_FIELDS
    )
    return alerts.select("message_id", "status", *ROUTING_FIELDS, "payload")


def strictly_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dropped by the strict policy."""
    data = DataFolder(spark, data_dir)
    dropped = routing.dropped_messages(
        data.messages, data.load_cities(), ROUTING_FIELDS
    )
    return dropped.select("message_id", "reason", *ROUTING_FIELDS)


def totally_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records accepted by the total policy."""
    return _filter_by_total_route(DataFolder(spark, data_dir), "accepted")


def total_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the total policy routes to alerts."""
    return _filter_by_total_route(DataFolder(spark, data_dir), "alert")


def count_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per route under the total policy."""
    data = DataFolder(spark, data_dir)
    routed = routing.route_total(data.messages, data.load_cities(), ["location"])
    return routed.groupBy("route").agg(F.count("*").alias("n_records"))


def records_after_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the topic's records through request bodies to show what an endpoint receives."""
    data = DataFolder(spark, data_dir)
    return unpack_bodies(
        pack_bodies(routing.route_total(data.messages, data.load_cities()))
    )


def _filter_by_match_kind(data: DataFolder, kind: str) -> DataFrame:
    matched = match_cities(data["customer_records"], data.load_cities())
    return matched.where(F.col("match_kind") == kind).select(
        "record_id", "location", "city_key"
    )


def _filter_by_total_route(data: DataFolder, route: str) -> DataFrame:
    routed = routing.route_total(data.messages, data.load_cities())
    return routing.as_customer(
        routed.where(F.col("route") == route), ["message_id", "record_no"]
    )
