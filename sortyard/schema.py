"""Column names, table names and schemas shared by producers, routers and sinks."""

from collections.abc import Iterable

# Customer fields sent by producers. Every field is a nullable string, including id and age.
FIELDS = ("id", "first_name", "last_name", "age", "email", "location")

# Customer columns written to sinks. The country column holds the location value, unchanged.
CUSTOMER_COLUMNS = ("id", "first_name", "last_name", "age", "email", "country")

# The only fields used for routing. Reports that need no other fields parse just these.
ROUTING_FIELDS = ("id", "location")

# Target database table for each route.
ACCEPTED_TABLE = "customers_usa"
ALERT_TABLE = "customers_alerts"
TABLES = (ACCEPTED_TABLE, ALERT_TABLE)

# Maps each sink of the folder-and-topic job to the route it receives.
SINK_ROUTES = {
    "usa_folder": "accepted",
    "usa_topic": "accepted",
    "alerts_folder": "alert",
    "alerts_topic": "alert",
}

# Columns that identify a row's source message.
MESSAGE_POSITION_COLUMNS = ("message_id", "partition_id", "msg_offset")

# Unique key of a record in the topic, even among records with identical content.
RECORD_KEY = ("message_id", "record_no")


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema that declares each of ``names`` as a string column."""
    return ", ".join(f"`{name}` string" for name in names)


POSITION_SCHEMA = "message_id bigint, partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, sent_at timestamp, producer string, payload binary"
)
RECORD_SCHEMA = string_columns_ddl(FIELDS)
CUSTOMER_SCHEMA = string_columns_ddl(CUSTOMER_COLUMNS)
KEYED_CUSTOMER_SCHEMA = f"message_id bigint, record_no int, {CUSTOMER_SCHEMA}"
STORED_SCHEMA = f"row_id bigint, inserted_at timestamp, {CUSTOMER_SCHEMA}"

# Schema of the raw lines read back from a sink's folder.
ARCHIVE_SCHEMA = (
    "line_id bigint, file_name string, written_at timestamp, raw_line string"
)

# Schema of a line in the alert folder: the payload, the parsed struct and its flattened fields.
ENVELOPE_SCHEMA = (
    f"value binary, p struct<{RECORD_SCHEMA}>, {RECORD_SCHEMA}, country string"
)
