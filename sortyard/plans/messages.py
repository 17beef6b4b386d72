"""Queries that parse, route and repair messages from the topic and the alert archive."""

from pyspark.sql import DataFrame, SparkSession

from sortyard.jobs import archive, payload_faults
from sortyard.operators import parsing, routing
from sortyard.schema import FIELDS
from sortyard.sinks.folders import Folder
from sortyard.sources.tables import DataFolder
from sortyard.sources.topics import FolderTopic
from sortyard.storage import join_path, create_scratch_folder


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into exactly one record with its parse status and raw payload."""
    parsed_df = parsing.parse_messages(DataFolder(spark, data_dir).messages)
    return parsed_df.select("message_id", "status", *FIELDS, "payload")


def parse_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into records, exploding arrays and skipping blank payloads."""
    records_df = parsing.parse_records(DataFolder(spark, data_dir).messages)
    return records_df.select("message_id", "record_no", *FIELDS)


def route_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message as accepted, alert or dropped under the strict policy, with a reason."""
    data = DataFolder(spark, data_dir)
    routed_df = routing.route_strict(data.messages, data.load_cities())
    return routing.as_customer(routed_df, ["message_id", "route", "reason"])


def route_records_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each record as accepted or alert under the total policy."""
    data = DataFolder(spark, data_dir)
    routed_df = routing.route_total(data.messages, data.load_cities())
    return routing.as_customer(routed_df, ["message_id", "record_no", "route"])


def salvage_cut_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete fields from truncated payloads."""
    return payload_faults.recover_truncated_fields(DataFolder(spark, data_dir).messages)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON keys and types observed per producer and when each was first seen."""
    return payload_faults.detect_schema_drift(DataFolder(spark, data_dir).messages)


def group_corrupt_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster live and archived corrupt payloads and return each cluster's size and an example."""
    data = DataFolder(spark, data_dir)
    return payload_faults.cluster_corrupt_payloads(data.messages, data["alert_archive"])


def compact_alert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived alerts into a compacted table and quarantine malformed lines."""
    output_dir = create_scratch_folder(spark, "compact-alerts")
    lines_df = DataFolder(spark, data_dir)["alert_archive"]
    return archive.compact_archive(
        lines_df,
        join_path(output_dir, "alerts"),
        Folder(join_path(output_dir, "damaged")),
    )


def redrive_archived_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair archived alerts, then republish and return those that now pass validation."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "redrive")
    return archive.redrive(
        data["alert_archive"],
        data["customer_records"],
        data.load_cities(),
        topic=FolderTopic(join_path(output_dir, "raw-topic")),
        unrepaired=Folder(join_path(output_dir, "unrepaired")),
    )
