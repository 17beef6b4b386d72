"""Queries for auditing CSV exports and publishing to the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.evaluation import evaluate_once
from sortyard.functions.payloads import payload_text
from sortyard.jobs import export_audits, ingest
from sortyard.operators.parsing import parse_messages
from sortyard.schema import FIELDS
from sortyard.sinks.folders import Folder
from sortyard.sources.tables import DataFolder
from sortyard.sources.topics import FolderTopic
from sortyard.storage import create_scratch_folder


def ingest_exports_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each export's selected file and return each message's fields and JSON key count."""
    topic = FolderTopic(create_scratch_folder(spark, "raw-topic"))
    ingest.publish_exports(DataFolder(spark, data_dir).exports, topic)
    return _read_published_messages(spark, topic).select(
        *FIELDS, F.size("members").alias("n_members")
    )


def publish_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer table and return each message with its fields and null count."""
    topic = FolderTopic(create_scratch_folder(spark, "raw-topic"))
    ingest.publish_records(DataFolder(spark, data_dir)["customer_records"], topic)
    n_nulls = F.size(F.filter(F.map_values("members"), F.isnull))
    return _read_published_messages(spark, topic).select(
        "message", *FIELDS, n_nulls.alias("n_nulls")
    )


def publish_with_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer table with ``record_id`` as a passthrough column on each message."""
    topic = FolderTopic(create_scratch_folder(spark, "raw-topic"))
    ingest.publish_records(
        DataFolder(spark, data_dir)["customer_records"], topic, ["record_id"]
    )
    published_df = topic.read(spark, "record_id bigint, payload binary")
    return parse_messages(published_df).select("record_id", *FIELDS)


def count_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports and return the counts of published messages and unreadable exports."""
    topic = FolderTopic(create_scratch_folder(spark, "raw-topic"))
    report = ingest.publish_exports(DataFolder(spark, data_dir).exports, topic)
    return spark.range(1).select(
        F.lit(report.n_published).cast("bigint").alias("n_published"),
        F.lit(report.n_unreadable).cast("bigint").alias("n_unreadable"),
    )


def publish_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the records each export adds to its feed; return added and removed records."""
    topic = FolderTopic(create_scratch_folder(spark, "raw-topic"))
    return ingest.publish_changes(DataFolder(spark, data_dir).exports, topic)


def choose_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source selected for each export: the store, the local copy or none."""
    return export_audits.count_selected_file_lines(DataFolder(spark, data_dir).exports)


def parse_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six fields of every valid record in each readable file, using its own header."""
    exports = DataFolder(spark, data_dir).exports
    return exports.read(exports.readable_files()).customers("file_id", "line_no")


def valid_utf8_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of the records in the selected files, excluding invalid UTF-8 records."""
    exports = DataFolder(spark, data_dir).exports
    records_df = exports.read(exports.chosen_files()).valid_records
    return records_df.select(
        "file_id", "line_no", payload_text(F.col("raw_record")).alias("record")
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, duplicate and unknown columns of each readable file."""
    return export_audits.find_header_issues(DataFolder(spark, data_dir).exports)


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, skipped, short and long records per export; quarantine skipped records."""
    quarantine_sink = Folder(create_scratch_folder(spark, "skipped-records"))
    return export_audits.audit_record_counts(
        DataFolder(spark, data_dir).exports, quarantine_sink
    )


def reconcile_exports_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported records that are missing from the topic."""
    data = DataFolder(spark, data_dir)
    return export_audits.find_missing_from_topic(data.exports, data.messages)


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read each published ``message`` with its JSON ``members`` as a map and the six fields."""
    json_map = evaluate_once(F.from_json("message", "map<string, string>"))
    return (
        topic.read(spark, "payload binary")
        .select(F.col("payload").cast("string").alias("message"))
        .withColumn("members", json_map)
        .withColumns({field: F.col("members")[field] for field in FIELDS})
    )
