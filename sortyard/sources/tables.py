"""Parquet tables in a data folder, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sortyard import storage
from sortyard.operators.cities import load_cities
from sortyard.operators.staging import Measured
from sortyard.schema import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA, STORED_SCHEMA
from sortyard.sources.exports import ExportCatalogue
from sortyard.sources.topics import FolderTopic

SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "export_files": (
        "file_id bigint, export_id bigint, feed_id bigint, exported_at timestamp, "
        "in_store boolean, readable boolean"
    ),
    "export_lines": "file_id bigint, line_no bigint, raw_line binary",
    "city_lines": "line_no bigint, raw_line string",
    "city_lines_revised": "line_no bigint, raw_line string",
    "customer_records": f"record_id bigint, {RECORD_SCHEMA}",
    "stored_customers": STORED_SCHEMA,
    "alert_archive": ARCHIVE_SCHEMA,
    "accepted_archive": ARCHIVE_SCHEMA,
    "routed_messages": "entry_id bigint, sink string, written_at timestamp, payload binary",
    "sink_checkpoints": (
        "partition_id bigint, sink string, batch_no bigint, next_offset bigint, "
        "planned_at timestamp, is_committed boolean"
    ),
    "request_log": (
        "request_id bigint, partition_id bigint, from_offset bigint, until_offset bigint, "
        "target_table string, requested_at timestamp, http_status int"
    ),
    "location_reviews": (
        "review_id bigint, reviewed_at timestamp, location string, is_domestic boolean"
    ),
}


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table in ``SCHEMAS`` as a file or folder named ``NAME.parquet``."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path_of(name))

    @property
    def messages(self) -> DataFrame:
        """The raw topic's retained messages as a batch DataFrame."""
        return self["topic_messages"]

    @property
    def topic(self) -> FolderTopic:
        """The ``topic_messages`` table as a folder-backed topic."""
        return FolderTopic(self._path_of("topic_messages"))

    @property
    def message_stream(self) -> DataFrame:
        """The ``topic_messages`` table as a stream, starting from the earliest message."""
        return self.topic.read_stream(self.spark)

    @property
    def exports(self) -> ExportCatalogue:
        """The catalogue of available CSV export files and their lines."""
        return ExportCatalogue(self["export_files"], self["export_lines"])

    def load_cities(
        self, name: str = "city_lines", *, required: bool = True
    ) -> Measured:
        """Load the city lookup keys from the table ``name``."""
        return load_cities(self.spark, lambda: self[name], required=required)

    def _path_of(self, name: str) -> str:
        return storage.join_path(self.path, f"{name}.parquet")
