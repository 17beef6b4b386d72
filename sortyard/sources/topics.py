"""Message topics backed by Kafka or by a Parquet folder.

Both are read with ``MESSAGE_SCHEMA``. Both write the ``payload`` column without a message key and
store any other columns alongside it.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sortyard import storage
from sortyard.functions.evaluation import any_of
from sortyard.functions.payloads import payload_size
from sortyard.schema import MESSAGE_SCHEMA
from sortyard.sinks.folders import Folder, Sink

# By default, Spark's file source ignores new files more than a week older than the latest file.
UNLIMITED_FILE_AGE = "36500d"

# Cap the micro-batch size so that progress through a large backlog is checkpointed regularly.
_MAX_BYTES_PER_BATCH = 8 * 1024**3
_MAX_MESSAGES_PER_BATCH = 100_000_000

# Split a high-volume Kafka partition across tasks of at most this many messages each.
_MAX_MESSAGES_PER_TASK = 500_000

# A Kafka message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 44

# Kafka defaults: the sentinel for a partition's earliest offset, the producer's maximum request
# size, and the maximum framing overhead per message and per header.
_EARLIEST_OFFSET = -2
_MAX_REQUEST_BYTES = 1024**2
_MESSAGE_FRAME_BYTES, _HEADER_FRAME_BYTES = 96, 10

# Starting offsets by partition ID. Partitions may be omitted.
Offsets = Mapping[int, int]


class Topic(Sink, Protocol):
    """A sink that can also be consumed."""

    def read_stream(
        self, spark: SparkSession, start: Offsets | None = None
    ) -> DataFrame:
        """Stream messages from ``start`` or the earliest offset, skipping any that expire unread."""

    def with_refusals(self, messages: DataFrame) -> DataFrame:
        """Add an ``error`` column with the reason the topic would reject each message, or null."""


@dataclass(frozen=True)
class FolderTopic(Folder):
    """A topic stored as Parquet files. Each micro-batch reads at most ``files_per_batch`` files."""

    files_per_batch: int | None = None

    def with_refusals(self, messages: DataFrame) -> DataFrame:
        """Add a null ``error`` column, since a folder never rejects a message."""
        return messages.withColumn("error", F.lit(None).cast("string"))

    def read_stream(
        self, spark: SparkSession, start: Offsets | None = None
    ) -> DataFrame:
        """Stream messages from ``start`` or the earliest offset, skipping files that expire unread."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
        # The file source rejects a single-file path but accepts a glob that matches it.
        glob_pattern = f"{self.path[:-1]}[{self.path[-1]}]"
        messages = reader.parquet(
            glob_pattern if storage.is_file(spark, self.path) else self.path
        )
        if start:
            messages = messages.where(_start_offset_filter(start))
        # Fill in missing position columns from the file metadata and row index.
        file_hash = F.xxhash64("_metadata.file_name")
        row_index = F.col("_metadata.row_index")
        return messages.withColumns(
            {
                "message_id": F.coalesce("message_id", file_hash.bitwiseXOR(row_index)),
                "partition_id": F.coalesce("partition_id", file_hash),
                "msg_offset": F.coalesce("msg_offset", row_index),
                "sent_at": F.coalesce("sent_at", "_metadata.file_modification_time"),
            }
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes.

    ``options`` are passed to the connector and override the defaults below. They may contain
    credentials, so they are excluded from ``repr``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def __str__(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    @property
    def read_options(self) -> dict[str, str]:
        """Connector options to subscribe from the earliest offset and tolerate expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(_MAX_MESSAGES_PER_BATCH),
            "maxRecordsPerPartition": str(_MAX_MESSAGES_PER_TASK),
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        """Connector options to publish to this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def options_from(self, start: Offsets) -> dict[str, str]:
        """Return ``read_options`` starting at ``start``, unless overridden by ``options``.

        The connector requires an offset for every partition, so it fails if the topic has partitions
        above the highest in ``start``. Set ``startingOffsets=earliest`` to work around this.
        """
        offsets = {
            partition: start.get(partition, _EARLIEST_OFFSET)
            for partition in range(max(start) + 1)
        }
        start_options = {"startingOffsets": json.dumps({self.name: offsets})}
        return self.read_options | start_options | dict(self.options)

    def read_stream(
        self, spark: SparkSession, start: Offsets | None = None
    ) -> DataFrame:
        """Stream messages from ``start`` or the earliest offset, skipping any that expire unread."""
        options = self.options_from(start) if start else self.read_options
        return from_kafka(spark.readStream.load(format=self.connector, **options))

    def with_refusals(self, messages: DataFrame) -> DataFrame:
        """Refuse what passes ``kafka.max.request.size``, which would fail the whole write."""
        limit = int(self.options.get("kafka.max.request.size", _MAX_REQUEST_BYTES))
        size = payload_size() + _MESSAGE_FRAME_BYTES
        for name in set(messages.columns) - {"payload"}:
            size += (
                payload_size(_encode_header_value(name))
                + len(name.encode())
                + _HEADER_FRAME_BYTES
            )
        error = F.format_string(
            f"the message takes up to %d bytes; the limit is {limit}", size
        )
        return messages.withColumn("error", F.when(size > limit, error))

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes the streaming DataFrame ``rows`` to this topic."""
        return (
            to_kafka(rows)
            .writeStream.format(self.connector)
            .options(**self.write_options)
        )

    def append(self, rows: DataFrame, part: str | None = None) -> int:
        """Publish ``rows``, wait for the brokers to acknowledge them, and return the row count."""
        # Use an accumulator: the connector writes in a separate query that an Observation would miss.
        n_rows = rows.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_rows.add(len(batch))
                yield batch

        records = to_kafka(rows)
        counted_records = records.mapInArrow(count_rows, records.schema)
        counted_records.write.save(
            format=self.connector, mode="append", **self.write_options
        )
        return n_rows.value

    def has_output(self, spark: SparkSession) -> None:
        """Return ``None`` (unknown), since a topic is shared between jobs and its messages expire."""
        return None


def topic_at(address: str) -> Topic:
    """The Kafka topic ``kafka://SERVERS/NAME``, or for any other address the folder there.

    Options for the connector may follow, as in ``?minPartitions=512&maxOffsetsPerTrigger=9000000``.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    location, _, query_string = address.removeprefix("kafka://").partition("?")
    servers, _, name = location.partition("/")
    if not (servers and name):
        raise ValueError(f"expected kafka://SERVERS/NAME, not kafka://{location}")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    partition = F.col("partition").cast("bigint")
    producer_headers = F.filter("headers", lambda header: header["key"] == "producer")
    return records.select(
        (F.shiftleft(partition, _OFFSET_BITS) + F.col("offset")).alias("message_id"),
        partition.alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.try_element_at(producer_headers, F.lit(-1))["value"]
        .cast("string")
        .alias("producer"),
        F.col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink. Non-payload columns become headers."""
    headers = [
        F.struct(F.lit(name).alias("key"), _encode_header_value(name).alias("value"))
        for name in messages.columns
        if name != "payload"
    ]
    return messages.select(
        F.col("payload").alias("value"),
        F.array(*headers)
        .cast("array<struct<key string, value binary>>")
        .alias("headers"),
    )


def _encode_header_value(column_name: str) -> Column:
    return F.col(column_name).cast("string").cast("binary")


def _start_offset_filter(start: Offsets) -> Column:
    """Filter out messages before ``start``, using plain comparisons for Parquet predicate pushdown."""
    partition = F.col("partition_id")
    offset = F.col("msg_offset")
    predicates = [
        (partition == partition_id) & (offset >= min_offset)
        for partition_id, min_offset in start.items()
    ]
    return any_of(
        [partition.isNull(), offset.isNull(), ~partition.isin(*start), *predicates]
    )
