"""A file-backed fake of Spark's Kafka connector, with the same options and columns but no broker.

``kafka.bootstrap.servers`` points to a directory. Each topic is a file in that directory with one
hex-encoded message value per line.
"""

import sys
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KAFKA_ROW_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, value binary, "
    "headers array<struct<key string, value binary>>"
)


def read_topic_values(topic: Path) -> list[bytes]:
    """Return the message values published to ``topic``."""
    return [bytes.fromhex(line) for line in topic.read_text().splitlines()]


class FakeKafkaConnector(DataSource):
    """A data source that reads and writes topics using the real Kafka connector's options."""

    def schema(self):
        return KAFKA_ROW_SCHEMA

    def streamReader(self, schema):
        return _FakeReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )

    def writer(self, schema, overwrite):
        return _FakeWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def streamWriter(self, schema, overwrite):
        return self.writer(schema, overwrite)


class _FakeReader(DataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(read_topic_values(self.topic))}

    def partitions(self, start, end):
        return [InputPartition(range(start["offset"], end["offset"]))]

    def read(self, partition):
        values = read_topic_values(self.topic)
        for offset in partition.value:
            yield 0, offset, datetime.now(UTC), values[offset], None


class _FakeWriter(DataSourceWriter, DataSourceStreamWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, iterator):
        with self.topic.open("a") as file:
            file.writelines(f"{row.value.hex()}\n" for row in iterator)
        return WriterCommitMessage()

    def commit(self, *_):
        """Do nothing: messages are visible as soon as they are written."""
