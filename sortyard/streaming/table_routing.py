"""Table routing job: apply the total policy and write to the accepted and alert tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sortyard.operators.routing import as_customer, route_total
from sortyard.operators.staging import Measured
from sortyard.schema import RECORD_KEY
from sortyard.sinks.folders import format_part_name
from sortyard.sinks.tables import Inserted, OnError, TableSink, TableWriter
from sortyard.sources.topics import Topic
from sortyard.streaming.running import Streams, Trigger, start_foreach_batch

BATCH_SECONDS = 5
DEFAULT_TRIGGER = Trigger(BATCH_SECONDS)


def route_to_tables(
    spark: SparkSession,
    topic: Topic,
    cities: Measured,
    tables: TableSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    on_error: OnError = OnError.STOP,
) -> Mapping[str, Inserted]:
    """Route ``topic`` to ``tables`` until the query stops, and return insert totals per table."""
    writer = TableWriter(tables, on_error)
    with Streams(trigger) as streams:
        messages = topic.read_stream(spark)
        streams.queries["tables"] = start_insert_stream(
            messages, cities, writer, checkpoint, trigger
        )
        streams.wait()
    return writer.totals


def start_insert_stream(
    messages: DataFrame,
    cities: Measured,
    writer: TableWriter,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start routing the ``messages`` stream, inserting each micro-batch through ``writer``."""

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer.insert(batch_df, format_part_name(batch_id))

    routed_df = as_customer(
        route_total(messages, cities), [*RECORD_KEY, "target_table"]
    )
    return start_foreach_batch(
        routed_df, insert_batch, writer.tables, checkpoint, trigger
    )
