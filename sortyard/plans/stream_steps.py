"""Queries that exercise individual sources, sinks and triggers of the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.payloads import payload_text
from sortyard.operators.cities import match_cities
from sortyard.operators.parsing import parse_messages
from sortyard.operators.routing import as_customer, apply_total_policy, route_strict
from sortyard.schema import ROUTING_FIELDS
from sortyard.sinks.folders import Folder
from sortyard.sinks.rest_tables import RestTables
from sortyard.sinks.tables import ParquetTableSink, TableWriter
from sortyard.sources.tables import DataFolder
from sortyard.storage import create_scratch_folder
from sortyard.streaming.folder_routing import (
    replay_to_sinks,
    route_to_sinks,
    build_sinks,
)
from sortyard.streaming.running import (
    CONTINUOUSLY,
    UNTIL_CAUGHT_UP,
    create_temp_run_paths,
    start_append_stream,
)
from sortyard.streaming.sink_contents import read_sinks
from sortyard.streaming.table_routing import route_to_tables, start_insert_stream


def copy_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages as a streaming consumer receives them."""
    return _round_trip_through_folder(DataFolder(spark, data_dir).message_stream)


def copy_topic_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's payloads decoded to text."""
    messages = DataFolder(spark, data_dir).message_stream
    return _round_trip_through_folder(
        messages.select(payload_text(F.col("payload")).alias("text"))
    )


def match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed message against a static snapshot of the city list."""
    data = DataFolder(spark, data_dir)
    matched = match_cities(
        parse_messages(data.message_stream, ["location"]), data.load_cities()
    )
    return _round_trip_through_folder(
        matched.select("message_id", "match_kind", "city_key")
    )


def fill_accepted_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job with only the accepted folder sink; return its contents."""
    return as_customer(_run_single_sink(spark, data_dir, "usa_folder"))


def fill_accepted_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job with only the accepted topic sink; return its contents."""
    return as_customer(_run_single_sink(spark, data_dir, "usa_topic"))


def fill_alert_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job with only the alert folder sink; return its contents."""
    return as_customer(_run_single_sink(spark, data_dir, "alerts_folder"), ["payload"])


def fill_alert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job with only the alert topic sink; return its contents."""
    return _run_single_sink(spark, data_dir, "alerts_topic").select("payload")


def count_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out to all four sinks; return the row count that the job reports for each."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    sinks = build_sinks(output)
    cities = data.load_cities()
    rows_written = route_to_sinks(
        spark, data.topic, cities, sinks, checkpoint, UNTIL_CAUGHT_UP
    )
    counts = [(name, rows_written[name]) for name in sinks]
    return spark.createDataFrame(counts, "sink string, n_records bigint")


def replay_accepted_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay from the earliest offset with the revised city list; return the rebuilt accepted topic."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    sinks = build_sinks(output, ["usa_topic"])
    replay_to_sinks(
        spark, data.topic, data.load_cities("city_lines_revised"), sinks, checkpoint
    )
    return as_customer(read_sinks(spark, sinks))


def route_continuously(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stream in back-to-back micro-batches; return each message's route and reason."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    routed = route_strict(data.message_stream, data.load_cities(), ROUTING_FIELDS)
    decisions = routed.select("message_id", "route", "reason")
    sink = Folder(output)
    _stop_when_idle(start_append_stream(decisions, sink, checkpoint, CONTINUOUSLY))
    return sink.read(spark, decisions.schema.toDDL())


def insert_every_five_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job on its default trigger interval until idle; return its delivery totals."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    tables = RestTables.recorder(output)
    cities = data.load_cities()
    _stop_when_idle(
        start_insert_stream(
            data.message_stream, cities, TableWriter(tables), checkpoint
        )
    )
    return tables.journal.totals(spark)


def fill_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job with a Parquet sink instead of the REST sink; return both tables' rows."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    tables = ParquetTableSink(output)
    route_to_tables(
        spark, data.topic, data.load_cities(), tables, checkpoint, UNTIL_CAUGHT_UP
    )
    return as_customer(tables.read(spark), ["message_id", "record_no", "target_table"])


def post_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the routed customer table to a request recorder; return the delivered records."""
    data = DataFolder(spark, data_dir)
    tables = RestTables.recorder(create_scratch_folder(spark, "requests"))
    routed = apply_total_policy(
        match_cities(data["customer_records"], data.load_cities())
    )
    TableWriter(tables).insert(routed, "customers")
    return tables.journal.delivered_records(spark)


def _run_single_sink(spark: SparkSession, data_dir: str, sink: str) -> DataFrame:
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    sinks = build_sinks(output, [sink])
    route_to_sinks(
        spark, data.topic, data.load_cities(), sinks, checkpoint, UNTIL_CAUGHT_UP
    )
    return read_sinks(spark, sinks)


def _round_trip_through_folder(stream: DataFrame) -> DataFrame:
    output, checkpoint = create_temp_run_paths(stream.sparkSession)
    sink = Folder(output)
    start_append_stream(stream, sink, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    return sink.read(stream.sparkSession, stream.schema.toDDL())


def _stop_when_idle(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
