"""Queries that run a streaming job over all available input and return its output."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.operators.routing import as_customer
from sortyard.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, MESSAGE_POSITION_COLUMNS
from sortyard.sinks.folders import Folder
from sortyard.sinks.rest_tables import RestTables
from sortyard.sources.tables import DataFolder
from sortyard.sources.topics import FolderTopic
from sortyard.storage import join_path
from sortyard.streaming.alert_resolution import AlertResolutionTable
from sortyard.streaming.catch_up import start_catch_up_stream
from sortyard.streaming.customer_status import CustomerStatusTable
from sortyard.streaming.folder_routing import (
    replay_to_sinks,
    route_to_sinks,
    build_sinks,
)
from sortyard.streaming.monitors import ProducerSessions, RejectionRate, RouteCounts
from sortyard.streaming.repeats import DeduplicatingSink
from sortyard.streaming.running import (
    UNTIL_CAUGHT_UP,
    StreamConsumer,
    create_temp_run_paths,
)
from sortyard.streaming.side_outputs import (
    DailyCustomerTable,
    CityListCutover,
    Quarantine,
)
from sortyard.streaming.sink_contents import read_sinks
from sortyard.streaming.table_routing import route_to_tables
from sortyard.streaming.upsert import CurrentCustomers
from sortyard.streaming.whole_system import publish_and_route

SWITCH_AT = datetime(2025, 3, 17, tzinfo=UTC)


def route_topic_to_folders_and_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the folder-and-topic routing job; return the records from all four sinks."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    sinks = build_sinks(output)
    route_to_sinks(
        spark, data.topic, data.load_cities(), sinks, checkpoint, UNTIL_CAUGHT_UP
    )
    has_fields = F.col("sink") != "alerts_topic"
    fields = [F.when(has_fields, F.col(name)).alias(name) for name in CUSTOMER_COLUMNS]
    return read_sinks(spark, sinks).select("sink", *fields, "payload")


def route_topic_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job against a request recorder; return the delivered records."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    tables = RestTables.recorder(output)
    route_to_tables(
        spark, data.topic, data.load_cities(), tables, checkpoint, UNTIL_CAUGHT_UP
    )
    return tables.journal.delivered_records(spark)


def exports_to_all_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports and run both routing jobs; return the folder and table contents."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    topic = FolderTopic(join_path(output, "raw_topic"))
    sinks = build_sinks(output)
    tables = RestTables.recorder(join_path(output, "requests"))
    publish_and_route(
        data.exports, topic, data.load_cities(), sinks, tables, checkpoint
    )
    folder_records = read_sinks(
        spark, {name: sinks[name] for name in ("usa_folder", "alerts_folder")}
    )
    all_records = as_customer(folder_records, ["sink"]).union(
        tables.journal.delivered_records(spark)
    )
    return all_records.withColumnRenamed("sink", "destination")


def replay_with_revised_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the topic, then replay it with the revised city list; return each run's accepted records."""
    data = DataFolder(spark, data_dir)
    runs = (
        ("first", route_to_sinks, "city_lines"),
        ("replay", replay_to_sinks, "city_lines_revised"),
    )
    accepted_dfs = []
    for run_name, run_job, city_table in runs:
        output, checkpoint = create_temp_run_paths(spark)
        sinks = build_sinks(output, ["usa_folder"])
        run_job(
            spark,
            data.topic,
            data.load_cities(city_table),
            sinks,
            checkpoint,
            UNTIL_CAUGHT_UP,
        )
        accepted_dfs.append(
            read_sinks(spark, sinks).withColumn("run_name", F.lit(run_name))
        )
    return as_customer(DataFrame.union(*accepted_dfs), ["run_name"])


def resume_sinks_from_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each sink from its checkpointed offsets; return the messages written to each."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    sinks = build_sinks(output)
    start_catch_up_stream(
        data.topic,
        data.load_cities(),
        data["sink_checkpoints"],
        sinks,
        Folder(join_path(output, "offset_log")),
        checkpoint,
        UNTIL_CAUGHT_UP,
        beside=MESSAGE_POSITION_COLUMNS,
    ).awaitTermination()
    return read_sinks(spark, sinks).select(
        "sink", *MESSAGE_POSITION_COLUMNS, "id", "country"
    )


def capture_dropped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the strict policy drops; return the quarantined messages."""
    return _run_stream_consumer(DataFolder(spark, data_dir), Quarantine)


def release_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dropped messages, reprocess them with the revised city list and return those released."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    quarantine = Quarantine(join_path(output, "dropped"))
    released_sink = Folder(join_path(output, "released"))
    query = quarantine.start(
        data.message_stream, data.load_cities(), checkpoint, UNTIL_CAUGHT_UP
    )
    query.awaitTermination()
    quarantine.release(spark, data.load_cities("city_lines_revised"), released_sink)
    return released_sink.read(spark, f"message_id bigint, {CUSTOMER_SCHEMA}")


def accepted_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accepted customers into a Parquet table partitioned by date; return the table."""
    return _run_stream_consumer(DataFolder(spark, data_dir), DailyCustomerTable)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted messages by payload; return the forwarded records."""
    return _run_stream_consumer(DataFolder(spark, data_dir), DeduplicatingSink)


def stream_city_list_switch(
    spark: SparkSession, data_dir: str, switch_at: datetime = SWITCH_AT
) -> DataFrame:
    """Cut over to the revised city list at ``switch_at``; return each message's routing decision."""
    data = DataFolder(spark, data_dir)
    revised_cities = data.load_cities("city_lines_revised")
    return _run_stream_consumer(
        data, lambda path: CityListCutover(path, revised_cities, switch_at)
    )


def upsert_accepted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted messages into the stored customers; return one row per id."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    table = CurrentCustomers(output)
    cities = data.load_cities()
    table.create(data["stored_customers"])
    table.start(
        data.message_stream, cities, checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return table.read(spark)


def stream_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest outcome and failures since their last accepted message."""
    return _run_stream_consumer(DataFolder(spark, data_dir), CustomerStatusTable)


def stream_alert_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each missing-location alert with the accepted message that resolved it within a day."""
    return _run_stream_consumer(DataFolder(spark, data_dir), AlertResolutionTable)


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and alert records per five-second window."""
    return _run_stream_consumer(DataFolder(spark, data_dir), RouteCounts)


def stream_rejection_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate over a one-hour sliding window and flag spikes."""
    return _run_stream_consumer(DataFolder(spark, data_dir), RejectionRate)


def stream_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each producer's messages into sessions; return each session's duration and volume."""
    data, (output, checkpoint) = DataFolder(spark, data_dir), create_temp_run_paths(
        spark
    )
    sessions = ProducerSessions(output)
    sessions.start(data.message_stream, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    return sessions.read(spark)


def _run_stream_consumer(
    data: DataFolder, consumer_factory: Callable[[str], StreamConsumer]
) -> DataFrame:
    output, checkpoint = create_temp_run_paths(data.spark)
    consumer = consumer_factory(output)
    cities = data.load_cities()
    consumer.start(
        data.message_stream, cities, checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return consumer.read(data.spark)
