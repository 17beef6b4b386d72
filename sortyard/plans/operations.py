"""Operational monitoring queries for delivery, consumer lag, late data and traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sortyard.jobs import delivery, offsets, traffic
from sortyard.sinks.rest_tables import RestTables
from sortyard.sinks.tables import TableWriter
from sortyard.sources.tables import DataFolder
from sortyard.storage import create_scratch_folder
from sortyard.streaming.table_routing import BATCH_SECONDS

FORECAST_FROM = datetime(2025, 3, 24, tzinfo=UTC)


def pack_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch customers by target table into JSON arrays of at most 1,000 records."""
    data = DataFolder(spark, data_dir)
    return delivery.pack_customers(data["customer_records"], data.load_cities())


def audit_table_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records delivered once, duplicated, lost or pending according to the request log."""
    data = DataFolder(spark, data_dir)
    return delivery.audit_delivery(
        data["request_log"], data.messages, data.load_cities()
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database delivery latency and the number of slow records per table and day."""
    data = DataFolder(spark, data_dir)
    return delivery.compute_delivery_latency(
        data["request_log"], data.messages, data.load_cities()
    )


def redeliver_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the records lost in failed requests to a request recorder and return them."""
    data = DataFolder(spark, data_dir)
    writer = TableWriter(RestTables.recorder(create_scratch_folder(spark, "requests")))
    return delivery.redeliver(
        data["request_log"], data.messages, data.load_cities(), writer, "redelivery"
    )


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive failed requests for each table."""
    return delivery.find_outages(DataFolder(spark, data_dir)["request_log"])


def sink_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sink's consumer lag per topic partition."""
    data = DataFolder(spark, data_dir)
    return offsets.compute_backlog(data["sink_checkpoints"], data.messages)


def expired_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unread offset ranges that each sink will skip because the messages expired."""
    data = DataFolder(spark, data_dir)
    return offsets.find_expired_ranges(data["sink_checkpoints"], data.messages)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived more than one batch interval behind newer ones, with the lag."""
    return offsets.find_late_arrivals(
        DataFolder(spark, data_dir).messages, BATCH_SECONDS
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each route, per day and overall."""
    data = DataFolder(spark, data_dir)
    return traffic.estimate_distinct_customers(data.messages, data.load_cities())


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the topic's most frequent place names, whether matched or not."""
    return traffic.find_frequent_places(DataFolder(spark, data_dir).messages)


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload size percentiles per producer."""
    return traffic.compute_payload_size_percentiles(
        DataFolder(spark, data_dir).messages
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's total volume and peak five-second volume."""
    return traffic.compute_partition_load(
        DataFolder(spark, data_dir).messages, BATCH_SECONDS
    )


def repeats_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each producer's duplicates caused by retries or reruns of its own messages."""
    return traffic.count_duplicates_by_producer(DataFolder(spark, data_dir).messages)


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual hourly message counts for the week beginning at ``start``."""
    return traffic.forecast_week(DataFolder(spark, data_dir).messages, start)
