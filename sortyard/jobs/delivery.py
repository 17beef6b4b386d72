"""Batch jobs that support the table job: insert batching, delivery audits and redelivery."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.times import utc_date
from sortyard.operators.cities import match_cities
from sortyard.operators.coverage import (
    build_coverage_segments,
    join_segments,
    with_range_minimums,
)
from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.packing import BODY_RECORDS, pack_bodies
from sortyard.operators.routing import as_customer, apply_total_policy, route_total
from sortyard.operators.staging import Measured, stage
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE, CUSTOMER_COLUMNS, TABLES
from sortyard.settings import MAX_ROWS_PER_GROUP
from sortyard.sinks.rest_tables import RequestJournal, succeeded
from sortyard.sinks.tables import TableWriter


def pack_customers(
    customers: DataFrame, cities: Measured, max_records: int = BODY_RECORDS
) -> DataFrame:
    """Route customers by location and batch each target table's records into request bodies.

    Records are batched within their existing partitions. A table's records are repartitioned
    first only if they are so sparse that its tasks would send mostly undersized bodies.
    """
    routed = as_customer(
        apply_total_policy(match_cities(customers, cities)),
        ["record_id", "target_table"],
    )
    sparse_tables = (
        routed.groupBy("target_table", F.spark_partition_id())
        .count()
        .groupBy("target_table")
        .agg(F.sum("count").alias("n_records"), F.avg("count").alias("per_task"))
        .where(F.col("per_task") < max_records / 2)
        .take(len(TABLES))
    )
    if sparse_tables:
        is_sparse = F.col("target_table").isin(
            [table.target_table for table in sparse_tables]
        )
        n_records = sum(table.n_records for table in sparse_tables)
        n_partitions = math.ceil(
            n_records / max(MAX_ROWS_PER_GROUP.of(customers.sparkSession), max_records)
        )
        repartitioned = routed.where(is_sparse).repartition(n_partitions, "record_id")
        routed = routed.where(~is_sparse).union(repartitioned)
    return pack_bodies(routed, max_records)


def audit_delivery(
    requests: DataFrame, messages: DataFrame, cities: Measured
) -> DataFrame:
    """Count records per table and partition as ``once``, ``repeated``, ``lost`` or ``unsent``."""
    records = route_total(messages, cities, ["location"])
    with_coverage = join_segments(
        records, stage(_compute_request_coverage(requests, messages))
    )
    n_succeeded = _select_target_table_column("succeeded")
    outcome = (
        F.when(n_succeeded == 1, "once")
        .when(n_succeeded > 1, "repeated")
        .when(_select_target_table_column("failed") > 0, "lost")
        .otherwise("unsent")
    )
    return with_coverage.groupBy(
        "target_table", "partition_id", outcome.alias("outcome")
    ).agg(F.count("*").alias("n_records"), F.sum(n_succeeded).alias("n_deliveries"))


def compute_delivery_latency(
    requests: DataFrame, messages: DataFrame, cities: Measured, slow_seconds: int = 60
) -> DataFrame:
    """Summarise latency from ``sent_at`` to the first successful request, per table and day.

    ``n_slow`` counts records that took more than ``slow_seconds``. Undelivered ones are excluded.
    """
    successes = requests.where(succeeded())
    delivery_times = {
        f"{table}_delivered_at": F.when(
            F.col("target_table") == table, F.col("requested_at")
        )
        for table in TABLES
    }
    segments = stage(
        build_coverage_segments(successes, messages, n=F.lit(True)).where("n > 0")
    )
    with_delivery_times = join_segments(
        messages, stage(with_range_minimums(segments, successes, **delivery_times))
    )
    latency_micros = F.unix_micros(
        _select_target_table_column("delivered_at")
    ) - F.unix_micros("sent_at")
    return (
        route_total(with_delivery_times, cities, ["location"])
        .withColumn("seconds", latency_micros / 1_000_000)
        .where(F.isnotnull("seconds"))
        .groupBy("target_table", utc_date("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("seconds") > slow_seconds).alias("n_slow"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_lost_records(
    requests: DataFrame, messages: DataFrame, cities: Measured
) -> DataFrame:
    """Return records sent only in failed requests, with the number of failures as ``n_failed``.

    Messages are parsed only in segments where some table has failures and no successful request.
    """
    accepted_lost, alerts_lost = (
        (F.col(f"{table}_failed") > 0) & (F.col(f"{table}_succeeded") == 0)
        for table in TABLES
    )
    lost_segments = stage(
        _compute_request_coverage(requests, messages).where(accepted_lost | alerts_lost)
    )
    return (
        route_total(join_segments(messages, lost_segments), cities)
        .withColumn("n_failed", _select_target_table_column("failed"))
        .where(
            (F.col("n_failed") > 0) & (_select_target_table_column("succeeded") == 0)
        )
        .select(
            "message_id", "record_no", "target_table", *CUSTOMER_COLUMNS, "n_failed"
        )
    )


def redeliver(
    requests: DataFrame,
    messages: DataFrame,
    cities: Measured,
    writer: TableWriter,
    name: str,
) -> DataFrame:
    """Resend the records found by :func:`find_lost_records` and return them.

    Rerunning with the same ``name`` skips everything the first run completed.
    """
    lost_records = stage(find_lost_records(requests, messages, cities)).rows
    writer.insert(lost_records.drop("n_failed"), name)
    return lost_records


def retry_refused(
    spark: SparkSession, previous_log: RequestJournal, writer: TableWriter
) -> None:
    """Resend the records of failed requests in ``previous_log``, the request log of a finished run.

    The writer needs its own request log. Repeat failures are logged there for a later retry.
    """
    writer.insert(previous_log.failed_records(spark), "retry")


def find_outages(requests: DataFrame) -> DataFrame:
    """Return each run of consecutive failed requests per table, with its recovery time."""
    attempts = requests.select(
        "target_table",
        "requested_at",
        "request_id",
        succeeded().alias("succeeded"),
        F.isnull("http_status").cast("int").alias("n_unanswered"),
    ).distinct()
    ordered = OrderedGroups.by_size(
        attempts, ["target_table"], ["requested_at", "request_id"]
    )
    return (
        ordered.runs("succeeded", sums=["n_unanswered"])
        .where(~F.col("succeeded"))
        .select(
            F.col("first.request_id").alias("first_request_id"),
            "target_table",
            F.col("first.requested_at").alias("started_at"),
            F.col("last.requested_at").alias("ended_at"),
            F.col("n_rows").alias("n_requests"),
            "n_unanswered",
            F.col("next.requested_at").alias("recovered_at"),
        )
    )


def _compute_request_coverage(requests: DataFrame, messages: DataFrame) -> DataFrame:
    outcome_conditions = {
        f"{table}_{outcome}": (F.col("target_table") == table) & condition
        for table in TABLES
        for outcome, condition in (("succeeded", succeeded()), ("failed", ~succeeded()))
    }
    return build_coverage_segments(requests.distinct(), messages, **outcome_conditions)


def _select_target_table_column(suffix: str) -> Column:
    """Select the segment's ``<table>_<suffix>`` column for each record's target table."""
    is_accepted = F.col("target_table") == ACCEPTED_TABLE
    return F.when(is_accepted, F.col(f"{ACCEPTED_TABLE}_{suffix}")).otherwise(
        F.col(f"{ALERT_TABLE}_{suffix}")
    )
