"""Lightweight topic traffic statistics for sizing and capacity planning."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.functions.payloads import digest, payload_size
from sortyard.functions.text import empty_to_null, first_token
from sortyard.functions.times import HOUR_SECONDS, period_number, utc_date
from sortyard.operators.parsing import parse_messages
from sortyard.operators.routing import route_strict
from sortyard.operators.staging import Measured, append_null_row
from sortyard.schema import ROUTING_FIELDS

# HyperLogLog sketches with 2 ** 14 registers have a relative error of about 0.8%.
_SKETCH_BITS = 14

# Frequent-item sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256

WEEK_HOURS = 168

# Weeks of history at which an hour's own mean has the same weight as the seasonal baseline.
_SEASONAL_WEEKS = 12


def estimate_distinct_customers(messages: DataFrame, cities: Measured) -> DataFrame:
    """Estimate distinct ids per route and day, plus a rollup per route with a null date."""
    daily = (
        route_strict(messages, cities, ROUTING_FIELDS)
        .groupBy("route", utc_date("sent_at").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(empty_to_null("id"), _SKETCH_BITS).alias("ids"),
        )
    )
    return (
        daily.withColumn("sent_date", F.explode(F.array("day", F.lit(None))))
        .groupBy("route", "sent_date")
        .agg(
            F.sum("n").alias("n_messages"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def find_frequent_places(messages: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all place names that account for at least ``share`` of the messages with a location.

    Names below half of ``share`` are never returned. A fixed-size frequent-items sketch avoids
    shuffling the long tail of rare names. Its count error is less than a quarter of ``share``.
    """
    top_k = math.ceil(2 / share)
    n_tracked = math.ceil(20 / share)
    places = (
        parse_messages(messages, ["location"])
        .where(F.col("location") != "")
        .select(
            first_token("location").alias("place"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
    )
    # Spark's final merge fails in a task that has no sketch, so send the few sketches to a single
    # partition and append a null row to guarantee that there is at least one.
    sketches = (
        append_null_row(places)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(place, {n_tracked})").alias("sketch"),
            F.count("place").alias("n"),
        )
    )
    merged = sketches.repartition(1).selectExpr(
        f"approx_top_k_combine(sketch, {n_tracked}) AS sketch", "sum(n) AS n_total"
    )
    return (
        merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_total")
        .toDF("first_token", "approx_messages", "n_total")
        .where(F.isnotnull("first_token"))
        .where(F.col("approx_messages") >= 0.75 * share * F.col("n_total"))
    )


def compute_payload_size_percentiles(messages: DataFrame) -> DataFrame:
    """Compute payload size percentiles for each producer.

    Uses a histogram, whose size is bounded by the largest payload rather than the message count.
    """
    histogram = (
        messages.where(F.isnotnull("payload"))
        .groupBy("producer", F.length("payload").cast("bigint").alias("size"))
        .count()
    )
    producer_window = Window.partitionBy("producer")
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum("count").over(producer_window.orderBy("size")),
            "n_payloads": F.sum("count").over(producer_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_percentile = 100 * F.col("n_up_to") >= percent * F.col("n_payloads")
        return F.min(F.when(meets_percentile, F.col("size"))).alias(f"p{percent}_bytes")

    return cumulative.groupBy("producer", "n_payloads").agg(
        *map(percentile, (50, 90, 99)), F.max("size").alias("max_bytes")
    )


def compute_partition_load(messages: DataFrame, batch_seconds: int) -> DataFrame:
    """Compute each partition's message and byte counts, in total and at peak per batch interval.

    One task reads a partition's share of a batch, so the peaks show which partitions to split.
    """
    return (
        messages.groupBy("partition_id", period_number("sent_at", batch_seconds))
        .agg(F.count("*").alias("n"), F.sum(payload_size()).alias("size"))
        .groupBy("partition_id")
        .agg(
            F.sum("n").alias("n_messages"),
            F.sum("size").alias("n_bytes"),
            F.max("n").alias("peak_messages"),
            F.max("size").alias("peak_bytes"),
        )
    )


def count_duplicates_by_producer(messages: DataFrame) -> DataFrame:
    """Count the duplicate payloads within each producer's messages, and their total bytes."""
    n_duplicates = F.col("count") - 1
    return (
        messages.where(F.isnotnull("payload"))
        .groupBy("producer", digest(F.col("payload")), payload_size().alias("size"))
        .count()
        .groupBy("producer")
        .agg(
            F.sum("count").alias("n_payloads"),
            F.sum(n_duplicates).alias("n_repeats"),
            F.sum(n_duplicates * F.col("size")).alias("repeated_bytes"),
            F.max("count").alias("most_copies"),
        )
    )


def forecast_week(messages: DataFrame, start: datetime) -> DataFrame:
    """Forecast hourly traffic for the week from ``start``, alongside the actual ``n_messages``.

    ``start`` must be on the hour, and only earlier messages are used for fitting. The seasonal
    baseline is the hour-of-day mean times a weekday factor. The forecast for each hour of the week
    shifts from that baseline towards the hour's own mean as its history grows.
    """
    start_hour = int(start.timestamp()) // HOUR_SECONDS
    hour = F.col("hour")
    all_slots = messages.sparkSession.range(WEEK_HOURS, numPartitions=1).toDF("slot")
    slot_counts = (
        messages.select(
            (period_number("sent_at", HOUR_SECONDS) - start_hour).alias("hour")
        )
        .where(hour < WEEK_HOURS)
        .withColumn("slot", F.pmod(hour, F.lit(WEEK_HOURS)))
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.count_if(hour >= 0).alias("n_messages"),
            F.count_if(hour < 0).alias("n_past"),
            F.min(F.when(hour < 0, hour)).alias("oldest"),
        )
    )
    # From here on there is one row per hour of the week.
    slot = F.col("slot")
    n_past = F.col("n_past")
    n_weeks = F.col("n_weeks")

    def historical_rate(denominator: Column, *group_keys: Column) -> Column:
        window = Window.partitionBy(*group_keys)
        return F.try_divide(F.sum(n_past).over(window), F.sum(denominator).over(window))

    earliest_hour = F.zeroifnull(F.min("oldest").over(Window.partitionBy()))
    hourly_mean = F.coalesce(
        historical_rate(n_weeks, slot % 24), historical_rate(n_weeks), F.lit(0)
    )
    weekday_factor = F.coalesce(
        historical_rate(n_weeks * F.col("hourly"), F.floor(slot / 24)), F.lit(1)
    )
    baseline = F.col("hourly") * weekday_factor
    return (
        slot_counts.withColumn("n_weeks", F.floor((slot - earliest_hour) / WEEK_HOURS))
        .withColumn("hourly", hourly_mean)
        .select(
            F.timestamp_seconds((slot + start_hour) * HOUR_SECONDS).alias("hour_start"),
            "n_messages",
            ((n_past + _SEASONAL_WEEKS * baseline) / (n_weeks + _SEASONAL_WEEKS)).alias(
                "forecast"
            ),
        )
    )
