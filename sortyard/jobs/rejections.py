"""Reports on which messages the routing policies reject, and why."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.functions.text import empty_to_null, strip
from sortyard.functions.times import utc_date
from sortyard.operators.cities import parse_city_lines, match_cities
from sortyard.operators.parsing import parse_messages, parse_records
from sortyard.operators.routing import (
    accepted_messages,
    apply_strict_policy,
    route_strict,
)
from sortyard.operators.skew import broadcast_if_small
from sortyard.operators.staging import Measured, stage
from sortyard.schema import FIELDS, ROUTING_FIELDS


def compare_policies(messages: DataFrame, cities: Measured) -> DataFrame:
    """Count messages by strict policy outcome and by how the total policy routes their records.

    ``total_route`` is ``accepted`` or ``alert`` if all records agree, else ``mixed`` or ``none``.
    """
    routed = apply_strict_policy(
        match_cities(parse_records(messages, ROUTING_FIELDS, keep_empty=True), cities)
    )
    has_city_match = F.isnotnull("city_key")
    is_first = F.coalesce("record_no", F.lit(1)) == 1
    # Only arrays have multiple records. For all other messages the strict reason determines the
    # total route, so they are aggregated together rather than per message.
    array_id = F.when(F.col("status") == "corrupt", F.col("message_id"))
    strict_columns = [
        F.col("reason").alias("strict_reason"),
        F.col("route").alias("strict_route"),
    ]
    counts = routed.groupBy(*strict_columns, array_id).agg(
        F.count_if(is_first).alias("n_messages"),
        F.count("record_no").alias("n_records"),
        F.count_if(has_city_match).alias("n_accepted"),
    )
    total_route = (
        F.when(F.col("n_records") == 0, "none")
        .when(F.col("n_accepted") == F.col("n_records"), "accepted")
        .when(F.col("n_accepted") == 0, "alert")
        .otherwise("mixed")
    )
    return counts.groupBy(
        "strict_reason", total_route.alias("total_route"), "strict_route"
    ).agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_records").alias("n_records")
    )


def count_rejections_by_producer(messages: DataFrame, cities: Measured) -> DataFrame:
    """Count rejections by day, producer and reason, with their ``share`` and an example message."""
    daily_window = Window.partitionBy("sent_date", "producer")
    return (
        route_strict(messages, cities, ROUTING_FIELDS)
        .groupBy(utc_date("sent_at").alias("sent_date"), "producer", "reason")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("message_id").alias("example_message_id"),
        )
        .withColumn(
            "share", F.col("n_messages") / F.sum("n_messages").over(daily_window)
        )
        .where(F.col("reason") != "ok")
        .select(
            "sent_date",
            "producer",
            "reason",
            "n_messages",
            "share",
            "example_message_id",
        )
    )


def rank_unknown_places(
    messages: DataFrame, cities: Measured, n_places: int = 100
) -> DataFrame:
    """Return the top ``n_places`` unmatched place names by rejection count, ranked from 1."""
    sort_order = [F.desc("n_messages"), F.asc("first_token")]
    return (
        route_strict(messages, cities, ROUTING_FIELDS)
        .where(F.col("reason") == "unknown_city")
        .groupBy("first_token")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct(empty_to_null("id")).alias("n_ids"),
        )
        .orderBy(*sort_order)
        .limit(n_places)
        .withColumn("place_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select("first_token", "place_rank", "n_messages", "n_ids")
    )


def compute_city_list_impact(
    messages: DataFrame, current: Measured, revised: Measured
) -> DataFrame:
    """Count the accepted messages gained or lost for each city that ``revised`` adds or removes."""
    candidates = parse_messages(messages, ROUTING_FIELDS).where(F.isnotnull("id"))
    current_matches = match_cities(candidates, current).select(
        "message_id", *ROUTING_FIELDS, F.col("city_key").alias("old_key")
    )
    affected = (
        match_cities(current_matches, revised)
        .where(F.isnull("old_key") != F.isnull("city_key"))
        .groupBy(F.coalesce("old_key", "city_key").alias("city_key"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct(empty_to_null("id")).alias("n_ids"),
        )
    )
    added = _subtract_cities(revised, current).withColumn("change_kind", F.lit("added"))
    removed = _subtract_cities(current, revised).withColumn(
        "change_kind", F.lit("removed")
    )
    return added.union(removed).join(affected, "city_key", "left").fillna(0)


def find_suspect_city_keys(
    messages: DataFrame, cities: Measured, city_lines: DataFrame
) -> DataFrame:
    """Find keys that are probably not cities, and count the messages accepted because of each.

    ``doubt`` is ``empty`` for the empty key, which matches blank locations, ``header`` for a key
    that appears only on the list's first line, and ``no_state`` if none of its lines has a state.
    """
    entries = parse_city_lines(city_lines, ["line_no"])
    key_stats = stage(
        entries.groupBy("city_key").agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count(empty_to_null("state_code")).alias("n_states"),
        ),
        header_line=F.min("first_line"),
    )
    suspect_reason = (
        F.when(F.col("city_key") == "", "empty")
        .when(F.col("last_line") == key_stats.metrics["header_line"], "header")
        .when(F.col("n_states") == 0, "no_state")
    )
    accepted_counts = (
        accepted_messages(messages, cities, ROUTING_FIELDS).groupBy("city_key").count()
    )
    return (
        key_stats.rows.where(suspect_reason.isNotNull())
        .join(accepted_counts, "city_key", "left")
        .select(
            "city_key",
            suspect_reason.alias("doubt"),
            F.zeroifnull("count").alias("n_messages"),
        )
    )


def profile_fields(messages: DataFrame, cities: Measured) -> DataFrame:
    """Count null, empty, padded and distinct values in parsed messages, by route and field."""
    value = F.col("value")

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        route_strict(messages, cities)
        .where(F.col("status") == "parsed")
        .unpivot("route", list(FIELDS), "field_name", "value")
        .groupBy("route", "field_name", "value")
        .count()
        .groupBy("route", "field_name")
        .agg(
            F.sum("count").alias("n_messages"),
            count_messages_if(value.isNull()).alias("n_null"),
            count_messages_if(value == "").alias("n_empty"),
            count_messages_if(value != strip(value)).alias("n_padded"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def sample_rejections(
    messages: DataFrame, cities: Measured, per_reason: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``per_reason`` rejected messages for each rejection reason.

    The messages with the lowest id hashes are selected, so the sample does not depend on row order
    or partitioning. Payloads are fetched only for the sampled messages.
    """
    rejected = stage(
        route_strict(messages, cities, ROUTING_FIELDS)
        .where(F.col("reason") != "ok")
        .select("message_id", "reason")
    ).rows

    def bottom_k(df: DataFrame, *group_keys: str) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("lot", "message_id")
        return df.withColumn("place", F.row_number().over(window)).where(
            f"place <= {per_reason}"
        )

    # Sample within buckets first, so the final window's input is bounded regardless of task count.
    hashed = rejected.withColumns(
        {
            "lot": F.xxhash64(F.lit(seed), "message_id"),
            "heat": F.spark_partition_id() % 256,
        }
    )
    populations = rejected.groupBy("reason").agg(F.count("*").alias("n_population"))
    sampled = stage(
        bottom_k(bottom_k(hashed, "reason", "heat"), "reason").join(
            populations, "reason"
        )
    )
    return messages.join(broadcast_if_small(sampled), "message_id").select(
        "message_id", "reason", "payload", "n_population"
    )


def _subtract_cities(cities: Measured, excluded: Measured) -> DataFrame:
    return cities.rows.join(excluded.rows, "city_key", "left_anti").select("city_key")
