"""Jobs on the alert archive: compact its JSON lines, and repair and redrive its alerts."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import evaluate_once
from sortyard.functions.payloads import (
    from_base64,
    normalize_json_text,
    json_type,
    prefix_json_strings,
    parse_object,
    parse_value,
)
from sortyard.functions.text import empty_to_null, is_missing
from sortyard.functions.times import utc_date
from sortyard.jobs.ingest import publish_records
from sortyard.operators.cities import match_cities
from sortyard.operators.skew import last_per_key, lookup_join
from sortyard.operators.staging import Measured, stage
from sortyard.schema import FIELDS, RECORD_SCHEMA
from sortyard.sinks.folders import Sink

log = logging.getLogger(__name__)

_COMPACT_COLUMNS = ("line_id", "written_date", "payload", "was_parsed", *FIELDS)


def decode_envelopes(archive_df: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding ``is_intact``, ``payload``, ``was_parsed`` and the six fields.

    A line is intact if it is a JSON object whose ``value`` is absent, null or a base64 string.
    """
    text = F.col("_text")
    value = F.col("_envelope.value")
    envelope = parse_object(text, f"value string, p string, {RECORD_SCHEMA}")
    # When parsed as strings, a number can look like base64 and a string like an object. Re-parse
    # the few ambiguous lines to recover their JSON types.
    is_ambiguous = (
        value.rlike(r"\A(?:\d|true)") | text.contains('"{') | text.contains('"\\u007')
    )
    prefixed = F.when(
        is_ambiguous,
        parse_object(prefix_json_strings(text), "svalue string, sp string"),
    )

    def has_type(key: str, expected_type: str) -> Column:
        return F.isnull("_marked") | (
            json_type(F.col(f"_marked.s{key}")) == expected_type
        )

    payload = F.when(has_type("value", "string"), from_base64(value))
    is_intact = F.isnotnull("_envelope") & (value.isNull() | F.isnotnull("payload"))
    was_parsed = F.col("_envelope.p").startswith("{") & has_type("p", "object")
    return (
        archive_df.withColumn("_text", normalize_json_text(F.col("raw_line")))
        .withColumn("_envelope", evaluate_once(envelope))
        .withColumn("_marked", prefixed)
        .withColumn("payload", evaluate_once(payload))
        .select(
            *archive_df.columns,
            is_intact.alias("is_intact"),
            "payload",
            was_parsed.eqNullSafe(True).alias("was_parsed"),
            *(f"_envelope.{field}" for field in FIELDS),
        )
    )


def compact_archive(
    archive_df: DataFrame, table_path: str, quarantine: Sink
) -> DataFrame:
    """Compact the intact lines into a new Parquet table partitioned by date, and return it.

    Corrupt lines are written to ``quarantine`` with their source file name.
    """
    is_intact = F.col("is_intact")
    decoded_df = stage(
        decode_envelopes(archive_df).withColumn(
            "raw_line", F.when(~is_intact, F.col("raw_line"))
        )
    ).rows
    n_corrupt = quarantine.append(
        decoded_df.where(~is_intact).select(*archive_df.columns)
    )
    log.info("quarantined %d damaged lines", n_corrupt)
    valid_df = decoded_df.where(is_intact).withColumn(
        "written_date", utc_date("written_at")
    )
    output_df = valid_df.select(*_COMPACT_COLUMNS)
    # Rebalance so that small partitions get one file and large ones get evenly sized files.
    output_df.hint("rebalance", "written_date").write.partitionBy(
        "written_date"
    ).parquet(table_path)
    compacted_df = archive_df.sparkSession.read.schema(output_df.schema).parquet(
        table_path
    )
    return compacted_df.select(*_COMPACT_COLUMNS)


def redrive(
    archive_df: DataFrame,
    source_df: DataFrame,
    cities: Measured,
    topic: Sink,
    unrepaired: Sink,
) -> DataFrame:
    """Repair archived alerts, then publish and return those that now pass the strict policy.

    Double-encoded JSON payloads are unwrapped, keys are matched case-insensitively, and a missing
    location is filled from the customer's latest ``source_df`` row that has one. Lines with no
    records, or with any that still fail, are written to ``unrepaired`` with their ``failed_records``.
    """
    lines_df = decode_envelopes(archive_df).select("line_id", "raw_line", "payload")
    records_df = stage(parse_records_leniently(lines_df)).rows
    matched_df = match_cities(
        _fill_locations(records_df.drop("raw_line"), source_df), cities
    )
    is_valid = F.isnotnull("id") & F.isnotnull("city_key")
    validated_df = stage(
        matched_df.select(
            "line_id", "record_no", *FIELDS, "was_filled", is_valid.alias("passes")
        )
    ).rows
    repaired_df = validated_df.where("passes").drop("passes")
    publish_records(repaired_df, topic)
    record_numbers = F.sort_array(F.collect_list("record_no")).alias("failed_records")
    failed_df = validated_df.where("NOT passes").groupBy("line_id").agg(record_numbers)
    unrepaired.append(
        records_df.select("line_id", "raw_line").dropna().join(failed_df, "line_id")
    )
    return repaired_df


def parse_records_leniently(lines_df: DataFrame) -> DataFrame:
    """Explode each line's ``payload`` into its recoverable records, with at least one row per line.

    Only the first row of each line keeps ``raw_line``, since it can be large.
    """
    text = F.col("_text")
    unwrapped = F.when(text.startswith('"'), parse_value(text, "string"))
    array_json = F.when(text.startswith("["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    parsed = F.when(
        text.contains("}"), parse_value(array_json, "array<map<string, string>>")
    )
    objects = F.coalesce(parsed, F.array())
    entries = F.arrays_zip(
        objects.alias("members"), F.array("raw_line").alias("raw_line")
    )
    return (
        lines_df.withColumn("_text", normalize_json_text(F.col("payload")))
        .withColumn("_text", normalize_json_text(F.coalesce(unwrapped, text)))
        .select("line_id", F.posexplode(entries).alias("place", "entry"))
        .selectExpr("line_id", "place + 1 AS record_no", "entry.*")
        .withColumn("names", F.reverse(F.transform(F.map_keys("members"), F.lower)))
        .withColumns({field: _get_last_member(field) for field in FIELDS})
        .drop("members", "names")
    )


def _get_last_member(key: str) -> Column:
    index_from_end = F.array_position("names", key).cast("int")
    return F.when(
        index_from_end > 0, F.element_at(F.map_values("members"), -index_from_end)
    )


def _fill_locations(records_df: DataFrame, source_df: DataFrame) -> DataFrame:
    needs_location = is_missing("location") & ~is_missing("id")
    lookup_ids = stage(records_df.where(needs_location).select("id").distinct())
    locations_df = source_df.where(F.col("location") != "").select(
        "id", "record_id", "location"
    )
    latest_df = last_per_key(
        lookup_join(locations_df, lookup_ids, ["id"], "left_semi"),
        ["id"],
        ["record_id"],
    )
    location_lookup = stage(
        latest_df.select("id", F.col("location").alias("known_location"))
    )
    return lookup_join(records_df, location_lookup, ["id"]).withColumns(
        {
            "was_filled": needs_location & F.isnotnull("known_location"),
            "location": F.coalesce(
                empty_to_null("location"), "known_location", "location"
            ),
        }
    )
