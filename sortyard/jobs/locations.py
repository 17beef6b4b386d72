"""Location enrichment beyond the city match: aliases, state resolution and fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.text import empty_to_null, normalise
from sortyard.operators.cities import parse_city_lines, match_cities
from sortyard.operators.components import with_component_id
from sortyard.operators.phrases import find_longest_match
from sortyard.operators.skew import lookup_join, repartition_evenly
from sortyard.operators.spelling import (
    build_one_edit_edges,
    fuzzy_join_within_two_edits,
)
from sortyard.operators.staging import Measured, stage, append_null_row


def recover_by_alias(
    customers: DataFrame, cities: Measured, city_lines: DataFrame
) -> DataFrame:
    """Look up unmatched customers by city alias, trying the full location, then its first token.

    ``city_key`` is the alias's city, or null if the alias maps to multiple cities.
    """
    aliases = stage(
        parse_city_lines(city_lines)
        .where((F.col("city_key") != "") & (F.col("city_alias") != ""))
        .groupBy("city_alias")
        .agg(
            F.count_distinct("city_key").cast("int").alias("n_cities"),
            F.min("city_key").alias("city_key"),
        )
        .withColumn("city_key", F.when(F.col("n_cities") == 1, F.col("city_key")))
    )
    candidates = _filter_unmatched(customers, cities).select(
        "record_id", normalise("location").alias("whole"), "first_token"
    )
    for join_key in ("whole", "first_token"):
        lookup = aliases.select(
            F.col("city_alias").alias(join_key), F.struct("*").alias(f"by_{join_key}")
        )
        candidates = lookup_join(candidates, lookup, [join_key])
    matches = candidates.select(
        "record_id", F.coalesce("by_whole", "by_first_token").alias("alias")
    )
    return matches.where(F.isnotnull("alias")).select("record_id", "alias.*")


def find_listed_city(customers: DataFrame, cities: Measured) -> DataFrame:
    """Find the longest listed city within each unmatched location, with its start position."""
    locations = _filter_unmatched(customers, cities).select(
        "record_id", normalise("location").alias("text")
    )
    city_names = cities.select(F.col("city_key").alias("name"))
    matches = find_longest_match(locations, "record_id", city_names)
    return matches.toDF("record_id", "city_key", "start_position")


def resolve_states(
    customers: DataFrame, cities: Measured, city_lines: DataFrame
) -> DataFrame:
    """Add ``city_key``, ``state_code`` and ``status`` to the matched customers.

    The qualifier is the text after the comma that follows the city. The status is ``confirmed``
    if the qualifier names one of the city's states, and ``contradicted`` if it does not. With no
    qualifier, it is ``implied`` if the city has only one state. All others are ``undecided``.
    """
    # The empty string means no qualifier, so its group aggregates all of a city's states.
    qualifiers = F.explode(F.array(F.lit(""), "state_code", "state_name"))
    states = stage(
        parse_city_lines(city_lines)
        .where(F.col("state_code") != "")
        .select("city_key", qualifiers.alias("qualifier"), "state_code")
        .groupBy("city_key", "qualifier")
        .agg(
            F.min("state_code").alias("first_code"),
            F.max("state_code").alias("last_code"),
        )
    )
    states_by_city = states.where(F.col("qualifier") == "").select(
        "city_key", "first_code", "last_code"
    )
    states_by_qualifier = states.where(F.col("qualifier") != "").select(
        "city_key", "qualifier", F.col("first_code").alias("named_code")
    )
    after_comma = normalise(F.split_part("location", F.lit(","), F.lit(2)))
    qualifier = F.when(F.col("match_kind") == "first_token", after_comma).otherwise("")
    matched = match_cities(customers, cities).where(F.isnotnull("city_key"))
    with_states = lookup_join(
        matched.withColumn("qualifier", qualifier), states_by_city, ["city_key"]
    )
    status = (
        F.when(F.isnull("first_code"), "undecided")
        .when(F.isnotnull("named_code"), "confirmed")
        .when(F.col("qualifier") != "", "contradicted")
        .when(F.col("first_code") == F.col("last_code"), "implied")
        .otherwise("undecided")
    )
    implied_code = F.when(F.col("status") == "implied", F.col("first_code"))
    return (
        lookup_join(with_states, states_by_qualifier, ["city_key", "qualifier"])
        .withColumn("status", status)
        .withColumn("state_code", F.coalesce("named_code", implied_code))
        .select(*customers.columns, "city_key", "status", "state_code")
    )


def count_by_state_and_city(resolved: DataFrame) -> DataFrame:
    """Count records and distinct ids from :func:`resolve_states` by ``grain``: city, state, all."""
    grain = (
        F.when(F.grouping("state_code") == 1, "all")
        .when(F.grouping("city_key") == 1, "state")
        .otherwise("city")
    )
    # A rollup of empty input has no grand total, so append a null row that the counts ignore.
    return (
        append_null_row(resolved.select("state_code", "city_key", "id", "status"))
        .rollup("state_code", "city_key")
        .agg(
            grain.alias("grain"),
            F.count("status").alias("n_records"),
            F.count_distinct(empty_to_null("id")).alias("n_ids"),
        )
        .where((F.col("n_records") > 0) | (F.col("grain") == "all"))
        .select("grain", "state_code", "city_key", "n_records", "n_ids")
    )


def count_unknown_places(customers: DataFrame, cities: Measured) -> DataFrame:
    """Count unmatched records by the non-empty ``first_token`` of their location."""
    return (
        _filter_unmatched(customers, cities)
        .where(F.col("first_token") != "")
        .groupBy("first_token")
        .agg(F.count("*").alias("n_records"))
    )


def suggest_spellings(customers: DataFrame, cities: Measured) -> DataFrame:
    """Suggest the closest listed city within edit distance 2 of each unknown place.

    ``n_nearest`` is the number of cities tied at the minimum distance.
    """
    places = stage(count_unknown_places(customers, cities)).rows
    city_names = cities.rows.select(F.col("city_key").alias("name")).where(
        F.col("name") != ""
    )
    nearest = (
        fuzzy_join_within_two_edits(
            repartition_evenly(places.select("first_token")), "first_token", city_names
        )
        .groupBy("first_token", "distance")
        .agg(
            F.min("name").alias("city_key"),
            F.count_distinct("name").cast("int").alias("n_nearest"),
        )
        .groupBy("first_token")
        .agg(
            F.min_by(F.struct("city_key", "distance", "n_nearest"), "distance").alias(
                "nearest"
            )
        )
    )
    return (
        places.join(nearest, "first_token", "left")
        .select("first_token", "n_records", "nearest.*")
        .fillna({"n_nearest": 0})
    )


def cluster_spellings(customers: DataFrame, cities: Measured) -> DataFrame:
    """Cluster unknown places transitively by single edits, under their most frequent spelling."""
    places = stage(
        count_unknown_places(customers, cities).withColumn(
            "node", F.monotonically_increasing_id()
        )
    ).rows
    edges = build_one_edit_edges(
        repartition_evenly(places.select("node", F.col("first_token").alias("text")))
    )
    members = with_component_id(places, edges)
    canonical_spelling = F.min_by(
        "first_token", F.struct(-F.col("n_records"), "first_token")
    )
    clusters = stage(
        members.groupBy("component").agg(
            canonical_spelling.alias("group_token"),
            F.sum("n_records").alias("group_records"),
        )
    )
    return lookup_join(members, clusters, ["component"]).drop("component", "node")


def _filter_unmatched(customers: DataFrame, cities: Measured) -> DataFrame:
    return match_cities(customers, cities).where(F.col("match_kind") == "none")
