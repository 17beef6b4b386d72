"""Load the city list and match locations against it."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.delimited import split_cells
from sortyard.functions.text import first_token, is_missing, normalise
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import (
    SPARK_EXCEPTIONS,
    Measured,
    empty_dataframe,
    stage,
)

log = logging.getLogger(__name__)

# City list file format: the delimiter and the columns, in order.
SEPARATOR = "|"
CITY_COLUMNS = ("city_key", "state_code", "state_name", "county", "city_alias")

# Cities that are treated as listed even if they are absent from the city list.
DEFAULT_CITY_KEYS = ("WASHINGTON",)

_MATCH_KIND_EXPR = """
    CASE WHEN _missing THEN 'missing'
         WHEN _whole_listed THEN 'whole'
         WHEN _token_listed THEN 'first_token'
         ELSE 'none' END AS match_kind"""
_MATCHED_KEY_EXPR = """
    CASE WHEN _missing THEN NULL
         WHEN _whole_listed THEN _whole
         WHEN _token_listed THEN first_token END AS city_key"""


class CityListReadError(OSError):
    """The city list could not be read."""


def parse_city_lines(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-empty ``raw_line`` into normalised columns. A header is treated as data."""
    city_cols = [
        normalise(F.get("cells", index)).alias(name)
        for index, name in enumerate(CITY_COLUMNS)
    ]
    return (
        lines_df.where("raw_line != ''")
        .withColumn("cells", split_cells(F.col("raw_line"), SEPARATOR))
        .select(*keep, *city_cols)
    )


def distinct_city_keys(
    lines_df: DataFrame, always_listed: Sequence[str] = DEFAULT_CITY_KEYS
) -> DataFrame:
    """Return each distinct ``city_key`` with its source line count, ``n_lines``."""
    first_cell = F.get(split_cells(F.col("raw_line"), SEPARATOR), 0)
    listed_df = (
        lines_df.where("raw_line != ''")
        .select(first_cell, F.lit(1))
        .toDF("name", "n_lines")
    )
    default_names = F.lit(list(always_listed)).cast("array<string>")
    defaults_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(default_names), F.lit(0)
    )
    return (
        listed_df.union(defaults_df)
        .groupBy(normalise("name"))
        .sum()
        .toDF("city_key", "n_lines")
    )


def load_cities(
    spark: SparkSession,
    read_lines: Callable[[], DataFrame],
    always_listed: Sequence[str] = DEFAULT_CITY_KEYS,
    *,
    required: bool = True,
) -> Measured:
    """Snapshot the city keys and log their count. Later edits to the list do not affect the result.

    Raises :class:`CityListReadError` if the list cannot be read, because routing without it rejects
    every customer. If ``required`` is false, logs the error and returns no keys at all instead.
    """
    try:
        cities = stage(distinct_city_keys(read_lines(), always_listed))
    except SPARK_EXCEPTIONS as error:
        if required:
            raise CityListReadError("the city list could not be read") from error
        log.error(
            "the city list could not be read, so no location will match: %s", error
        )
        return Measured(empty_dataframe(spark, "city_key string, n_lines bigint"), 0, 0)
    log.info("loaded %d city keys", cities.n_rows)
    return cities


def match_cities(
    df: DataFrame,
    cities: Measured,
    column: str = "location",
    within: Sequence[str] = (),
) -> DataFrame:
    """Match ``column`` against the city list, by its full value or the text before its first comma.

    Adds ``first_token``, ``match_kind`` (``missing``, ``whole``, ``first_token`` or ``none``) and
    ``city_key``, which is null unless the location matches. The ``within`` columns are additional
    join keys. Uses two equi-joins, since a single join with an OR condition would compare every
    row with every key.
    """
    location = F.col(column)
    matched_df = df.withColumn("_whole", normalise(location)).withColumn(
        "first_token",
        F.when(location.contains(","), first_token(location)).otherwise(
            F.col("_whole")
        ),
    )
    for join_key, flag_col in (
        ("_whole", "_whole_listed"),
        ("first_token", "_token_listed"),
    ):
        lookup = cities.select(
            *within, F.expr(f"city_key AS {join_key}"), F.expr(f"true AS {flag_col}")
        )
        matched_df = lookup_join(matched_df, lookup, [*within, join_key])
    return matched_df.withColumn("_missing", is_missing(location)).select(
        *df.columns, "first_token", F.expr(_MATCH_KIND_EXPR), F.expr(_MATCHED_KEY_EXPR)
    )
