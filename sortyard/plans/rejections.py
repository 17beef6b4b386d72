"""Queries that analyse rejected messages."""

from pyspark.sql import DataFrame, SparkSession

from sortyard.jobs import rejections
from sortyard.sources.tables import DataFolder


def policy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by their outcome under the strict and total policies to show where they differ."""
    data = DataFolder(spark, data_dir)
    return rejections.compare_policies(data.messages, data.load_cities())


def rejection_reasons_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by day, producer and rejection reason."""
    data = DataFolder(spark, data_dir)
    return rejections.count_rejections_by_producer(data.messages, data.load_cities())


def top_unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unmatched locations by number of rejected messages."""
    data = DataFolder(spark, data_dir)
    return rejections.rank_unknown_places(data.messages, data.load_cities())


def city_list_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the affected messages for each city that the revised list adds or removes."""
    data = DataFolder(spark, data_dir)
    current_cities = data.load_cities()
    revised_cities = data.load_cities("city_lines_revised")
    return rejections.compute_city_list_impact(
        data.messages, current_cities, revised_cities
    )


def doubtful_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the revised list that are probably not cities and count the messages they accept."""
    data = DataFolder(spark, data_dir)
    table_name = "city_lines_revised"
    return rejections.find_suspect_city_keys(
        data.messages, data.load_cities(table_name), data[table_name]
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per route: null, empty, padded and distinct counts, and maximum length."""
    data = DataFolder(spark, data_dir)
    return rejections.profile_fields(data.messages, data.load_cities())


def sample_rejections_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 rejected messages per reason."""
    data = DataFolder(spark, data_dir)
    return rejections.sample_rejections(data.messages, data.load_cities())
