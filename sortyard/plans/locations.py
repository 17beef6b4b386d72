"""Queries on the city list and customer locations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.jobs import locations
from sortyard.jobs.domestic_model import DomesticModel
from sortyard.operators.cities import match_cities
from sortyard.sources.tables import DataFolder
from sortyard.storage import join_path, create_scratch_folder

TRAIN_UNTIL = datetime(2025, 3, 24, tzinfo=UTC)


def city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised city names with line counts, or no rows if the list is unreadable."""
    return DataFolder(spark, data_dir).load_cities(required=False).rows


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer's location against the city list and return the match type."""
    data = DataFolder(spark, data_dir)
    matched_df = match_cities(data["customer_records"], data.load_cities())
    return matched_df.select("record_id", "first_token", "match_kind", "city_key")


def match_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched customers whose location is a known city alias."""
    data = DataFolder(spark, data_dir)
    customers_df = data["customer_records"]
    cities = data.load_cities()
    return locations.recover_by_alias(customers_df, cities, data["city_lines"])


def find_city_in_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched customers whose location contains a known city, e.g. after a street."""
    data = DataFolder(spark, data_dir)
    return locations.find_listed_city(data["customer_records"], data.load_cities())


def resolve_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched customer's state, or the reason it could not be resolved."""
    return _resolve_states(spark, data_dir).select(
        "record_id", "city_key", "status", "state_code"
    )


def customers_by_state_and_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched customers by city, by state and overall."""
    return locations.count_by_state_and_city(_resolve_states(spark, data_dir))


def suggest_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known city within two edits for each unmatched place name."""
    data = DataFolder(spark, data_dir)
    return locations.suggest_spellings(data["customer_records"], data.load_cities())


def location_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of unmatched place names so that each needs only one review."""
    data = DataFolder(spark, data_dir)
    return locations.cluster_spellings(data["customer_records"], data.load_cities())


def learn_domestic_locations(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train and save a model on reviews before ``train_until``, then score the later reviews."""
    data = DataFolder(spark, data_dir)
    reviews_df = data["location_reviews"]
    is_training = F.col("reviewed_at") < train_until
    model_path = join_path(create_scratch_folder(spark, "domestic"), "model")
    model = DomesticModel.train(
        reviews_df.where(is_training), data["city_lines"], model_path
    )
    scored_df = model.score(reviews_df.where(~is_training))
    return scored_df.select("review_id", "is_domestic", "score", "predicted")


def _resolve_states(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    customers_df = data["customer_records"]
    cities = data.load_cities()
    return locations.resolve_states(customers_df, cities, data["city_lines"])
