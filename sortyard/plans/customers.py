"""Queries for customer cleaning, reconciliation and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from sortyard.jobs import customers, identity, linkage
from sortyard.jobs.revalidation import VersionedTables
from sortyard.operators.routing import as_customer
from sortyard.sources.tables import DataFolder
from sortyard.storage import join_path, create_scratch_folder


def clean_customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the customer table into clean and quarantined rows and return all typed values."""
    output_dir = create_scratch_folder(spark, "typed-customers")
    records_df = DataFolder(spark, data_dir)["customer_records"]
    return customers.clean_types(
        records_df, join_path(output_dir, "clean"), join_path(output_dir, "quarantine")
    )


def dedupe_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the accepted table without the duplicates inserted by restarts and return it."""
    path = join_path(create_scratch_folder(spark, "deduplicated"), "customers")
    deduplicated_df, _ = customers.deduplicate_customers(
        DataFolder(spark, data_dir)["stored_customers"], path
    )
    return deduplicated_df


def revalidate_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move customers rejected by the revised city list to alerts and return both tables."""
    data = DataFolder(spark, data_dir)
    tables = VersionedTables(create_scratch_folder(spark, "tables"))
    tables.create(data["stored_customers"])
    tables.revalidate(spark, data.load_cities("city_lines_revised"))
    combined_df = tables.accepted(spark).unionByName(tables.alerts(spark))
    return as_customer(combined_df, ["row_id", "target_table", "inserted_at"])


def reconcile_source_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that are missing, stale, ineligible or orphaned in the accepted table."""
    data = DataFolder(spark, data_dir)
    source_df = data["customer_records"]
    stored_df = data["stored_customers"]
    return customers.reconcile(source_df, stored_df, data.load_cities())


def conflicting_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs that appear on the topic with more than one name."""
    return customers.find_ids_with_multiple_names(DataFolder(spark, data_dir).messages)


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city history with validity intervals (SCD type 2)."""
    data = DataFolder(spark, data_dir)
    return customers.build_location_history(data.messages, data.load_cities())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into connected components by shared ID or email."""
    return identity.resolve_identities(DataFolder(spark, data_dir)["customer_records"])


def link_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored record pairs that are likely the same person despite differing ID and email."""
    return linkage.similar_customers(DataFolder(spark, data_dir)["customer_records"])
