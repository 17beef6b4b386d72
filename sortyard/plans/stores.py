"""Queries on the data that previous runs wrote to the table, folders and output topics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.jobs import stores
from sortyard.jobs.erasure import CustomerStores
from sortyard.schema import CUSTOMER_COLUMNS
from sortyard.sinks.folders import Folder
from sortyard.sinks.rest_tables import RestTables
from sortyard.sinks.tables import TableWriter
from sortyard.sources.tables import DataFolder
from sortyard.storage import create_scratch_folder


def compare_twin_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each route's folder and topic sinks; return the records whose counts differ."""
    data = DataFolder(spark, data_dir)
    archives = data["accepted_archive"], data["alert_archive"]
    return stores.reconcile_dual_writes(*archives, data["routed_messages"])


def backfill_table_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table with missing customers from the accepted folder; return the records sent."""
    data = DataFolder(spark, data_dir)
    tables = RestTables.recorder(create_scratch_folder(spark, "requests"))
    archive_lines = data["accepted_archive"]
    stored_customers = data["stored_customers"]
    quarantine = Folder(create_scratch_folder(spark, "damaged-lines"))
    stores.backfill_table(
        archive_lines, stored_customers, TableWriter(tables), quarantine, "query"
    )
    return tables.journal.delivered_records(spark).drop("target_table")


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate customer deletions from the source to all three stores; return the remaining rows."""
    data = DataFolder(spark, data_dir)
    customer_stores = CustomerStores(create_scratch_folder(spark, "stores"))
    customer_stores.create(
        data["stored_customers"], data["accepted_archive"], data["alert_archive"]
    )
    customer_stores.erase_deleted(data["customer_records"])
    id_column_mapping = {"row_id": "entry_id", "line_id": "entry_id"}
    store_dfs = [
        df.withColumnsRenamed(id_column_mapping).withColumn("store_name", F.lit(name))
        for name, df in customer_stores.read(spark).items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), store_dfs
    )
    return combined.select("store_name", "entry_id", *CUSTOMER_COLUMNS, "raw_line")
