"""Upsert accepted messages into a table that holds the latest row per customer id."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.payloads import digest, to_json_omitting_nulls
from sortyard.operators.routing import accepted_messages, as_customer
from sortyard.operators.skew import last_per_key
from sortyard.operators.staging import Measured
from sortyard.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
from sortyard.sinks.merged_table import MaintenanceReport, MergedTable
from sortyard.streaming.running import CONTINUOUSLY, Trigger, start_foreach_batch

# sent_at and message_id identify a row's source message. Initial rows have nulls there, so any
# message supersedes them. started_as is a hash of the id's initial row, used for change detection.
_SCHEMA = f"{CUSTOMER_SCHEMA}, sent_at timestamp, message_id bigint, started_as binary"
_ORDER_COLUMNS = ("sent_at", "message_id")

_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class CurrentCustomers:
    """The customer table at ``path``. Last write wins by event time, not arrival order."""

    path: str

    def create(self, history_df: DataFrame) -> None:
        """Initialize the table with the latest row per id from the append-only ``history_df``."""
        latest_df = last_per_key(
            history_df.where(F.col("id") != ""), ["id"], ["inserted_at", "row_id"]
        )
        self._table.create(
            as_customer(latest_df).withColumn("started_as", _content_hash())
        )

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start upserting the accepted ``messages`` that have a non-empty id."""
        accepted_df = accepted_messages(messages, cities).where(F.col("id") != "")
        updates_df = as_customer(accepted_df, _ORDER_COLUMNS)
        return start_foreach_batch(
            updates_df, self._merge, self._table, checkpoint, trigger
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each customer with its source ``message_id`` and current upsert ``outcome``."""
        outcome = (
            F.when(F.isnull("started_as"), "inserted")
            .when(F.col("started_as") == _content_hash(), "unchanged")
            .otherwise("updated")
        )
        current_df = self._table.read(spark)
        return current_df.select(
            *CUSTOMER_COLUMNS, "message_id", outcome.alias("outcome")
        )

    def maintain(
        self, spark: SparkSession, retention_seconds: float | None = None
    ) -> MaintenanceReport:
        """Compact the table to one stored row per id, and expire superseded data."""
        return self._table.maintain(spark, retention_seconds)

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Return all rows in the table's data files, without merging them."""
        return self._table.stored_rows(spark).select(*CUSTOMER_COLUMNS, "message_id")

    @property
    def _table(self) -> MergedTable:
        return MergedTable(
            self.path, _SCHEMA, ["id"], _get_latest_records, _COMPACTION_THRESHOLD
        )

    def _merge(self, updates_df: DataFrame, batch_id: int) -> None:
        aligned_df = updates_df.withColumn("started_as", F.lit(None).cast("binary"))
        self._table.merge_batch(_get_latest_records(aligned_df), batch_id)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*_ORDER_COLUMNS, *CUSTOMER_COLUMNS)).alias("last")
    merged_df = rows.groupBy("id").agg(
        latest_record, F.max("started_as").alias("started_as")
    )
    return merged_df.select("last.*", "started_as")


def _content_hash() -> Column:
    return digest(to_json_omitting_nulls(*CUSTOMER_COLUMNS))
