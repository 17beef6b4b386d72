"""The sink interface and writer for the table job, and a Parquet-backed sink implementation."""

import logging
from dataclasses import dataclass
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.operators.staging import SPARK_EXCEPTIONS
from sortyard.schema import KEYED_CUSTOMER_SCHEMA, TABLES
from sortyard.sinks.folders import Folder

log = logging.getLogger(__name__)


class OnError(StrEnum):
    """How the job handles a failed request or batch."""

    STOP = "stop"
    CONTINUE = "continue"


@dataclass(frozen=True)
class Inserted:
    """Delivered and failed row counts for an insert."""

    n_delivered: int = 0
    n_failed: int = 0

    def __add__(self, other: "Inserted") -> "Inserted":
        return Inserted(
            self.n_delivered + other.n_delivered, self.n_failed + other.n_failed
        )


class TableSink(Protocol):
    """A sink that writes to the accepted table and the alert table."""

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Convert ``records_df`` into the rows to send, each with its ``target_table``."""

    def insert(
        self, table: str, prepared_df: DataFrame, part: str, on_error: OnError
    ) -> Inserted:
        """Write ``prepared_df``, unless insert ``part`` has already completed for this table."""

    def give_up(self, table: str, prepared_df: DataFrame, part: str) -> Inserted:
        """Report the rows of an insert as failed after it raised and will not be retried."""

    def has_output(self, spark: SparkSession) -> bool:
        """Return whether any insert has completed."""


class TableWriter:
    """Inserts accepted records and then alerts, tracking ``totals`` per table.

    With ``OnError.STOP`` a failure raises, and a retry reruns only the incomplete insert. With
    ``OnError.CONTINUE`` it is logged, and the other table and later batches are still written.
    """

    def __init__(self, sink: TableSink, on_error: OnError = OnError.STOP) -> None:
        self.tables = sink
        self.on_error = OnError(on_error)
        self.totals = dict.fromkeys(TABLES, Inserted())

    def insert(self, records_df: DataFrame, part: str) -> None:
        """Insert each record into its ``target_table``, using ``part`` as the idempotency key.

        The prepared records are cached so that they are computed only once for both tables.
        """
        prepared_df = self.tables.prepare(records_df).persist()
        try:
            for table in TABLES:
                counts = self._send(
                    table, prepared_df.where(F.col("target_table") == table), part
                )
                self.totals[table] += counts
                log.log(
                    logging.ERROR if counts.n_failed else logging.INFO,
                    "batch %s sent %d rows to %s; %d failed",
                    part,
                    counts.n_delivered,
                    table,
                    counts.n_failed,
                )
        finally:
            prepared_df.unpersist()

    def _send(self, table: str, prepared_df: DataFrame, part: str) -> Inserted:
        try:
            return self.tables.insert(table, prepared_df, part, self.on_error)
        except Exception:
            if self.on_error == OnError.STOP:
                raise
            log.exception("batch %s failed for %s", part, table)
        try:
            return self.tables.give_up(table, prepared_df, part)
        except SPARK_EXCEPTIONS:
            log.exception("the rows of batch %s for %s are lost uncounted", part, table)
            return Inserted()


@dataclass(frozen=True)
class ParquetTableSink:
    """Stores both tables as Parquet folders under ``path``. Inserts are atomic and exactly-once."""

    path: str

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Return the records unchanged, since each is stored as its own row."""
        return records_df

    def insert(
        self, table: str, prepared_df: DataFrame, part: str, on_error: OnError
    ) -> Inserted:
        """Append the records as one part. There are no per-request errors, so any failure raises."""
        return Inserted(
            self._folder(table).append(prepared_df.drop("target_table"), part)
        )

    def give_up(self, table: str, prepared_df: DataFrame, part: str) -> Inserted:
        """Count all the records as failed."""
        return Inserted(n_failed=prepared_df.count())

    def has_output(self, spark: SparkSession) -> bool:
        """Return whether any insert has completed."""
        return any(self._folder(table).has_output(spark) for table in TABLES)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the union of both tables, with a ``target_table`` column."""
        accepted_df, alerts_df = (
            self._folder(table)
            .read(spark, KEYED_CUSTOMER_SCHEMA)
            .withColumn("target_table", F.lit(table))
            for table in TABLES
        )
        return accepted_df.union(alerts_df)

    def _folder(self, table: str) -> Folder:
        return Folder(storage.join_path(self.path, table))
