"""Revalidate stored customers when the city list changes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.operators.cities import match_cities
from sortyard.operators.routing import apply_total_policy
from sortyard.operators.staging import Measured, observe
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE, CUSTOMER_SCHEMA
from sortyard.sinks.folders import PART_COLUMN, Folder, format_part_name

log = logging.getLogger(__name__)

_SCHEMA = (
    f"row_id bigint, inserted_at timestamp, {CUSTOMER_SCHEMA}, target_table string"
)


@dataclass(frozen=True)
class VersionedTables:
    """The accepted and alert tables, versioned together under ``path``.

    Each version holds a full snapshot of the accepted table plus any new alerts. One atomic rename
    commits both, so an interrupted run changes nothing and every row is in exactly one table.
    """

    path: str

    def create(self, initial_rows: DataFrame) -> None:
        """Write the first version, with ``initial_rows`` accepted and no alerts, if it is absent."""
        self._folder.append(
            initial_rows.withColumn("target_table", F.lit(ACCEPTED_TABLE)),
            format_part_name(0),
        )

    def revalidate(self, spark: SparkSession, cities: Measured) -> int:
        """Move accepted rows whose country no longer matches to alerts, and return the count."""
        accepted = self.accepted(spark)
        candidates = accepted.withColumnRenamed("country", "location").drop(
            "target_table"
        )
        routed = apply_total_policy(match_cities(candidates, cities)).select(
            *accepted.columns
        )
        version = format_part_name(len(self._folder.parts(spark)))
        alert_count = F.count_if(F.col("target_table") == ALERT_TABLE)
        metrics = observe(
            routed, lambda df: self._folder.append(df, version), n_moved=alert_count
        )
        n_moved = metrics["n_moved"] or 0
        log.info("moved %d rows to %s", n_moved, ALERT_TABLE)
        return n_moved

    def accepted(self, spark: SparkSession) -> DataFrame:
        """Read the latest version of the accepted table."""
        latest = self._folder.read_parts(spark, _SCHEMA, self._folder.parts(spark)[-1:])
        return latest.where(F.col("target_table") == ACCEPTED_TABLE).drop(PART_COLUMN)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Read the alerts from all versions."""
        return self._folder.read(spark, _SCHEMA).where(
            F.col("target_table") == ALERT_TABLE
        )

    @property
    def _folder(self) -> Folder:
        return Folder(self.path, partition_by=["target_table"])
