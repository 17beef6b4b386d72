"""Side outputs that supplement the two routing jobs. Each appends with exactly-once semantics."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.times import utc_date
from sortyard.operators.cities import match_cities
from sortyard.operators.parsing import parse_messages
from sortyard.operators.routing import (
    accepted_messages,
    as_customer,
    dropped_messages,
    apply_strict_policy,
)
from sortyard.operators.staging import Measured
from sortyard.schema import (
    CUSTOMER_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    POSITION_SCHEMA,
    ROUTING_FIELDS,
)
from sortyard.sinks.folders import Folder
from sortyard.streaming.running import CONTINUOUSLY, Trigger, start_append_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """Stores messages dropped by the strict policy at ``path``, along with the drop reason."""

    path: str

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start quarantining dropped messages from the ``messages`` stream."""
        dropped_df = dropped_messages(messages, cities, ROUTING_FIELDS)
        output_df = dropped_df.select(
            *MESSAGE_POSITION_COLUMNS, "reason", *ROUTING_FIELDS, "payload"
        )
        return start_append_stream(output_df, Folder(self.path), checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each message's position, ``reason``, id, location and raw payload."""
        schema = f"{POSITION_SCHEMA}, reason string, id string, location string, payload binary"
        return Folder(self.path).read(spark, schema)

    def release(self, spark: SparkSession, cities: Measured, sink: Folder) -> int:
        """Append quarantined customers that ``cities`` now accepts to ``sink``; return the count.

        Use this after extending the city list to recover dropped messages without replaying the
        topic. Messages already in ``sink`` are skipped.
        """
        existing_df = sink.read(spark, "message_id bigint")
        accepted_df = accepted_messages(
            self.read(spark).select("message_id", "payload"), cities
        )
        new_df = as_customer(accepted_df, ["message_id"]).join(
            existing_df, "message_id", "left_anti"
        )
        n_released = sink.append(new_df)
        log.info("released %d messages to %s", n_released, sink)
        return n_released


@dataclass(frozen=True)
class DailyCustomerTable:
    """A Parquet table of accepted customers at ``path``, partitioned by ``sent_date``."""

    path: str

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start writing accepted messages, including late ones, to their event-date partitions."""
        accepted_df = accepted_messages(messages, cities).withColumn(
            "sent_date", utc_date("sent_at")
        )
        customers_df = as_customer(accepted_df, ["message_id", "sent_date"])
        return start_append_stream(customers_df, self._folder, checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the rows from all committed batches."""
        df = self._folder.read(
            spark, f"message_id bigint, {CUSTOMER_SCHEMA}, sent_date date"
        )
        return as_customer(df, ["message_id", "sent_date"])

    @property
    def _folder(self) -> Folder:
        return Folder(self.path, partition_by=["sent_date"])


@dataclass(frozen=True)
class CityListCutover:
    """Writes routing decisions to ``path``, using the ``revised`` city list from ``switch_at`` on.

    The list version is chosen by event time (``sent_at``), so arrival time does not affect routing.
    """

    path: str
    revised: Measured
    switch_at: datetime

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start routing the ``messages`` stream, with ``cities`` as the current city list."""
        versioned_cities = Measured(
            cities.rows.withColumn("is_revised", F.lit(False)).union(
                self.revised.rows.withColumn("is_revised", F.lit(True))
            ),
            cities.n_rows + self.revised.n_rows,
            cities.n_bytes + self.revised.n_bytes,
        )
        parsed_df = parse_messages(messages, ROUTING_FIELDS)
        flagged_df = parsed_df.withColumn(
            "is_revised", F.col("sent_at") >= self.switch_at
        )
        routed_df = apply_strict_policy(
            match_cities(flagged_df, versioned_cities, within=["is_revised"])
        ).select(
            "message_id",
            F.when(F.col("is_revised"), "revised")
            .otherwise("current")
            .alias("edition"),
            "route",
            "reason",
        )
        return start_append_stream(routed_df, Folder(self.path), checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each message's ``route``, ``reason`` and city list version (``edition``)."""
        schema = "message_id bigint, edition string, route string, reason string"
        return Folder(self.path).read(spark, schema)
