"""Windowed streaming aggregations, using ``sent_at`` as the event time.

Each micro-batch upserts its updated windows into the table at ``path``. State is one row per
window, regardless of message volume. By default there is no watermark, so late messages are always
counted. Setting ``max_delay`` (such as ``"7 days"``) bounds the state, at the cost of dropping
messages that arrive after the watermark.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.payloads import payload_size
from sortyard.operators.routing import route_strict, route_total
from sortyard.operators.staging import Measured
from sortyard.schema import ROUTING_FIELDS
from sortyard.settings import session_defaults
from sortyard.sinks.merged_table import MergedTable
from sortyard.streaming.running import (
    CONTINUOUSLY,
    ROCKSDB_STATE_CONFIG,
    Trigger,
    start_foreach_batch,
)
from sortyard.streaming.table_routing import BATCH_SECONDS


@dataclass(frozen=True)
class RouteCounts:
    """Accepted and alert record counts under the total policy, per ``window_seconds`` window."""

    path: str
    window_seconds: int = BATCH_SECONDS
    max_delay: str | None = None

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start counting accepted and alert records in the ``messages`` stream."""
        routed_df = _with_optional_watermark(
            route_total(messages, cities, ["location"]), self.max_delay
        )
        counts_df = routed_df.groupBy(
            F.window("sent_at", f"{self.window_seconds} seconds")
        ).agg(
            F.count_if(F.col("route") == "accepted").alias("n_accepted"),
            F.count_if(F.col("route") == "alert").alias("n_alert"),
        )
        return _start_upsert_stream(counts_df, self._table, checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty window."""
        return self._table.read(spark)

    @property
    def _table(self) -> MergedTable:
        schema = "window_start timestamp, n_accepted bigint, n_alert bigint"
        return MergedTable.keyed(self.path, schema, ["window_start"])


@dataclass(frozen=True)
class RejectionRate:
    """Rejection rate under the strict policy, over one-hour windows sliding every 15 minutes.

    A window is a surge if it has at least ``surge_messages`` messages and most are rejected.
    """

    path: str
    surge_messages: int = 20
    max_delay: str | None = None

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start counting total, alert and dropped messages in the ``messages`` stream."""
        routed_df = _with_optional_watermark(
            route_strict(messages, cities, ROUTING_FIELDS), self.max_delay
        )
        counts_df = routed_df.groupBy(F.window("sent_at", "1 hour", "15 minutes")).agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("route") == "alert").alias("n_alert"),
            F.count_if(F.col("route") == "dropped").alias("n_dropped"),
        )
        return _start_upsert_stream(counts_df, self._table, checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty window, with the rejected ``share`` and ``is_surge``."""
        n_messages = F.col("n_messages")
        n_rejected = F.col("n_alert") + F.col("n_dropped")
        is_surge = (n_messages >= self.surge_messages) & (2 * n_rejected > n_messages)
        counts_df = self._table.read(spark)
        return counts_df.withColumns(
            {"share": n_rejected / n_messages, "is_surge": is_surge}
        )

    @property
    def _table(self) -> MergedTable:
        schema = "window_start timestamp, n_messages bigint, n_alert bigint, n_dropped bigint"
        return MergedTable.keyed(self.path, schema, ["window_start"])


@dataclass(frozen=True)
class ProducerSessions:
    """Publishing sessions per producer. A session ends after over ``gap_seconds`` of inactivity.

    The stream aggregates tumbling windows of ``gap_seconds``, which cannot span two sessions, and
    ``read`` merges them into sessions. Unlike a session window, this avoids the skew of shuffling
    all of a high-volume producer's messages to one task.
    """

    path: str
    gap_seconds: int = 60
    max_delay: str | None = None

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start aggregating producer activity in the ``messages`` stream."""
        activity_df = (
            _with_optional_watermark(messages, self.max_delay)
            .groupBy("producer", F.window("sent_at", f"{self.gap_seconds} seconds"))
            .agg(
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                F.count("*").alias("n_messages"),
                F.sum(payload_size()).alias("n_bytes"),
            )
        )
        with session_defaults(messages.sparkSession, ROCKSDB_STATE_CONFIG):
            return _start_upsert_stream(activity_df, self._table, checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per session, with its start and end times and message and byte counts."""
        window_spec = Window.partitionBy("producer").orderBy("started_at")
        gap_micros = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(window_spec)
        )
        return (
            self._table.read(spark)
            .withColumn("starts_run", gap_micros > self.gap_seconds * 1_000_000)
            .withColumn("run_no", F.count_if("starts_run").over(window_spec))
            .groupBy("producer", "run_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_messages").alias("n_messages"),
                F.sum("n_bytes").alias("n_bytes"),
            )
            .drop("run_no")
        )

    @property
    def _table(self) -> MergedTable:
        schema = (
            "producer string, window_start timestamp, started_at timestamp, ended_at timestamp, "
            "n_messages bigint, n_bytes bigint"
        )
        return MergedTable.keyed(self.path, schema, ["producer", "window_start"])


def _with_optional_watermark(df: DataFrame, max_delay: str | None) -> DataFrame:
    return df if max_delay is None else df.withWatermark("sent_at", max_delay)


def _start_upsert_stream(
    windowed_df: DataFrame, table: MergedTable, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    updates_df = windowed_df.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    return start_foreach_batch(
        updates_df, table.merge_batch, table, checkpoint, trigger
    )
