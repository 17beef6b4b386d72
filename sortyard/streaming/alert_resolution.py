"""Match each missing-location alert to the same customer's next accepted message."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard import storage
from sortyard.functions.times import DAY_SECONDS
from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.routing import route_strict
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured, stage
from sortyard.schema import ROUTING_FIELDS
from sortyard.sinks.merged_table import MergedTable
from sortyard.streaming.event_log import append_batch_to_log
from sortyard.streaming.running import CONTINUOUSLY, Trigger, start_foreach_batch

_SCHEMA = (
    "message_id bigint, id string, sent_at timestamp, "
    "resolved_by bigint, resolved_at timestamp, country string"
)


@dataclass(frozen=True)
class AlertResolutionTable:
    """A table under ``path`` with one row per alert, open or resolved within ``within_days`` days.

    An alert and its resolving message may arrive out of order and arbitrarily late, so each
    micro-batch recomputes and upserts the alerts that its messages could affect.
    """

    path: str
    within_days: int = 1

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start a streaming query that tracks the alerts in ``messages``."""
        is_alert = F.col("reason") == "no_location"
        events = (
            route_strict(messages, cities, ROUTING_FIELDS)
            .where((F.col("id") != "") & (is_alert | (F.col("reason") == "ok")))
            .select(
                "id", "sent_at", "message_id", is_alert.alias("is_alert"), "country"
            )
        )
        return start_foreach_batch(
            events, self._update, self._table, checkpoint, trigger
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all alerts so far. The resolution columns are null for open alerts."""
        return self._table.read(spark)

    @property
    def _table(self) -> MergedTable:
        return MergedTable.keyed(
            storage.join_path(self.path, "alerts"), _SCHEMA, ["message_id"]
        )

    def _update(self, events: DataFrame, batch_no: int) -> None:
        if self._table.has_batch(events.sparkSession, batch_no):
            return
        logged = append_batch_to_log(
            storage.join_path(self.path, "events"), events, batch_no, self.within_days
        )
        if batch_no == 0:
            alerts = self._pair(logged.fresh)
        else:
            related_events = logged.fresh.unionByName(
                _filter_to_customers_in(logged.earlier, logged.fresh)
            )
            # Only upsert alerts on these dates; others may be missing part of their resolution window.
            lookback_days = F.explode(
                F.sequence(F.lit(0), F.lit(self.within_days))
            ).alias("days")
            affected_dates = logged.fresh.select(
                "id", "sent_date", lookback_days
            ).select("id", F.date_sub("sent_date", "days").alias("sent_date"))
            alerts = stage(self._pair(related_events)).rows
            alerts = lookup_join(
                alerts,
                stage(affected_dates.distinct()),
                ["id", "sent_date"],
                "left_semi",
            )
        self._table.merge_batch(alerts.drop("sent_date"), batch_no)

    def _pair(self, events: DataFrame) -> DataFrame:
        candidate_events = _filter_to_customers_in(events, events.where("is_alert"))
        accepted = F.when(
            ~F.col("is_alert"), F.struct("sent_at", "message_id", "country")
        )
        # Alerts sort last on timestamp ties, so only strictly later messages can resolve them.
        ordered = OrderedGroups.by_size(
            candidate_events, ["id"], ["sent_at", "is_alert", "message_id"]
        )
        alerts = ordered.with_following(next=(F.min, accepted)).rows.where("is_alert")
        elapsed_micros = F.unix_micros("next.sent_at") - F.unix_micros("sent_at")
        resolution = F.when(
            elapsed_micros <= self.within_days * DAY_SECONDS * 1_000_000, F.col("next")
        )
        return alerts.select(
            "message_id",
            "id",
            "sent_at",
            "sent_date",
            resolution["message_id"].alias("resolved_by"),
            resolution["sent_at"].alias("resolved_at"),
            resolution["country"].alias("country"),
        )


def _filter_to_customers_in(events: DataFrame, reference_df: DataFrame) -> DataFrame:
    return lookup_join(
        events, stage(reference_df.select("id").distinct()), ["id"], "left_semi"
    )
