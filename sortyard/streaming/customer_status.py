"""Track each customer's latest routing outcome and failures since their last accepted message."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.operators.routing import route_strict
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured, stage
from sortyard.schema import ROUTING_FIELDS
from sortyard.sinks.merged_table import MergedTable
from sortyard.streaming.running import CONTINUOUSLY, Trigger, start_foreach_batch

# A message's routing outcome. A struct of these columns sorts messages by send time.
_OUTCOME_COLUMNS = ("sent_at", "message_id", "route", "reason")
_SCHEMA = (
    "id string, sent_at timestamp, message_id bigint, route string, reason string, "
    "n_messages bigint"
)


@dataclass(frozen=True)
class CustomerStatusTable:
    """A table at ``path`` with each customer's last accepted message and subsequent failures.

    A late-arriving accepted message can fall anywhere among those failures, so each is stored as a
    separate row. Their number is unbounded, so they are kept in a table rather than the state store.
    """

    path: str

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start a streaming query that updates customer status from ``messages``."""
        outcomes = (
            route_strict(messages, cities, ROUTING_FIELDS)
            .where(F.col("id") != "")
            .selectExpr("id", *_OUTCOME_COLUMNS, "1L AS n_messages")
        )
        return start_foreach_batch(
            outcomes, self._merge, self._table, checkpoint, trigger
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per customer, as of the last completed micro-batch."""
        is_accepted = F.col("route") == "accepted"
        latest = F.max(F.struct(*_OUTCOME_COLUMNS))
        by_customer = self._table.read(spark).groupBy("id")
        return by_customer.agg(
            F.sum("n_messages").alias("n_messages"),
            latest["route"].alias("last_route"),
            latest["reason"].alias("last_reason"),
            F.max(F.when(is_accepted, F.col("sent_at"))).alias("last_accepted_at"),
            F.count_if(~is_accepted).alias("n_failed_since"),
        )

    @property
    def _table(self) -> MergedTable:
        return MergedTable(self.path, _SCHEMA, ["id"], _compact_outcomes)

    def _merge(self, outcomes: DataFrame, batch_no: int) -> None:
        self._table.merge_batch(_compact_outcomes(outcomes), batch_no)


def _compact_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge all rows before a customer's last accepted message into it, summing ``n_messages``."""
    rows = stage(outcomes).rows.select(
        "id", F.struct(*_OUTCOME_COLUMNS).alias("outcome"), "n_messages"
    )
    is_accepted = F.col("outcome.route") == "accepted"
    latest = F.max("outcome").alias("last")
    message_count = F.sum("n_messages").alias("n_messages")
    last_accepted = stage(
        rows.where(is_accepted).groupBy("id").agg(latest, message_count)
    )
    failures = lookup_join(
        rows.where(~is_accepted), last_accepted.select("id", "last"), ["id"]
    )
    return (
        failures.select("id", F.greatest("outcome", "last").alias("last"), "n_messages")
        .union(last_accepted.rows)
        .select("id", "last.*", "n_messages")
        .groupBy("id", *_OUTCOME_COLUMNS)
        .agg(message_count)
    )
