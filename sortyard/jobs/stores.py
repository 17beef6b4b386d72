"""Reconcile and backfill the output of earlier runs after the source messages have expired."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.jobs.archive import decode_envelopes
from sortyard.operators.parsing import parse_messages
from sortyard.operators.staging import empty_dataframe, stage
from sortyard.schema import ACCEPTED_TABLE, CUSTOMER_COLUMNS, KEYED_CUSTOMER_SCHEMA
from sortyard.sinks.folders import Sink
from sortyard.sinks.tables import Inserted, TableWriter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The number of corrupt lines quarantined, and the insert result for the missing rows."""

    n_quarantined: int
    sent: Inserted


def parse_accepted_lines(lines: DataFrame) -> DataFrame:
    """Parse lines from the accepted folder, adding ``payload``, ``status`` and customer columns."""
    payload = F.col("raw_line").cast("binary")
    return parse_messages(lines.withColumn("payload", payload), CUSTOMER_COLUMNS)


def reconcile_dual_writes(
    accepted_lines: DataFrame, alert_lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the records whose counts differ between a route's entire folder and entire topic.

    No transaction spans the two, so either may have lost or duplicated a batch. ``messages`` has
    the ``sink`` and ``payload`` of both topics. Accepted customers are compared by column values,
    ignoring JSON formatting, and alerts by their original ``payload``. Unparseable records are
    flagged ``is_damaged`` and keep their raw content in ``payload``.
    """
    accepted = parse_messages(messages.where("sink = 'usa_topic'"), CUSTOMER_COLUMNS)
    alerts = messages.where("sink = 'alerts_topic'").selectExpr(
        "true AS is_intact", "payload"
    )
    envelopes = decode_envelopes(alert_lines).selectExpr(
        "is_intact", "if(is_intact, payload, binary(raw_line)) AS payload"
    )
    folder_rows = _union_for_comparison(parse_accepted_lines(accepted_lines), envelopes)
    topic_rows = _union_for_comparison(accepted, alerts)
    counts = _count_rows_per_side(folder_rows, topic_rows, "n_in_folder", "n_in_topic")
    return counts.where("n_in_folder != n_in_topic")


def backfill_table(
    lines: DataFrame,
    stored: DataFrame,
    writer: TableWriter,
    quarantine: Sink,
    run_name: str,
) -> BackfillResult:
    """Insert each distinct customer in the accepted folder's ``lines`` missing from ``stored``.

    Customers are matched on all columns with null-safe equality. Lines that are not a single JSON
    object are written to ``quarantine``. Reruns with the same ``run_name`` are idempotent.
    """
    part_name = f"backfill-{run_name}"
    is_valid = F.col("status") == "parsed"
    parsed = stage(
        parse_accepted_lines(lines).select(
            "status",
            *CUSTOMER_COLUMNS,
            F.when(~is_valid, F.struct(*lines.columns)).alias("line"),
        )
    ).rows
    n_quarantined = quarantine.append(
        parsed.where(~is_valid).select("line.*"), part_name
    )
    archived, existing = (
        df.select(*CUSTOMER_COLUMNS) for df in (parsed.where(is_valid), stored)
    )
    missing = _count_rows_per_side(archived, existing, "n_archived", "n_held").where(
        "n_held = 0"
    )
    # The folder does not record each line's source message, so backfilled rows have a null key.
    keyed = empty_dataframe(lines.sparkSession, KEYED_CUSTOMER_SCHEMA).unionByName(
        missing.select(*CUSTOMER_COLUMNS), allowMissingColumns=True
    )
    writer.insert(keyed.withColumn("target_table", F.lit(ACCEPTED_TABLE)), part_name)
    log.info("quarantined %d damaged lines", n_quarantined)
    return BackfillResult(n_quarantined, writer.totals[ACCEPTED_TABLE])


def _union_for_comparison(accepted: DataFrame, alerts: DataFrame) -> DataFrame:
    accepted_rows = accepted.selectExpr(
        "'accepted' AS route",
        "status != 'parsed' AS is_damaged",
        *CUSTOMER_COLUMNS,
        "if(status = 'parsed', NULL, payload) AS payload",
    )
    alert_rows = alerts.selectExpr(
        "'alert' AS route", "NOT is_intact AS is_damaged", "payload"
    )
    return accepted_rows.unionByName(alert_rows, allowMissingColumns=True)


def _count_rows_per_side(
    left: DataFrame, right: DataFrame, left_alias: str, right_alias: str
) -> DataFrame:
    """Count each distinct row per side. Unlike a join, this aggregates hot keys map-side."""
    is_left = F.col("is_left")
    combined = left.withColumn("is_left", F.lit(True)).union(
        right.withColumn("is_left", F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if(is_left).alias(left_alias), F.count_if(~is_left).alias(right_alias)
    )
