"""Publish customers to the raw topic from CSV exports or a table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.payloads import to_json_keeping_nulls
from sortyard.operators.csv_records import CsvContent
from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.staging import stage
from sortyard.schema import FIELDS
from sortyard.sinks.folders import Sink
from sortyard.sources.exports import ExportCatalogue, discover_exports
from sortyard.sources.text_files import TextFiles
from sortyard.sources.topics import Topic
from sortyard.storage import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Published and rejected message counts, and the ``export_id`` of each unreadable export."""

    n_published: int
    n_refused: int
    n_unreadable: int
    unreadable: DataFrame


def ingest_csv(
    spark: SparkSession,
    source: TextFiles,
    fallback: TextFiles | None,
    topic: Topic,
    beside: Sequence[str] = (),
    set_aside: Sink | None = None,
) -> IngestReport:
    """Publish the CSV files in ``source`` to ``topic``, using ``fallback`` for unreadable ones."""
    return publish_exports(
        discover_exports(spark, source, fallback), topic, beside, set_aside
    )


def publish_exports(
    exports: ExportCatalogue,
    topic: Topic,
    beside: Sequence[str] = (),
    set_aside: Sink | None = None,
) -> IngestReport:
    """Publish the records of each export's selected file, and report exports with no readable file.

    ``beside`` lists passthrough columns (``file_id``, ``line_no``) to keep with each message.
    Messages the topic rejects are written with their ``error`` to the quarantine sink
    ``set_aside``. Without that sink, any rejection fails the job.
    """
    has_no_file = F.isnull("file_id")
    selections = stage(
        exports.choices().select("export_id", "file_id"),
        n_unreadable=F.count_if(has_no_file),
        example=F.min(F.when(has_no_file, F.col("export_id"))),
    )
    n_unreadable = selections.metrics["n_unreadable"] or 0
    if n_unreadable:
        log.error(
            "%d exports have no readable file, such as %s",
            n_unreadable,
            selections.metrics["example"],
        )
    with scratch_scope():
        messages = exports.read(selections.rows.where(~has_no_file)).messages(*beside)
        if set_aside is None:
            counts = _publish(messages, topic, None), 0
        else:
            counts = _publish_with_quarantine(messages, topic, set_aside)
    return IngestReport(
        *counts, n_unreadable, selections.rows.where(has_no_file).select("export_id")
    )


def publish_csv(
    content: CsvContent,
    topic: Sink,
    beside: Sequence[str] = (),
    part: str | None = None,
) -> int:
    """Publish each valid record as a JSON object keyed by its file's header; return the count."""
    return _publish(content.messages(*beside), topic, part)


def publish_records(records: DataFrame, topic: Sink, beside: Sequence[str] = ()) -> int:
    """Publish each row's six fields as a JSON object with explicit nulls; return the count."""
    payload = to_json_keeping_nulls(*FIELDS).cast("binary")
    return _publish(records.select(*beside, payload.alias("payload")), topic, None)


def _publish(messages: DataFrame, topic: Sink, part: str | None) -> int:
    n_published = topic.append(messages, part)
    log.info("published %d messages to %s", n_published, topic)
    return n_published


def _publish_with_quarantine(
    messages: DataFrame, topic: Topic, set_aside: Sink
) -> tuple[int, int]:
    validated = stage(topic.with_refusals(messages)).rows
    n_published = _publish(validated.where("error IS NULL").drop("error"), topic, None)
    if n_rejected := set_aside.append(validated.where("error IS NOT NULL")):
        log.error(
            "%s refused %d messages, which are kept in %s", topic, n_rejected, set_aside
        )
    return n_published, n_rejected


def diff_exports(exports: ExportCatalogue) -> DataFrame:
    """Return the distinct records ``added`` or ``removed`` between consecutive exports of a feed.

    Each record is emitted twice, as current in its own export and as previous in the next, so a
    single aggregation diffs all consecutive files. Exports without a readable file are skipped.
    """
    files = exports.chosen_files().select(
        "file_id", "feed_id", "exported_at", "export_id"
    )
    files_by_feed = OrderedGroups.by_size(
        files, ["feed_id"], ["exported_at", "export_id"]
    )
    files_with_next = files_by_feed.with_following(
        next=(F.min, F.struct("exported_at", "export_id"))
    ).rows
    passthrough_columns = ("feed_id", "export_id", "next_export_id")
    content = exports.read(
        files_with_next.withColumn("next_export_id", F.col("next.export_id")),
        *passthrough_columns,
    )
    unpivoted = content.customers(*passthrough_columns).selectExpr(
        "stack(2, export_id, true, next_export_id, false) AS (export_id, is_present)",
        "feed_id",
        *FIELDS,
    )
    return (
        unpivoted.where(F.isnotnull("export_id"))
        .groupBy("export_id", "feed_id", *FIELDS)
        .agg(
            F.bool_or("is_present").alias("is_in"),
            F.bool_and("is_present").alias("is_new"),
        )
        .where(F.col("is_new") | ~F.col("is_in"))
        .withColumn(
            "change_kind", F.when(F.col("is_new"), "added").otherwise("removed")
        )
        .select("export_id", "feed_id", "change_kind", *FIELDS)
    )


def publish_changes(exports: ExportCatalogue, topic: Sink) -> DataFrame:
    """Publish only the added records from :func:`diff_exports`, and return all changes."""
    changes = stage(diff_exports(exports)).rows
    publish_records(changes.where(F.col("change_kind") == "added"), topic)
    return changes
