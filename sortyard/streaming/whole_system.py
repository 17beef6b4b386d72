"""End-to-end pipeline from CSV exports to all sinks and tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from sortyard import storage
from sortyard.jobs.ingest import publish_exports
from sortyard.operators.staging import Measured
from sortyard.sinks.folders import Sink
from sortyard.sinks.tables import OnError, TableSink, TableWriter
from sortyard.sources.exports import ExportCatalogue
from sortyard.sources.topics import Topic
from sortyard.streaming.folder_routing import start_sink_streams
from sortyard.streaming.running import UNTIL_CAUGHT_UP, Streams
from sortyard.streaming.table_routing import start_insert_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SystemReport:
    """Counts of messages published and of rows delivered to each sink and table."""

    n_published: int
    n_delivered: Mapping[str, int]


def publish_and_route(
    exports: ExportCatalogue,
    topic: Topic,
    cities: Measured,
    sinks: Mapping[str, Sink],
    tables: TableSink,
    checkpoint_root: str,
    on_error: OnError = OnError.STOP,
) -> SystemReport:
    """Publish ``exports`` to ``topic``, then run both routing jobs on it concurrently.

    The jobs share only the topic and the city list, and are checkpointed independently.
    """
    n_published = publish_exports(exports, topic).n_published
    messages = topic.read_stream(exports.files.sparkSession)
    writer = TableWriter(tables, on_error)
    with Streams(UNTIL_CAUGHT_UP) as streams:
        checkpoint = storage.join_path(checkpoint_root, "tables")
        streams.queries["tables"] = start_insert_stream(
            messages, cities, writer, checkpoint, streams.trigger
        )
        start_sink_streams(streams, messages, cities, sinks, checkpoint_root)
        appended_counts = streams.wait()
    delivered_counts = {name: appended_counts[name] for name in sinks}
    delivered_counts |= {
        table: totals.n_delivered for table, totals in writer.totals.items()
    }
    log.info("published %d messages and delivered %s", n_published, delivered_counts)
    return SystemReport(n_published, delivered_counts)
