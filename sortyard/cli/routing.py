"""Commands that publish customer records to the raw topic or consume from it."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from sortyard.cli import options as opt
from sortyard.cli.options import command
from sortyard.jobs.ingest import ingest_csv, publish_changes, publish_records
from sortyard.sinks.folders import Folder
from sortyard.sources.exports import discover_exports
from sortyard.sources.text_files import TextFiles
from sortyard.streaming.alert_resolution import AlertResolutionTable
from sortyard.streaming.catch_up import start_catch_up_stream
from sortyard.streaming.customer_status import CustomerStatusTable
from sortyard.streaming.folder_routing import replay_to_sinks, route_to_sinks
from sortyard.streaming.monitors import ProducerSessions, RejectionRate, RouteCounts
from sortyard.streaming.repeats import DeduplicatingSink
from sortyard.streaming.running import StreamConsumer, start_append_stream
from sortyard.streaming.side_outputs import (
    DailyCustomerTable,
    CityListCutover,
    Quarantine,
)
from sortyard.streaming.table_routing import route_to_tables
from sortyard.streaming.upsert import CurrentCustomers
from sortyard.streaming.watch_exports import start_export_stream
from sortyard.streaming.whole_system import publish_and_route

FOLLOWERS: dict[str, Callable[[str], StreamConsumer]] = {
    "quarantine": Quarantine,
    "daily-table": DailyCustomerTable,
    "forwarded-once": DeduplicatingSink,
    "current-customers": CurrentCustomers,
    "customer-status": CustomerStatusTable,
    "alert-resolutions": AlertResolutionTable,
    "route-counts": RouteCounts,
    "rejection-share": RejectionRate,
}

_KIND = opt.option("kind", "what to keep", choices=FOLLOWERS)
_CONSUMER = (opt.TOPIC, opt.CHECKPOINT, *opt.CITIES)


@command(
    *opt.SOURCE,
    opt.FALLBACK,
    opt.TOPIC,
    opt.option(
        "--set-aside", "folder for messages that the topic refuses", type=Folder
    ),
)
def ingest(given: Namespace) -> None:
    """Publish CSV exports to the raw topic."""
    source = opt.source(given)
    ingest_csv(
        opt.spark(), source, given.fallback, given.topic, set_aside=given.set_aside
    )


@command(*opt.SOURCE, opt.TOPIC, opt.CHECKPOINT, *opt.TRIGGER)
def watch(given: Namespace) -> None:
    """Watch a folder and publish each new CSV file once."""
    source = opt.source(given)
    trigger = opt.trigger(given)
    start_export_stream(
        opt.spark(), source, given.topic, given.checkpoint, trigger
    ).awaitTermination()


@command(opt.DATA, opt.TOPIC)
def ingest_table(given: Namespace) -> None:
    """Publish the customer table to the raw topic."""
    publish_records(opt.data(given)["customer_records"], given.topic)


@command(opt.DATA, opt.TOPIC, opt.RESULT)
def ingest_changes(given: Namespace) -> None:
    """Publish each export incrementally against the previous one, and list the changes."""
    opt.write_or_show(publish_changes(opt.data(given).exports, given.topic), given)


@command(*_CONSUMER, *opt.SINKS, *opt.TRIGGER)
def route_folders(given: Namespace) -> None:
    """Route the raw topic to folders and topics using the strict policy."""
    sinks = opt.sinks(given)
    cities = opt.cities(given)
    route_to_sinks(
        opt.spark(), given.topic, cities, sinks, given.checkpoint, opt.trigger(given)
    )


@command(*_CONSUMER, *opt.TABLES, *opt.TRIGGER)
def route_tables(given: Namespace) -> None:
    """Route the raw topic to two tables behind a REST endpoint using the total policy."""
    tables = opt.tables(given)
    cities = opt.cities(given)
    trigger = opt.trigger(given)
    route_to_tables(
        opt.spark(),
        given.topic,
        cities,
        tables,
        given.checkpoint,
        trigger,
        given.on_error,
    )


@command(*opt.SOURCE, opt.FALLBACK, *_CONSUMER, *opt.SINKS, *opt.TABLES)
def run_all(given: Namespace) -> None:
    """Publish CSV exports, then run both routing jobs until they have caught up."""
    sinks = opt.sinks(given)
    tables = opt.tables(given)
    cities = opt.cities(given)
    exports = discover_exports(opt.spark(), opt.source(given), given.fallback)
    publish_and_route(
        exports, given.topic, cities, sinks, tables, given.checkpoint, given.on_error
    )


@command(*_CONSUMER, *opt.SINKS)
def replay(given: Namespace) -> None:
    """Replay the raw topic from the earliest offset into new folders."""
    sinks = opt.sinks(given)
    cities = opt.cities(given)
    replay_to_sinks(opt.spark(), given.topic, cities, sinks, given.checkpoint)


@command(
    *_CONSUMER,
    *opt.SINKS,
    *opt.TRIGGER,
    opt.DATA,
    opt.required_option(
        "--offset-log", "folder for the sinks' new positions", type=Folder
    ),
)
def catch_up(given: Namespace) -> None:
    """Resume each sink from its offsets in the sink_checkpoints table."""
    sinks = opt.sinks(given)
    cities = opt.cities(given)
    start_catch_up_stream(
        given.topic,
        cities,
        opt.data(given)["sink_checkpoints"],
        sinks,
        given.offset_log,
        given.checkpoint,
        opt.trigger(given),
    ).awaitTermination()


@command(_KIND, *_CONSUMER, opt.OUTPUT, *opt.TRIGGER)
def follow(given: Namespace) -> None:
    """Keep a table or folder in sync with the raw topic."""
    _run_streaming_job(FOLLOWERS[given.kind](given.output), given)


@command(opt.TOPIC, opt.CHECKPOINT, opt.OUTPUT, *opt.TRIGGER)
def follow_producers(given: Namespace) -> None:
    """Track each producer's publishing sessions."""
    sessions = ProducerSessions(given.output)
    sessions.start(
        opt.messages(given), given.checkpoint, opt.trigger(given)
    ).awaitTermination()


@command(
    *_CONSUMER,
    opt.OUTPUT,
    *opt.TRIGGER,
    opt.required_option("--revised", "the city list's next edition", type=TextFiles),
    opt.required_option(
        "--at", "ISO time of the switch, in UTC by default", type=datetime.fromisoformat
    ),
)
def switch_lists(given: Namespace) -> None:
    """Validate messages against the current city list until a cutover time, then the revised one."""
    cutover_at = given.at.replace(tzinfo=given.at.tzinfo or UTC)
    revised_cities = given.revised.load_cities(opt.spark(), given.always_listed)
    _run_streaming_job(CityListCutover(given.output, revised_cities, cutover_at), given)


@command(opt.TOPIC, opt.CHECKPOINT, opt.OUTPUT, *opt.TRIGGER)
def archive_topic(given: Namespace) -> None:
    """Archive the raw topic to Parquet as the topic_messages table used by the reports."""
    sink = Folder(given.output)
    trigger = opt.trigger(given)
    start_append_stream(
        opt.messages(given), sink, given.checkpoint, trigger
    ).awaitTermination()


def _run_streaming_job(consumer: StreamConsumer, given: Namespace) -> None:
    messages_df = opt.messages(given)
    cities = opt.cities(given)
    consumer.start(
        messages_df, cities, given.checkpoint, opt.trigger(given)
    ).awaitTermination()
