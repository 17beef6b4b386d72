"""Folder and topic routing job: apply the strict policy and write each route to both sink types."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sortyard import storage
from sortyard.operators import routing
from sortyard.operators.staging import Measured
from sortyard.schema import SINK_ROUTES
from sortyard.sinks.folders import Folder, Sink
from sortyard.sources.topics import FolderTopic, Topic
from sortyard.streaming.running import (
    CONTINUOUSLY,
    UNTIL_CAUGHT_UP,
    CheckpointMismatch,
    Streams,
    Trigger,
    validate_checkpoint,
    start_append_stream,
)

# Maps each sink to the function that converts routed messages to its output schema.
SINK_FORMATTERS: Mapping[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "usa_folder": routing.as_customer,
    "usa_topic": routing.as_customer_message,
    "alerts_folder": routing.as_envelope,
    "alerts_topic": routing.as_original_message,
}


def build_sinks(
    root: str, names: Sequence[str] = tuple(SINK_ROUTES)
) -> dict[str, Folder]:
    """Build the named sinks under ``root``, as JSON Lines folders or folder-backed topics."""
    return {
        name: (
            FolderTopic(storage.join_path(root, name))
            if name.endswith("_topic")
            else Folder(storage.join_path(root, name), "json")
        )
        for name in names
    }


def route_to_sinks(
    spark: SparkSession,
    topic: Topic,
    cities: Measured,
    sinks: Mapping[str, Sink],
    checkpoint_root: str,
    trigger: Trigger = CONTINUOUSLY,
) -> Mapping[str, int]:
    """Route ``topic`` to ``sinks`` until the job ends, and return the row count per sink.

    ``sinks`` may contain any of the four names in ``SINK_ROUTES``.
    """
    with Streams(trigger) as streams:
        start_sink_streams(
            streams, topic.read_stream(spark), cities, sinks, checkpoint_root
        )
        return streams.wait()


def replay_to_sinks(
    spark: SparkSession,
    topic: Topic,
    cities: Measured,
    sinks: Mapping[str, Sink],
    checkpoint_root: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> Mapping[str, int]:
    """Replay all retained messages from the earliest offset, for example with a new city list.

    Both the checkpoints and the output folders must be new. Earlier runs are left untouched.
    """
    if any(
        storage.has_entries(spark, storage.join_path(checkpoint_root, name))
        for name in sinks
    ):
        raise CheckpointMismatch(
            f"a replay needs new checkpoints, but {checkpoint_root} was used"
        )
    return route_to_sinks(spark, topic, cities, sinks, checkpoint_root, trigger)


def start_sink_streams(
    streams: Streams,
    messages: DataFrame,
    cities: Measured,
    sinks: Mapping[str, Sink],
    checkpoint_root: str,
) -> None:
    """Start one query per sink, each with its own checkpoint, so a slow sink blocks no others."""
    if not sinks or not sinks.keys() <= SINK_ROUTES.keys():
        raise ValueError(f"sinks must be one or more of {', '.join(SINK_ROUTES)}")
    checkpoints = {name: storage.join_path(checkpoint_root, name) for name in sinks}
    for name, sink in sinks.items():
        validate_checkpoint(messages.sparkSession, checkpoints[name], sink)
    accepted_df = routing.accepted_messages(messages, cities)
    messages_by_sink = {
        "usa_folder": accepted_df,
        "usa_topic": accepted_df,
        "alerts_folder": routing.filter_alert_messages(messages),
        "alerts_topic": routing.filter_alert_messages(messages, ["location"]),
    }
    for name, sink in sinks.items():
        df = SINK_FORMATTERS[name](messages_by_sink[name], ())
        streams.queries[name] = start_append_stream(
            df, sink, checkpoints[name], streams.trigger
        )
