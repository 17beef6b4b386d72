"""Resume sinks that a previous job left at different topic offsets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.evaluation import any_of
from sortyard.jobs.offsets import is_pending, pivot_positions_by_partition
from sortyard.operators.routing import route_strict, with_country
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured, stage
from sortyard.schema import FIELDS, MESSAGE_POSITION_COLUMNS, SINK_ROUTES
from sortyard.sinks.folders import Folder, Sink, format_part_name
from sortyard.sources.topics import Offsets, Topic
from sortyard.streaming.folder_routing import SINK_FORMATTERS
from sortyard.streaming.running import (
    CONTINUOUSLY,
    Trigger,
    get_shared_part_name,
    start_foreach_batch,
)


def start_catch_up_stream(
    topic: Topic,
    cities: Measured,
    offset_log: DataFrame,
    sinks: Mapping[str, Sink],
    new_offset_log: Folder,
    checkpoint: str,
    trigger: Trigger = CONTINUOUSLY,
    beside: Sequence[str] = (),
) -> StreamingQuery:
    """Start a stream that resumes each sink from its own last committed offset in ``offset_log``.

    Planned but uncommitted batches are reprocessed, and an expired offset resumes at the next
    retained message. The routing job's sinks can be reused: the output schema is the same unless
    ``beside`` adds columns from ``MESSAGE_POSITION_COLUMNS``. After each micro-batch, the sink
    offsets are appended to ``new_offset_log`` as a continuation of ``offset_log``.
    """
    offsets = stage(
        pivot_positions_by_partition(offset_log), last_batch_no=F.max("last_batch_no")
    )
    first_batch_no = (offsets.metrics["last_batch_no"] or 0) + 1
    is_any_pending = F.array_contains(
        F.array(*(is_pending(name) for name in sinks)), True
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        routed = _route_pending_messages(batch, cities, list(sinks)).persist()
        try:
            for name, sink in sinks.items():
                sink_rows = _with_derived_columns(
                    routed.where(_is_pending_for_sink(name))
                )
                part = get_shared_part_name(batch.sparkSession, batch_no)
                sink.append(SINK_FORMATTERS[name](sink_rows, beside), part)
            new_offsets = _sink_offsets_after_batch(
                routed, list(sinks), first_batch_no + batch_no
            )
            new_offset_log.append(new_offsets, format_part_name(batch_no))
        finally:
            routed.unpersist()

    messages = topic.read_stream(
        offset_log.sparkSession, _min_committed_offsets(offsets.rows, sinks)
    )
    pending_messages = lookup_join(messages, offsets, ["partition_id"]).where(
        is_any_pending
    )
    return start_foreach_batch(
        pending_messages, write_batch, new_offset_log, checkpoint, trigger
    )


def _min_committed_offsets(offsets: DataFrame, sinks: Mapping[str, Sink]) -> Offsets:
    """Return the minimum offset across sinks for each partition where all sinks have committed."""
    committed = offsets.dropna(subset=list(sinks))
    return dict(
        committed.select("partition_id", F.array_min(F.array(*sinks))).collect()
    )


def _is_pending_for_sink(sink_name: str) -> Column:
    return is_pending(sink_name) & (F.col("route") == SINK_ROUTES[sink_name])


def _route_pending_messages(
    batch: DataFrame, cities: Measured, sink_names: list[str]
) -> DataFrame:
    """Route messages and keep only the data their sinks store. Only alerts keep the raw payload.

    Messages that no sink needs are kept with null content so that offsets still advance past them.
    """
    is_needed = any_of([_is_pending_for_sink(name) for name in sink_names])
    return route_strict(batch, cities).select(
        *MESSAGE_POSITION_COLUMNS,
        *sink_names,
        "status",
        "route",
        *(F.when(is_needed, F.col(name)).alias(name) for name in FIELDS),
        F.when(is_needed & (F.col("route") == "alert"), F.col("payload")).alias(
            "payload"
        ),
    )


def _with_derived_columns(messages: DataFrame) -> DataFrame:
    """Add ``record`` and ``country``, which are derived from the fields and so are not cached."""
    record = F.when(F.col("status") == "parsed", F.struct(*FIELDS))
    return with_country(messages).withColumn("record", record)


def _sink_offsets_after_batch(
    batch: DataFrame, sink_names: list[str], batch_no: int
) -> DataFrame:
    end_offsets = batch.groupBy("partition_id", *sink_names).agg(
        (F.max("msg_offset") + 1).alias("read_until")
    )
    return end_offsets.unpivot(
        ["partition_id", "read_until"], sink_names, "sink", "position"
    ).select(
        "partition_id",
        "sink",
        F.lit(batch_no).cast("bigint").alias("batch_no"),
        F.greatest("position", "read_until").alias("next_offset"),
        F.current_timestamp().alias("planned_at"),
        F.lit(True).alias("is_committed"),
    )
