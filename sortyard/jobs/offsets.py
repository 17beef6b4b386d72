"""Reports on committed offsets, sink backlog, expired offsets and out-of-order messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import stage
from sortyard.schema import SINK_ROUTES

_SINKS = list(SINK_ROUTES)

# Offsets are packed into bigint bitmap words, with 2 ** _WORD_BITS offsets per word.
_WORD_BITS = 6


def get_committed_positions(offset_log: DataFrame) -> DataFrame:
    """Return the ``position`` after the last committed batch for each sink and partition."""
    return (
        offset_log.where("is_committed")
        .groupBy("partition_id", "sink")
        .agg(F.max_by("next_offset", "batch_no").alias("position"))
    )


def pivot_positions_by_partition(offset_log: DataFrame) -> DataFrame:
    """Return one row per logged partition, with ``last_batch_no`` and a column per routing sink.

    Each sink column holds that sink's committed position, or null if it has none.
    """

    def committed_position(sink: str) -> Column:
        is_sink_commit = F.col("is_committed") & (F.col("sink") == sink)
        return F.max_by("next_offset", F.when(is_sink_commit, F.col("batch_no"))).alias(
            sink
        )

    return offset_log.groupBy("partition_id").agg(
        F.max("batch_no").alias("last_batch_no"), *map(committed_position, _SINKS)
    )


def is_pending(sink: str) -> Column:
    """Return a predicate for messages that ``sink`` has not yet consumed.

    The messages must be joined to the output of :func:`pivot_positions_by_partition`.
    """
    return F.isnull(sink) | (F.col("msg_offset") >= F.col(sink))


def compute_backlog(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the count, bytes and oldest send time of pending messages per sink and partition."""
    positions = stage(pivot_positions_by_partition(offset_log).drop("last_batch_no"))
    metrics = {
        "n_pending": (F.count, F.lit(1)),
        "pending_bytes": (F.sum, F.length("payload")),
        "oldest_pending_at": (F.min, F.col("sent_at")),
    }
    pending = (
        lookup_join(messages, positions, ["partition_id"])
        .groupBy("partition_id")
        .agg(
            *(
                agg_fn(F.when(is_pending(sink), value)).alias(f"{sink}_{name}")
                for sink in _SINKS
                for name, (agg_fn, value) in metrics.items()
            )
        )
    )
    sink_structs = [
        F.struct(
            F.lit(sink).alias("sink"),
            "partition_id",
            F.col(sink).alias("next_offset"),
            *(F.col(f"{sink}_{name}").alias(name) for name in metrics),
        )
        for sink in _SINKS
    ]
    return (
        positions.rows.join(pending, "partition_id", "full")
        .select(F.inline(F.array(*sink_structs)))
        .fillna({"n_pending": 0, "pending_bytes": 0})
    )


def find_expired_ranges(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offset ranges each sink has yet to consume whose messages no longer exist."""
    positions = stage(get_committed_positions(offset_log))
    start = F.greatest("from_offset", "position")
    end = F.col("until_offset")
    return (
        lookup_join(_find_offset_gaps(messages), positions, ["partition_id"], "inner")
        .where(start < end)
        .select("sink", "partition_id", start.alias("from_offset"), end)
        .withColumn("n_lost", end - F.col("from_offset"))
    )


def find_late_arrivals(messages: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Return messages sent over ``tolerance_seconds`` before a preceding one in their partition."""
    metadata = messages.select(
        "message_id", "partition_id", "msg_offset", "producer", "sent_at"
    )
    ordered = OrderedGroups.by_position(
        metadata, ["partition_id"], ["msg_offset", "sent_at"]
    )
    sent_micros = F.unix_micros("sent_at")
    return (
        ordered.with_preceding(newest=(F.max, sent_micros))
        .rows.withColumn("late_micros", F.col("newest") - sent_micros)
        .where(F.col("late_micros") > int(tolerance_seconds * 1_000_000))
        .drop("msg_offset", "newest")
    )


def _find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the gap before each run of consecutive offsets.

    The first gap in each partition has a null ``from_offset``. Offsets are packed into bitmaps
    before the shuffle, so it moves only one row per 64 messages.
    """
    word_start = F.shiftleft(F.shiftright("msg_offset", _WORD_BITS), _WORD_BITS)
    bitmaps = (
        messages.withColumn("word_start", word_start)
        .groupBy("partition_id", "word_start")
        .agg(
            F.expr("bit_or(shiftleft(1L, int(msg_offset - word_start)))").alias("bits")
        )
    )

    def offset_after_highest_bit(bits: Column) -> Column:
        return F.when(bits != 0, F.col("word_start") + F.length(F.bin(bits)))

    ordered = OrderedGroups.by_position(bitmaps, ["partition_id"], ["word_start"])
    lower_bits = F.expr("bits & ~shiftleft(-1L, bit)")
    return (
        ordered.with_preceding(
            after_earlier=(F.max, offset_after_highest_bit(F.col("bits")))
        )
        .rows.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(2**_WORD_BITS - 1)))
        )
        .where("getbit(bits & ~shiftleft(bits, 1), bit) = 1")
        .select(
            "partition_id",
            F.coalesce(offset_after_highest_bit(lower_bits), "after_earlier").alias(
                "from_offset"
            ),
            (F.col("word_start") + F.col("bit")).alias("until_offset"),
        )
    )
