"""Helpers to validate checkpoints, start streaming queries and await their termination."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sortyard import storage
from sortyard.operators.staging import Measured
from sortyard.sinks.folders import Sink, format_part_name

log = logging.getLogger(__name__)

# Use RocksDB so that state which grows with the data stays on disk, not on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1
_WRITTEN_MARKER = "written"


@dataclass(frozen=True)
class Trigger:
    """Micro-batch trigger: every ``interval_seconds``, or available-now if ``until_caught_up``."""

    interval_seconds: float = 0
    until_caught_up: bool = False

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set this trigger on ``writer``."""
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        )


CONTINUOUSLY = Trigger()
UNTIL_CAUGHT_UP = Trigger(until_caught_up=True)


class CheckpointMismatch(RuntimeError):
    """Raised when a checkpoint and a destination do not belong to the same run."""


class Destination(Protocol):
    """The output target of a streaming query."""

    def has_output(self, spark: SparkSession) -> bool | None:
        """Return whether a stream has already written here, or None if that is unknown."""


class StreamConsumer(Protocol):
    """A table or folder that a streaming query keeps in sync with the topic."""

    def start(
        self, messages: DataFrame, cities: Measured, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        """Start consuming the ``messages`` stream, resuming from ``checkpoint``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the contents as of the last completed batch."""


class Streams:
    """Context manager for a group of streaming queries. Stops any active queries on exit."""

    def __init__(self, trigger: Trigger) -> None:
        self.trigger = trigger
        self.queries: dict[str, StreamingQuery] = {}
        self._n_written: Counter[str] = Counter()
        self._last_batch: dict[str, int] = {}

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries.values():
            query.stop()

    def wait(self) -> Mapping[str, int]:
        """Block until the job ends and return each query's appended row count, or raise its error.

        The job ends when any query stops or, with an available-now trigger, when all have finished.
        """
        min_active = 1 if self.trigger.until_caught_up else len(self.queries)
        while True:
            active_queries = [
                query for query in self.queries.values() if query.isActive
            ]
            for name, query in self.queries.items():
                self._tally(name, query)
                if error := query.exception():
                    raise error
            if len(active_queries) < min_active:
                return self._n_written
            active_queries[0].awaitTermination(_POLL_SECONDS)

    def _tally(self, name: str, query: StreamingQuery) -> None:
        """Accumulate and log the row counts of batches completed since the last call."""
        latest = query.lastProgress
        last_counted_id = self._last_batch.get(name, -1)
        if latest is None or latest.batchId <= last_counted_id:
            return
        self._last_batch[name] = latest.batchId - 1
        # recentProgress is expensive to fetch, so only use it if a batch was missed.
        for progress in (
            [latest] if latest.batchId == last_counted_id + 1 else query.recentProgress
        ):
            if progress.batchId > last_counted_id and "addBatch" in progress.durationMs:
                self._last_batch[name] = progress.batchId
                if metrics := progress.observedMetrics.get(_WRITTEN_MARKER):
                    self._n_written[name] += metrics.n_rows
                    log.info(
                        "%s: batch %d added %d rows",
                        name,
                        progress.batchId,
                        metrics.n_rows,
                    )


def create_temp_run_paths(spark: SparkSession) -> tuple[str, str]:
    """Return temporary output and checkpoint paths for a run that ends with the application."""
    root = storage.create_scratch_folder(spark, "stream")
    return storage.join_path(root, "output"), storage.join_path(root, "checkpoint")


def start_append_stream(
    df: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start appending the streaming DataFrame ``df`` to ``sink``."""
    validate_checkpoint(df.sparkSession, checkpoint, sink)
    writer = sink.stream_writer(
        df.observe(_WRITTEN_MARKER, F.count("*").alias("n_rows"))
    )
    return trigger.apply(writer).option("checkpointLocation", checkpoint).start()


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    destination: Destination | None,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its id.

    After a crash, the incomplete batch is replayed with the same id. ``destination`` is the output
    that only this query writes to, if any. Scratch tables are deleted after each batch, so the
    query can run indefinitely.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_scope():
            process_batch(batch_df, batch_id)

    if destination is not None:
        validate_checkpoint(df.sparkSession, checkpoint, destination)
    writer = df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return trigger.apply(writer).option("checkpointLocation", checkpoint).start()


def get_shared_part_name(spark: SparkSession, batch_id: int) -> str:
    """Return the current batch's part name for a sink shared with other jobs.

    The name includes the query id, which is stable for the lifetime of the checkpoint.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{format_part_name(batch_id)}"


def validate_checkpoint(
    spark: SparkSession, checkpoint: str, destination: Destination
) -> None:
    """Raise ``CheckpointMismatch`` if the checkpoint and destination are inconsistent.

    A new checkpoint restarts batch ids at 0, which a destination with existing output would
    silently skip as committed. An existing checkpoint would skip messages whose output was deleted.
    """
    has_output = destination.has_output(spark)
    if has_output and not storage.has_entries(
        spark, storage.join_path(checkpoint, "offsets")
    ):
        raise CheckpointMismatch(
            f"{destination} holds earlier output, but the checkpoint {checkpoint} is new"
        )
    if has_output is False and storage.has_entries(
        spark, storage.join_path(checkpoint, "commits")
    ):
        raise CheckpointMismatch(
            f"the checkpoint {checkpoint} was used, but the output in {destination} is gone"
        )
