"""Streaming deduplication of messages resent by producer retries and reruns."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.payloads import digest
from sortyard.operators.routing import accepted_messages, as_customer
from sortyard.operators.staging import Measured
from sortyard.schema import CUSTOMER_SCHEMA
from sortyard.settings import session_defaults
from sortyard.sinks.folders import Folder
from sortyard.streaming.running import (
    CONTINUOUSLY,
    ROCKSDB_STATE_CONFIG,
    Trigger,
    start_append_stream,
)


@dataclass(frozen=True)
class DeduplicatingSink:
    """Writes each distinct accepted payload to ``path`` once, however late its duplicates arrive.

    The state store holds one digest per written payload, and entries never expire.
    """

    path: str

    def start(
        self,
        messages: DataFrame,
        cities: Measured,
        checkpoint: str,
        trigger: Trigger = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start deduplicating the ``messages`` stream. State is persisted in the checkpoint."""
        accepted_df = as_customer(
            accepted_messages(messages, cities), ["payload", "message_id"]
        )
        deduplicated_df = (
            _deduplicate_locally(accepted_df)
            .withColumn("digest", digest(F.col("payload")))
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        with session_defaults(messages.sparkSession, ROCKSDB_STATE_CONFIG):
            return start_append_stream(
                deduplicated_df, Folder(self.path), checkpoint, trigger
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each distinct ``payload``, one of its message ids, and its customer columns."""
        schema = f"payload binary, message_id bigint, {CUSTOMER_SCHEMA}"
        return Folder(self.path).read(spark, schema)


def _deduplicate_locally(messages: DataFrame) -> DataFrame:
    """Drop duplicate payloads within each Arrow batch, before the shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would shuffle every copy of
    a heavily duplicated payload to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch["payload"]
            yield batch.take(pc.index_in(payloads.unique(), payloads))

    return messages.mapInArrow(deduplicate_batches, messages.schema)
