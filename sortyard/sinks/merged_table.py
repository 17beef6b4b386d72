"""A merge-on-read Parquet table for streaming micro-batches."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.operators.skew import last_per_key, is_broadcastable
from sortyard.operators.staging import write_noop, stage
from sortyard.sinks.folders import PART_COLUMN
from sortyard.sinks.tiered import TieredFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StorageStats:
    """A table's row and file counts on disk, including superseded data."""

    n_rows: int
    n_files: int


@dataclass(frozen=True)
class MaintenanceReport:
    """Storage stats before and after maintenance, and the superseded directories that remain."""

    before: StorageStats
    after: StorageStats
    superseded_paths: Sequence[str]


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table whose write cost depends on the batch size, not the table size.

    Rewriting the table for every batch would be too slow. Instead, each batch is appended as a
    delta, and ``merge`` combines rows with equal ``keys`` whenever the table is compacted or read.
    ``merge`` must return the same result even if some of its input has already been merged.

    With ``compact_at``, a full compaction runs whenever the delta parts reach that fraction of the
    size of the base (oldest) part. This bounds write amplification.
    """

    path: str
    schema: str = field(repr=False)
    keys: Sequence[str] = field(repr=False)
    merge: Callable[[DataFrame], DataFrame] = field(repr=False)
    compact_at: float | None = field(default=None, repr=False)

    @classmethod
    def keyed(
        cls, path: str, schema: str, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> "MergedTable":
        """Return an upsert table keeping the latest row per key, by ``order_by`` then arrival."""
        return cls(
            path,
            schema,
            keys,
            partial(last_per_key, keys=keys, order=[*order_by, PART_COLUMN]),
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table is already initialized or has been compacted."""
        self._folder.add(df, version=0)

    def merge_batch(self, df: DataFrame, batch_id: int) -> None:
        """Add the batch ``df``, which must be pre-merged by key. Replaying a batch is a no-op."""
        spark = df.sparkSession
        if self.has_batch(spark, batch_id):
            write_noop(df)
            return
        self._folder.add(df, batch_id + 1, self.merge)
        if self.compact_at is not None:
            parts = self._folder.parts_in_use(spark)
            *delta_sizes, base_size = (
                self._folder.n_bytes(spark, part) for part in parts
            )
            if sum(delta_sizes) >= self.compact_at * base_size:
                self._compact(spark)

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether batch ``batch_id`` has been merged."""
        return self._folder.has_version(spark, batch_id + 1)

    def has_output(self, spark: SparkSession) -> bool:
        """Return whether any batch has been merged."""
        return self._folder.newest_version(spark) > 0

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. If few keys have changed, only their rows are shuffled."""
        parts = self._folder.parts_in_use(spark)
        if len(parts) < 2:
            return self._folder.read(spark, parts).drop(PART_COLUMN)
        delta_df = self._folder.read(spark, parts[:-1])
        base_df = self._folder.read(spark, parts[-1:])
        changed_keys = stage(
            delta_df.select(F.xxhash64(*self.keys).alias("key_hash")).distinct()
        )
        if not is_broadcastable(changed_keys):
            return self.merge(base_df.union(delta_df)).drop(PART_COLUMN)
        matched_df, unmatched_df = (
            base_df.join(
                F.broadcast(changed_keys.rows),
                F.xxhash64(*self.keys) == F.col("key_hash"),
                how,
            )
            for how in ("semi", "anti")
        )
        return unmatched_df.drop(PART_COLUMN).unionByName(
            self.merge(matched_df.union(delta_df)).drop(PART_COLUMN)
        )

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Read every row in the table's files without merging."""
        return self._folder.stored_rows(spark)

    def maintain(
        self, spark: SparkSession, retention_seconds: float | None = None
    ) -> MaintenanceReport:
        """Compact all parts into one and expire superseded parts; see :meth:`TieredFolder.expire`.

        Call this between batches. Readers keep using the old parts until the new one is committed.
        """
        stats_before = self._footprint(spark)
        self._compact(spark, retention_seconds)
        report = MaintenanceReport(
            stats_before, self._footprint(spark), self._folder.superseded_paths(spark)
        )
        log.info("%s went from %s to %s", self.path, report.before, report.after)
        return report

    @property
    def _folder(self) -> TieredFolder:
        return TieredFolder(self.path, self.schema)

    def _compact(
        self, spark: SparkSession, retention_seconds: float | None = None
    ) -> None:
        if len(self._folder.parts_in_use(spark)) > 1:
            version = self._folder.newest_version(spark)
            self._folder.replace(
                self.merge(self._folder.read(spark)).drop(PART_COLUMN), version
            )
        self._folder.expire(spark, retention_seconds)

    def _footprint(self, spark: SparkSession) -> StorageStats:
        stored_df = self.stored_rows(spark)
        return StorageStats(
            stored_df.count(), storage.list_input_files(stored_df).count()
        )
