"""A Parquet folder with tiered compaction, which a stream appends to and reads across batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.sinks.folders import PART_COLUMN, Folder, format_part_name

# Defines the on-disk layout: a folder must be read with the same value it was written with.
FAN_IN = 16

# How long superseded parts are retained so that in-flight reads can finish.
RETENTION_SECONDS = 3600

# Name suffix of a fully compacted part, which covers its own version and all earlier ones.
_FULL_COMPACTION_SUFFIX = "-all"


@dataclass(frozen=True)
class TieredFolder:
    """Stores rows as numbered versions and compacts them on write to keep reads fast.

    Every ``FAN_IN``-th version compacts the versions since the previous such version, every
    ``FAN_IN ** 2``-th does the same one tier up, and so on. Write amplification and the number of
    parts per read therefore grow logarithmically with the number of versions. Version 0 and parts
    written by :meth:`replace` are kept until the next replacement. Each file is sorted by
    ``cluster_by``.
    """

    path: str
    schema: str
    cluster_by: Sequence[str] = ()

    def add(
        self,
        rows: DataFrame,
        version: int,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Idempotently write ``rows`` as ``version``. ``merge`` combines rows during compaction."""
        spark = rows.sparkSession
        part = format_part_name(version)
        active_parts = self.parts_in_use(spark)
        if any(version in _version_range(other) for other in active_parts):
            return
        parts_to_compact = [
            other
            for other in active_parts
            if _version_range(other)[0] in _version_range(part)
        ]
        if parts_to_compact:
            new_df = rows.withColumn(PART_COLUMN, F.lit(part))
            rows = merge(self.read(spark, parts_to_compact).unionByName(new_df)).drop(
                PART_COLUMN
            )
        self._write(rows, part)
        if parts_to_compact:
            self.expire(spark)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Atomically replace all versions up to and including ``version`` with ``rows``."""
        self._write(rows, format_part_name(version) + _FULL_COMPACTION_SUFFIX)

    def read(
        self, spark: SparkSession, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read ``parts`` (default: the active parts). The ``part`` column sorts in write order."""
        selected_parts = self.parts_in_use(spark) if parts is None else parts
        return self._folder.read_parts(spark, self.schema, selected_parts)

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Read all rows still on disk, including those in superseded parts."""
        return self._folder.read(spark, self.schema)

    def has_version(self, spark: SparkSession, version: int) -> bool:
        """Return whether ``version`` has been added."""
        return any(version in _version_range(part) for part in self.parts_in_use(spark))

    def newest_version(self, spark: SparkSession) -> int:
        """Return the latest version, or -1 if there is none."""
        return max(
            (_version_range(part)[-1] for part in self.parts_in_use(spark)), default=-1
        )

    def parts_in_use(self, spark: SparkSession) -> list[str]:
        """Return the active parts (those not superseded by compaction), newest first."""
        return list(self._taken_in_by(spark))

    def n_bytes(self, spark: SparkSession, part: str) -> int:
        """Return the size of ``part`` on disk, in bytes."""
        return storage.n_bytes(spark, self._folder.part_path(part))

    def superseded_paths(
        self, spark: SparkSession, min_age_seconds: float = 0
    ) -> list[str]:
        """Return the directories of parts superseded at least ``min_age_seconds`` ago.

        Reads that started more recently than that do not use them.
        """
        return [
            self._folder.part_path(part)
            for successor, parts in self._taken_in_by(spark).items()
            if parts
            and self._folder.committed_seconds_ago(spark, successor) >= min_age_seconds
            for part in parts
        ]

    def expire(
        self, spark: SparkSession, retention_seconds: float | None = None
    ) -> None:
        """Delete superseded parts that this process wrote and whose retention period has passed.

        Parts from earlier runs are never deleted; :meth:`superseded_paths` lists them for manual
        cleanup.
        """
        min_age_seconds = (
            RETENTION_SECONDS if retention_seconds is None else retention_seconds
        )
        for path in self.superseded_paths(spark, min_age_seconds):
            storage.remove_if_owned(spark, path)

    @property
    def _folder(self) -> Folder:
        return Folder(self.path)

    def _write(self, rows: DataFrame, part: str) -> None:
        if not self._folder.has_part(rows.sparkSession, part):
            clustered_df = (
                rows.sortWithinPartitions(*self.cluster_by) if self.cluster_by else rows
            )
            self._folder.append(clustered_df, part)
            storage.register_owned_folder(self._folder.part_path(part))

    def _taken_in_by(self, spark: SparkSession) -> dict[str, list[str]]:
        """Map each active part, newest first, to the parts it supersedes."""
        superseded_parts: dict[str, list[str]] = {}
        successor = None
        for part in reversed(self._folder.parts(spark)):
            if successor and _version_range(part)[0] in _version_range(successor):
                superseded_parts[successor].append(part)
            else:
                successor, superseded_parts[part] = part, []
        return superseded_parts


def _version_range(part: str) -> range:
    """Return the range of versions that ``part`` may contain, ending with its own version."""
    version = int(part.removesuffix(_FULL_COMPACTION_SUFFIX))
    n_versions = version + 1 if part.endswith(_FULL_COMPACTION_SUFFIX) else 1
    while version and version % (n_versions * FAN_IN) == 0:
        n_versions *= FAN_IN
    return range(version + 1 - n_versions, version + 1)
