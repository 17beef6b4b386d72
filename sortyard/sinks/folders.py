"""Append-only folder sinks with atomic commits, so readers never see a partial write."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sortyard import storage
from sortyard.operators.staging import run_and_count, empty_dataframe

PART_COLUMN = "part"

# Directory where Spark's streaming file sink logs the files of committed batches.
_STREAM_METADATA_DIR = "_spark_metadata"

# _pending holds an empty marker file for each part being renamed into place. On commit, the
# marker moves into the part's directory as _COMMITTED.
_PENDING, _COMMITTED = "_pending", "_COMMITTED"


class Sink(Protocol):
    """A destination that supports streaming and batch appends."""

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the streaming DataFrame ``df``."""

    def append(self, df: DataFrame, part: str | None = None) -> int:
        """Append ``df`` and return the row count. Idempotent sinks skip an existing ``part``."""

    def has_output(self, spark: SparkSession) -> bool | None:
        """Return whether anything has been written, or None if the sink cannot determine this."""


@dataclass(frozen=True)
class Folder:
    """An exactly-once folder sink, written by a single stream, by named batch parts, or by both.

    A part is written to a hidden staging directory and then renamed to ``part=NAME``. Directory
    renames are not atomic on object stores, so the part is committed only when its marker file is
    moved in as the last step. If a stream has written to the folder, Spark's built-in readers see
    only the stream's files; :meth:`read` also includes the batch parts.
    """

    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __str__(self) -> str:
        return self.path

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the streaming DataFrame ``df`` using Spark's file sink."""
        return (
            self._configure(df.writeStream)
            .outputMode("append")
            .option("path", self.path)
        )

    def append(self, df: DataFrame, part: str | None = None) -> int:
        """Write ``df`` as ``part`` and return the row count, or 0 if it is already committed."""
        spark = df.sparkSession
        part = part or uuid.uuid4().hex
        if self.has_part(spark, part):
            return 0
        staging_path = self._hidden_path()
        target_path = self.part_path(part)
        n_rows = run_and_count(
            df,
            lambda observed_df: self._configure(observed_df.write).save(staging_path),
        )
        marker_path = storage.join_path(self.path, _PENDING, part)
        if storage.exists(spark, marker_path) and storage.exists(spark, target_path):
            storage.rename(spark, target_path, self._hidden_path())
        storage.touch(spark, marker_path)
        storage.rename(spark, staging_path, target_path)
        storage.rename(spark, marker_path, storage.join_path(target_path, _COMMITTED))
        return n_rows

    def has_output(self, spark: SparkSession) -> bool:
        """Return whether the folder contains data or a streaming metadata log entry."""
        metadata_path = storage.join_path(self.path, _STREAM_METADATA_DIR)
        return storage.has_entries(spark, self.path) or storage.has_entries(
            spark, metadata_path
        )

    def has_part(self, spark: SparkSession, part: str) -> bool:
        """Return whether ``part`` has been committed."""
        marker_path = storage.join_path(self.path, _PENDING, part)
        return storage.exists(spark, self.part_path(part)) and not storage.exists(
            spark, marker_path
        )

    def parts(self, spark: SparkSession) -> list[str]:
        """Return the sorted names of the committed parts."""
        part_dirs = storage.list_entries(spark, self.path, f"{PART_COLUMN}=*")
        return sorted(
            {name.removeprefix(f"{PART_COLUMN}=") for name in part_dirs}
            - self._pending(spark)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all committed rows."""
        path_groups = self.committed_paths(spark) if self.has_output(spark) else []
        reader = (
            spark.read.format(self.format).schema(schema).option("basePath", self.path)
        )
        dfs = [reader.load(paths).drop(PART_COLUMN) for paths in path_groups]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_dataframe(spark, schema)
        )

    def committed_paths(self, spark: SparkSession) -> list[list[str]]:
        """Return the paths of all committed data, in groups that must be scanned separately."""
        has_stream_log = storage.exists(
            spark, storage.join_path(self.path, _STREAM_METADATA_DIR)
        )
        if not (has_stream_log or self._pending(spark)):
            return [[self.path]]
        part_paths = [self.part_path(part) for part in self.parts(spark)]
        return [
            paths
            for paths in ([self.path] if has_stream_log else [], part_paths)
            if paths
        ]

    def read_parts(
        self, spark: SparkSession, schema: str, parts: Sequence[str]
    ) -> DataFrame:
        """Read ``parts``, with each row's part name in the ``part`` column."""
        schema = f"{schema}, {PART_COLUMN} string"
        if not parts:
            return empty_dataframe(spark, schema)
        reader = (
            spark.read.format(self.format).schema(schema).option("basePath", self.path)
        )
        return reader.load([self.part_path(part) for part in parts])

    def part_path(self, part: str) -> str:
        """Return the directory path of ``part``."""
        return storage.join_path(self.path, f"{PART_COLUMN}={part}")

    def committed_seconds_ago(self, spark: SparkSession, part: str) -> float:
        """Return the age in seconds of the part's commit marker, or infinity if it has none."""
        marker_path = storage.join_path(self.part_path(part), _COMMITTED)
        return (
            storage.age_seconds(spark, marker_path)
            if storage.exists(spark, marker_path)
            else math.inf
        )

    def _pending(self, spark: SparkSession) -> set[str]:
        return set(storage.list_entries(spark, storage.join_path(self.path, _PENDING)))

    def _hidden_path(self) -> str:
        return storage.join_path(self.path, f"_unfinished-{uuid.uuid4().hex}")

    def _configure[W: (DataFrameWriter, DataStreamWriter)](self, writer: W) -> W:
        configured_writer = writer.format(self.format).options(**self.write_options)
        return configured_writer.partitionBy(*self.partition_by)


def format_part_name(number: int) -> str:
    """Return ``number`` as a zero-padded part name, so that names sort in numeric order."""
    return f"{number:010d}"
