"""Read text files from disk or an object store as DataFrames of numbered lines."""

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.operators.cities import DEFAULT_CITY_KEYS, load_cities
from sortyard.operators.skew import broadcast_if_small, materialize_if_shuffled
from sortyard.operators.staging import SPARK_EXCEPTIONS, Measured, write_noop, stage
from sortyard.settings import session_defaults
from sortyard.sinks.folders import Folder
from sortyard.sources.topics import UNLIMITED_FILE_AGE

# Hadoop configuration for reading a public bucket without credentials.
ANONYMOUS_S3_CONF = {
    "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider",
}

# Most exports are tiny, so Spark's default open cost of 4 MB per file would create too many tasks.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}

_GLOB_CHARS_PATTERN = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class TextFiles:
    """A file, folder (read recursively) or glob pattern, with the reader options to access it.

    Uses Spark's text reader because it splits large files and preserves invalid UTF-8.
    Line endings may be any mix of LF, CRLF and CR.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def public(cls, path: str) -> "TextFiles":
        """Create a source with anonymous access, e.g. to ``s3a://bucket/key`` in a public bucket."""
        return cls(path, ANONYMOUS_S3_CONF)

    def scan(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the current files as a batch DataFrame for :func:`read_numbered_lines`."""
        return _with_file_metadata(
            spark.read.options(**self._reader_options | options).text(self.path)
        )

    def is_one_file(self, spark: SparkSession) -> bool:
        """Return whether the path points to a single file."""
        return storage.is_file(spark, self.path, self.options)

    def listing(self, spark: SparkSession) -> DataFrame:
        """List each file's URI as ``file_id`` and its ``name`` relative to the folder or glob root."""
        source_segments = (
            storage.absolute_path(spark, self.path, self.options).rstrip("/").split("/")
        )
        depth = len(
            list(
                takewhile(
                    lambda segment: not _GLOB_CHARS_PATTERN.search(segment),
                    source_segments,
                )
            )
        )
        path = F.regexp_replace("uri", r"\A[^/]*(//[^/]*)?", "")
        segments = F.split(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "/")
        relative_segments = F.slice(
            segments, F.least(F.lit(depth + 1), F.size(segments)), F.size(segments)
        )
        return storage.list_input_files(self.scan(spark)).select(
            F.regexp_replace("uri", r"\A(\w+):///", "$1:/").alias("file_id"),
            F.array_join(relative_segments, "/").alias("name"),
        )

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return the ``file_id`` and ``file_size`` of each non-empty file without opening it."""
        files = (
            spark.read.format("binaryFile")
            .options(**self._reader_options)
            .load(self.path)
        )
        return files.select(
            F.col("_metadata.file_path").alias("file_id"), "_metadata.file_size"
        )

    def unreadable(
        self, files: DataFrame, is_candidate: Column, hash_bit: int = 0
    ) -> list[Column]:
        """Return a ``file_id`` predicate for each candidate in ``files`` that cannot be read.

        Only files matching ``is_candidate`` are opened. If reading them together fails, they are
        bisected recursively on bit ``hash_bit`` of their ``file_id`` hash.
        """
        n_candidates = files.where(is_candidate).count()
        with suppress(*SPARK_EXCEPTIONS):
            if n_candidates:
                write_noop(self.scan(files.sparkSession).where(is_candidate))
            return []
        if n_candidates == 1:
            return [is_candidate]
        halves = (
            is_candidate & (F.getbit(F.xxhash64("file_id"), F.lit(hash_bit)) == i)
            for i in (0, 1)
        )
        return [
            predicate
            for half in halves
            for predicate in self.unreadable(files, half, hash_bit + 1)
        ]

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream files as they arrive, in micro-batches for :func:`read_numbered_lines`."""
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return _with_file_metadata(
            reader.options(**self._reader_options).text(self.path)
        )

    def archived_lines(self, spark: SparkSession) -> DataFrame:
        """Read a folder sink's committed lines with ``line_id``, ``file_name`` and ``written_at``."""
        reader = spark.read.options(**self.options)
        columns = (
            "_metadata.file_name",
            "_metadata.file_modification_time AS written_at",
            "value AS raw_line",
        )
        scans = [
            reader.text(paths) for paths in Folder(self.path).committed_paths(spark)
        ]
        lines = reduce(DataFrame.union, (scan.selectExpr(*columns) for scan in scans))
        return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")

    def load_cities(
        self,
        spark: SparkSession,
        always_listed: Sequence[str] = DEFAULT_CITY_KEYS,
        *,
        required: bool = True,
    ) -> Measured:
        """Load the city lookup keys from these files."""

        def read_lines() -> DataFrame:
            return spark.read.options(**self.options).text(self.path).toDF("raw_line")

        return load_cities(spark, read_lines, always_listed, required=required)

    @property
    def _reader_options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", **self.options}


def read_numbered_lines(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``text_df`` and return per-file statistics and numbered lines.

    The statistics have ``file_id`` (the URI), ``n_lines`` and total ``line_bytes``. The lines have
    ``file_id``, a 1-based ``line_no``, and ``raw_line`` without the line ending. Each task numbers
    the lines in its own split, then cumulative split line counts convert these to file line numbers.
    """
    with session_defaults(text_df.sparkSession, SMALL_FILES_CONF):
        staged_lines = stage(
            text_df.withColumn("serial", F.monotonically_increasing_id())
        ).rows
    split_stats = staged_lines.groupBy("file_id", "split_start").agg(
        F.count("*").alias("n_lines"),
        F.max("serial").alias("last_serial"),
        F.sum(F.octet_length("raw_line")).alias("line_bytes"),
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    split_offsets = stage(
        split_stats.withColumn("shift", last_line_no - F.col("last_serial"))
    )
    lines = staged_lines.join(
        broadcast_if_small(split_offsets), ["file_id", "split_start"]
    ).select("file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "raw_line")
    totals = (F.sum(name).alias(name) for name in ("n_lines", "line_bytes"))
    file_stats = split_offsets.rows.groupBy("file_id").agg(*totals)
    return file_stats, materialize_if_shuffled(lines, split_offsets)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("raw_line"),
    )
