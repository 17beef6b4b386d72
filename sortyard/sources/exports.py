"""Customer CSV exports, each available in an object store, as a local copy, or both."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.evaluation import any_of
from sortyard.operators.csv_records import CsvContent, read_csv_lines
from sortyard.operators.staging import SPARK_EXCEPTIONS, stage
from sortyard.sources.text_files import TextFiles, read_numbered_lines

log = logging.getLogger(__name__)

_IGNORE_BAD_FILES_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}

# File extensions that Spark's text reader decompresses.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# The text reader strips the byte-order mark.
_BOM_BYTES = 3


class SourceUnavailableError(OSError):
    """Neither the source nor its fallback could be reached."""


@dataclass(frozen=True)
class ExportCatalogue:
    """A catalogue of export files and their lines.

    ``files`` has ``file_id``, ``export_id`` (shared by the copies of an export), ``in_store`` and
    ``readable``. ``lines`` has ``file_id``, ``line_no`` and ``raw_line``.
    """

    files: DataFrame
    lines: DataFrame

    def choices(self) -> DataFrame:
        """Return one row per export, with the columns of its preferred copy and its ``origin``.

        A readable file in the object store takes priority, even if empty, followed by a readable
        local copy. If neither exists, the origin is ``none`` and the file columns are null.
        """
        other_columns = [
            name for name in self.files.columns if name not in ("export_id", "file_id")
        ]
        sort_key = F.struct(
            (~F.col("in_store")).alias("is_fallback"), "file_id", *other_columns
        )
        preferred = self.files.groupBy("export_id").agg(
            F.min(F.when(F.col("readable"), sort_key)).alias("best")
        )
        origin = F.when(F.col("best.in_store"), "store").when(
            F.col("best.is_fallback"), "local"
        )
        return preferred.select(
            "export_id", "best.*", origin.otherwise("none").alias("origin")
        )

    def chosen_files(self) -> DataFrame:
        """Return the rows of :meth:`choices` that have a readable file."""
        return self.choices().where(F.isnotnull("file_id"))

    def readable_files(self) -> DataFrame:
        """Return all readable files, including copies that :meth:`choices` does not select."""
        return self.files.where("readable")

    def read(self, files: DataFrame, *extra_columns: str) -> CsvContent:
        """Parse ``files``, adding the file's ``file_id`` and ``extra_columns`` to each record."""
        return read_csv_lines(files.select("file_id", *extra_columns), self.lines)


def discover_exports(
    spark: SparkSession, source: TextFiles, fallback: TextFiles | None
) -> ExportCatalogue:
    """Catalogue the CSV files in ``source``, plus those in ``fallback`` if any export needs them.

    Files with the same relative name are treated as copies of one export. If both paths point to
    single files, they are treated as copies regardless of name.
    """
    store_files = _list_files(spark, source)
    local_files = fallback and _list_files(spark, fallback)
    if store_files is None and local_files is None:
        raise SourceUnavailableError(f"cannot read {source.path}, nor a fallback")
    if store_files is None:
        return _build_catalogue(spark, fallback, local_files, in_store=False)
    primary = _build_catalogue(spark, source, store_files, in_store=True)
    if local_files is None:
        return primary
    if source.is_one_file(spark) and fallback.is_one_file(spark):
        local_files = local_files.withColumn("name", F.lit(store_files.first()["name"]))
    readable_names = primary.files.where("readable").select(
        F.col("export_id").alias("name")
    )
    if local_files.join(readable_names, "name", "anti").isEmpty():
        return primary
    secondary = _build_catalogue(spark, fallback, local_files, in_store=False)
    return ExportCatalogue(
        primary.files.union(secondary.files), primary.lines.union(secondary.lines)
    )


def _list_files(spark: SparkSession, source: TextFiles) -> DataFrame | None:
    try:
        return source.listing(spark)
    except SPARK_EXCEPTIONS as error:
        log.warning("cannot reach %s: %s", source.path, error)
        return None


def _build_catalogue(
    spark: SparkSession, source: TextFiles, listing: DataFrame, *, in_store: bool
) -> ExportCatalogue:
    """Read all files in ``source``. On failure, retry ignoring bad files and mark them unreadable."""
    try:
        _, lines = read_numbered_lines(source.scan(spark))
        files = listing.withColumn("readable", F.lit(True))
    except SPARK_EXCEPTIONS as error:
        log.warning("cannot read all files at %s: %s", source.path, error)
        file_stats, lines = read_numbered_lines(
            source.scan(spark, **_IGNORE_BAD_FILES_OPTIONS)
        )
        files = stage(_check_files_readable(spark, source, listing, file_stats)).rows
    export_files = files.selectExpr(
        "file_id", "name AS export_id", f"{in_store} AS in_store", "readable"
    )
    return ExportCatalogue(export_files, lines)


def _check_files_readable(
    spark: SparkSession, source: TextFiles, listing: DataFrame, file_stats: DataFrame
) -> DataFrame:
    """Add a ``readable`` flag to each file in ``listing``.

    Compressed files are checked with a trial read. An uncompressed file is readable if all its
    bytes were read. ``file_stats`` does not show whether line endings took one byte or two, so the
    file is rescanned with LF as the only line separator to account for every byte.
    """
    is_compressed = F.col("file_id").rlike(_COMPRESSED_FILE_PATTERN)
    is_unreadable = any_of(source.unreadable(listing, is_compressed))
    byte_counts = (
        source.scan(spark, lineSep="\n", **_IGNORE_BAD_FILES_OPTIONS)
        .groupBy("file_id")
        .agg(F.sum(F.octet_length("raw_line") + 1).alias("n_bytes"))
    )
    max_bytes_read = F.zeroifnull(F.col("line_bytes") + 2 * F.col("n_lines"))
    unread_bytes = F.zeroifnull("file_size") - F.least(
        F.zeroifnull("n_bytes"), max_bytes_read
    )
    is_fully_read = unread_bytes.between(-1, _BOM_BYTES)
    return (
        listing.join(source.sizes(spark), "file_id", "left")
        .join(file_stats, "file_id", "left")
        .join(byte_counts, "file_id", "left")
        .withColumn(
            "readable", F.when(is_compressed, ~is_unreadable).otherwise(is_fully_read)
        )
    )
