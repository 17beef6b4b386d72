"""Erase customers deleted at the source from the accepted table and both output folders."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.jobs.archive import decode_envelopes, parse_records_leniently
from sortyard.jobs.payload_faults import recover_truncated_fields
from sortyard.jobs.stores import parse_accepted_lines
from sortyard.operators.skew import broadcast_if_small, lookup_join
from sortyard.operators.staging import stage
from sortyard.schema import ACCEPTED_TABLE, ARCHIVE_SCHEMA, STORED_SCHEMA
from sortyard.sinks.folders import PART_COLUMN
from sortyard.sinks.tiered import TieredFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure for one store.

    ``n_damaged`` counts corrupt lines that were retained and may still contain a deleted customer.
    ``left_to_remove`` lists subfolders from earlier runs that still contain erased entries.
    """

    n_entries: int
    n_damaged: int
    left_to_remove: Sequence[str]


@dataclass(frozen=True)
class _StoreSpec:
    """A store's schema, its key column, and a function extracting the ids its entries reference."""

    schema: str
    key: str
    named_ids: Callable[[DataFrame], DataFrame]


def _extract_row_ids(rows: DataFrame) -> DataFrame:
    return rows.select("row_id", "id", F.lit(False).alias("is_damaged"))


def _extract_accepted_line_ids(lines: DataFrame) -> DataFrame:
    parsed = parse_accepted_lines(lines)
    return _extract_payload_ids(
        parsed.withColumn("is_damaged", F.col("status") != "parsed")
    )


def _extract_alert_line_ids(lines: DataFrame) -> DataFrame:
    return _extract_payload_ids(
        decode_envelopes(lines).withColumn("is_damaged", ~F.col("is_intact"))
    )


def _extract_payload_ids(lines: DataFrame) -> DataFrame:
    """Return ids found by lenient parsing or truncation recovery, plus a row per corrupt line."""
    payloads = stage(lines.select("line_id", "payload", "is_damaged")).rows
    parsed = parse_records_leniently(payloads.withColumn("raw_line", F.lit("")))
    recovered = recover_truncated_fields(
        payloads.withColumnRenamed("line_id", "message_id")
    )
    ids = parsed.select("line_id", "id").union(recovered.select("message_id", "id"))
    corrupt_lines = payloads.where("is_damaged").select(
        "line_id", F.lit(None), "is_damaged"
    )
    return ids.withColumn("is_damaged", F.lit(False)).union(corrupt_lines)


_STORE_SPECS = {
    ACCEPTED_TABLE: _StoreSpec(STORED_SCHEMA, "row_id", _extract_row_ids),
    "usa_folder": _StoreSpec(ARCHIVE_SCHEMA, "line_id", _extract_accepted_line_ids),
    "alerts_folder": _StoreSpec(ARCHIVE_SCHEMA, "line_id", _extract_alert_line_ids),
}


@dataclass(frozen=True)
class CustomerStores:
    """The accepted table and both output folders, each stored in a subfolder of ``path``."""

    path: str

    def create(
        self, stored: DataFrame, accepted_lines: DataFrame, alert_lines: DataFrame
    ) -> None:
        """Create each of the three stores if it does not already exist."""
        for name, entries in zip(_STORE_SPECS, (stored, accepted_lines, alert_lines)):
            self._store(name).add(entries, version=0)

    def read(self, spark: SparkSession) -> Mapping[str, DataFrame]:
        """Return the current entries of each store, keyed by store name."""
        return {
            name: self._store(name).read(spark).drop(PART_COLUMN)
            for name in _STORE_SPECS
        }

    def erase_deleted(self, source: DataFrame) -> Mapping[str, ErasureResult]:
        """Delete in full every entry that references a non-empty id missing from ``source``.

        Payloads are parsed as leniently as during repair, covering base64, arrays, JSON embedded
        in strings, field names in any case, and truncated payloads. Each store is rewritten next
        to its old files and swapped in atomically, so an interrupted run is safe to retry. The
        old files are then deleted if this process wrote them, and reported otherwise.
        """
        with storage.scratch_scope():
            source_ids = stage(source.select("id").distinct()).rows
            return {name: self._erase(name, source_ids) for name in _STORE_SPECS}

    def _store(self, name: str) -> TieredFolder:
        return TieredFolder(
            storage.join_path(self.path, name), _STORE_SPECS[name].schema
        )

    def _erase(self, name: str, source_ids: DataFrame) -> ErasureResult:
        spark = source_ids.sparkSession
        store = self._store(name)
        spec = _STORE_SPECS[name]
        entries = store.read(spark).drop(PART_COLUMN)
        entry_ids = stage(spec.named_ids(entries).where("id != '' OR is_damaged")).rows
        deleted_ids = stage(
            entry_ids.select("id").dropna().distinct().join(source_ids, "id", "anti")
        )
        keys_to_erase = stage(
            lookup_join(entry_ids, deleted_ids, ["id"], "left_semi")
            .select(spec.key)
            .distinct()
        )

        def exclude_erased(df: DataFrame) -> DataFrame:
            return df.join(broadcast_if_small(keys_to_erase), spec.key, "anti")

        if keys_to_erase.n_rows:
            store.replace(exclude_erased(entries), store.newest_version(spark) + 1)
        store.expire(spark, retention_seconds=0)
        n_damaged = exclude_erased(entry_ids.where("is_damaged")).count()
        stale_paths = store.superseded_paths(spark)
        log.info(
            "%s: erased %d entries; %d damaged lines stay",
            name,
            keys_to_erase.n_rows,
            n_damaged,
        )
        if stale_paths:
            log.warning(
                "to finish erasing from %s, remove %s", name, ", ".join(stale_paths)
            )
        return ErasureResult(keys_to_erase.n_rows, n_damaged, stale_paths)
