"""Tests for backfilling the accepted table and erasing deleted customers. All data is synthetic."""

import base64
import json
import shutil

import pytest

from sortyard.jobs.erasure import CustomerStores
from sortyard.jobs.stores import BackfillResult, backfill_table
from sortyard.schema import ARCHIVE_SCHEMA, STORED_SCHEMA
from sortyard.sinks.folders import Folder
from sortyard.sinks.rest_tables import RestTables
from sortyard.sinks.tables import Inserted, TableWriter
from tests.support.rows import MONDAY, collect_multiset, keyed, collect_tuples

# Matching payloads contain the deleted customer ID "gone"; non-matching ones have no deleted ID.
_MATCHING_PAYLOADS = [
    '{"id": "gone"}',
    '{"ID": "gone"}',
    '[{"id": "known"}, {"id": "gone"}]',
    json.dumps('{"id": "gone"}'),
    '{"id": "gone", "location": "Bos',
]
_NON_MATCHING_PAYLOADS = [
    '{"id": "known"}',
    '{"id": ""}',
    '{"id": "gon',
    '{"note": {"id": "gone"}}',
    "gone",
]


@pytest.fixture
def lines(table):
    def make_archive_df(texts):
        return table(
            ARCHIVE_SCHEMA, [(n, "file", MONDAY, text) for n, text in enumerate(texts)]
        )

    return make_archive_df


def test_backfill_sends_only_missing_customers_and_quarantines_corrupt_lines_with_file_name(
    spark, table, lines, tmp_path
):
    archive_df = lines(
        ['{"id": "1"}', '{"id":"1","age":""}', '{"age":"","id":"1"}', '{"id": "2', ""]
    )
    tables = RestTables.recorder(f"{tmp_path}/sent")
    quarantine = Folder(f"{tmp_path}/damaged")

    def run_backfill(name, *stored_ages):
        stored_df = table(
            STORED_SCHEMA, [(0, MONDAY, "1", None, None, age) for age in stored_ages]
        )
        return backfill_table(
            archive_df, stored_df, TableWriter(tables), quarantine, name
        )

    assert run_backfill("first", None, None) == BackfillResult(
        n_quarantined=2, sent=Inserted(1)
    )
    assert collect_multiset(quarantine.read(spark, ARCHIVE_SCHEMA), "file_name") == {
        ("file",): 2
    }
    assert run_backfill("second", None, "").sent == Inserted(0)
    assert collect_tuples(tables.journal.delivered_records(spark), "id", "age") == [
        ("1", "")
    ]


def test_erasure_finds_embedded_ids_and_purges_them_from_all_files(
    spark, table, lines, tmp_path
):
    payloads = _NON_MATCHING_PAYLOADS + _MATCHING_PAYLOADS
    envelopes = [
        json.dumps({"value": base64.b64encode(p.encode()).decode()}) for p in payloads
    ]
    customer_ids = ["known", "", None, "gone", " known"]
    stores = CustomerStores(str(tmp_path / "own"))
    stores.create(
        table(
            STORED_SCHEMA,
            [
                (row_id, MONDAY, customer_id)
                for row_id, customer_id in enumerate(customer_ids)
            ],
        ),
        lines(payloads),
        lines([*envelopes, envelopes[-1][:-3]]),
    )
    copied_stores = CustomerStores(
        shutil.copytree(stores.path, str(tmp_path / "inherited"))
    )
    source_df = table("id string", [("known",), ("known",), (None,)])

    reports = stores.erase_deleted(source_df)
    assert {
        name: (r.n_entries, r.n_damaged, r.left_to_remove)
        for name, r in reports.items()
    } == {
        "customers_usa": (2, 0, []),
        "usa_folder": (5, 2, []),
        "alerts_folder": (5, 1, []),
    }
    row_ids_on_disk = {
        name: sorted(
            keyed(spark.read.parquet(f"{stores.path}/{name}", recursiveFileLookup=True))
        )
        for name in reports
    }
    assert list(row_ids_on_disk.values()) == [
        [0, 1, 2],
        [0, 1, 2, 3, 4],
        [0, 1, 2, 3, 4, 10],
    ]
    assert not any(
        report.n_entries for report in stores.erase_deleted(source_df).values()
    )
    assert all(
        report.left_to_remove
        for report in copied_stores.erase_deleted(source_df).values()
    )
