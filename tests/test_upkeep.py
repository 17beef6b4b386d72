"""Tests for the side outputs of the maintenance jobs, using synthetic archived alerts."""

import base64
import json

from sortyard.jobs import archive, customers
from sortyard.jobs.revalidation import VersionedTables
from sortyard.operators.routing import route_strict
from sortyard.sinks.folders import Folder
from sortyard.sources.tables import SCHEMAS
from sortyard.sources.topics import FolderTopic
from tests.support.rows import (
    MONDAY,
    at,
    collect_multiset,
    keyed,
    payload,
    collect_tuples,
    write_rows,
)


def _envelope(content):
    return json.dumps({"value": base64.b64encode(content).decode()})


def _make_stored_row(row_id, country):
    return row_id, at(-row_id), "1", "Ana", None, "", None, country


def test_invalid_customers_are_quarantined_with_validation_errors(
    spark, table, tmp_path
):
    rows = [
        (1, " 07", "Ana", "Roy", "31", "A@example.com", "Boston"),
        (2, "C-2", "Ana", "Roy", "31", "nobody", "Boston"),
    ]
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "faulty")
    customers.clean_types(
        table(SCHEMAS["customer_records"], rows), clean_path, quarantine_path
    )
    clean_rows = collect_tuples(
        spark.read.parquet(clean_path),
        "customer_id",
        "age_years",
        "clean_email",
        "location",
    )
    assert clean_rows == [(7, 31, "a@example.com", "Boston")]
    quarantined_rows = collect_tuples(
        spark.read.parquet(quarantine_path), "id", "email", "faults"
    )
    assert quarantined_rows == [("C-2", "nobody", "id,email")]


def test_deduplication_is_idempotent(table, tmp_path):
    rows = [
        _make_stored_row(1, "Boston"),
        _make_stored_row(2, "Boston"),
        _make_stored_row(3, "boston"),
    ]
    stored_df = table(SCHEMAS["stored_customers"], rows)
    deduplicated_df, n_removed = customers.deduplicate_customers(
        stored_df, str(tmp_path / "once")
    )
    assert (keyed(deduplicated_df, "row_id", "n_copies"), n_removed) == (
        {2: 2, 3: 1},
        1,
    )
    assert (
        customers.deduplicate_customers(deduplicated_df, str(tmp_path / "twice"))[1]
        == 0
    )


def test_revalidation_after_interrupted_run_moves_invalid_rows_exactly_once(
    spark, table, cities, tmp_path
):
    rows = [
        _make_stored_row(1, "Boston"),
        _make_stored_row(2, "Lyon"),
        _make_stored_row(3, None),
    ]
    stored_df = table(SCHEMAS["stored_customers"], rows)
    tables = VersionedTables(str(tmp_path))
    write_rows(tmp_path / "_unfinished-run", SCHEMAS["stored_customers"], rows)
    moved_counts = []
    for _ in range(2):
        tables.create(stored_df)
        moved_counts.append(tables.revalidate(spark, cities))
    assert moved_counts == [2, 0]
    assert keyed(tables.accepted(spark)).keys() == {1}
    assert keyed(tables.alerts(spark)).keys() == {2, 3}


def test_compaction_writes_one_file_per_partition_and_quarantines_corrupt_lines(
    spark, table, tmp_path
):
    rows = [(n, f"file-{n}", at(days=n % 2), _envelope(b"x")) for n in range(20)]
    rows.append((20, "torn-file", MONDAY, '{"value": "e3'))
    quarantine_sink = Folder(str(tmp_path / "damaged"))
    output_path = tmp_path / "table"
    compacted_df = archive.compact_archive(
        table(SCHEMAS["alert_archive"], rows, 7), str(output_path), quarantine_sink
    )
    assert compacted_df.count() == 20
    partition_dirs = sorted(file.parent.name for file in output_path.rglob("*.parquet"))
    assert partition_dirs == ["written_date=2025-03-10", "written_date=2025-03-11"]
    assert (
        collect_tuples(quarantine_sink.read(spark, SCHEMAS["alert_archive"]))
        == rows[-1:]
    )


def test_redrive_republishes_repaired_alerts_and_quarantines_unrepaired_lines(
    spark, table, cities, tmp_path
):
    lines = [
        _envelope(payload(id="7")),
        _envelope(json.dumps('{"ID": "8", "Location": "Paris"}').encode()),
        _envelope(b'[{"id": "7"}, {"id": "9"}]'),
        "torn",
    ]
    archive_df = table(
        SCHEMAS["alert_archive"],
        [(n, "f", MONDAY, line) for n, line in enumerate(lines)],
    )
    source_df = table(
        "record_id bigint, id string, location string", [(1, "7", "Boston")]
    )
    topic = FolderTopic(str(tmp_path / "raw"))
    unrepaired_sink = Folder(str(tmp_path / "unrepaired"))
    archive.redrive(archive_df, source_df, cities, topic, unrepaired_sink)
    routed_df = route_strict(topic.read(spark, "payload binary"), cities)
    assert collect_multiset(routed_df, "id", "country", "route") == {
        ("7", "Boston", "accepted"): 2,
        ("8", "Paris", "accepted"): 1,
    }
    unrepaired_df = unrepaired_sink.read(
        spark, "line_id bigint, raw_line string, failed_records array<int>"
    )
    assert keyed(unrepaired_df) == {2: (lines[2], [2]), 3: ("torn", [1])}
