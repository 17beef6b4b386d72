"""Tests for ingesting CSV files and the customer table into the raw topic, using synthetic data."""

import gzip
import json
from collections import Counter
from functools import partial
from itertools import cycle

import pytest
from pyspark.sql import DataFrameReader

from sortyard.jobs.export_audits import audit_record_counts
from sortyard.jobs.ingest import ingest_csv, publish_changes
from sortyard.operators.csv_records import read_csv_lines
from sortyard.plans.exports import publish_customer_records
from sortyard.schema import FIELDS
from sortyard.settings import BROADCAST_THRESHOLD_BYTES
from sortyard.sinks.folders import Folder
from sortyard.sources.exports import ExportCatalogue, SourceUnavailableError
from sortyard.sources.tables import SCHEMAS
from sortyard.sources.text_files import TextFiles, read_numbered_lines
from sortyard.sources.topics import FolderTopic
from sortyard.streaming.running import UNTIL_CAUGHT_UP
from sortyard.streaming.watch_exports import start_export_stream
from tests.support import awkward
from tests.support.rows import at, collect_multiset, keyed, collect_tuples
from tests.support.sessions import LARGE_SCALE_CONFIG, new_session_with_config
from tests.support.streams import delete_checkpoint_commit


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def _write_source_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return TextFiles(str(folder))


def _read_published_records(spark, topic):
    records = [
        json.loads(payload)
        for (payload,) in collect_tuples(topic.read(spark, "payload binary"))
    ]
    return sorted(records, key=lambda record: record["id"])


def _make_exports(table, *contents):
    files = [
        (file_id, file_id, 0, at(file_id), True, True)
        for file_id in range(len(contents))
    ]
    lines = [
        (file_id, line_no, line)
        for file_id, content in enumerate(contents)
        for line_no, line in enumerate(content.split(b"\n"), 1)
    ]
    return ExportCatalogue(
        table(SCHEMAS["export_files"], files), table(SCHEMAS["export_lines"], lines, 2)
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, topic):
    lines = [
        "\ufeffid,first_name,location".encode(),
        '1,"A ""B"" Zoé","Boston, MA"'.encode(),
        b",,",
        b"",
        b"3,Ana",
        b"4,Ana,Boston,MA",
        b"5,Zo\xe9,Paris",
        b'6,"two',
        b"",
        b'lines", Paris ',
    ]
    files = {
        "a.csv": b"\r\n".join(lines),
        "b c.csv": b"note,id,id\nx,0,7\n",
        "empty.csv": b"",
    }
    report = ingest_csv(
        spark, _write_source_files(tmp_path / "store", files), None, topic
    )
    assert (report.n_published, report.n_unreadable) == (6, 0)
    assert _read_published_records(spark, topic) == [
        {"id": "", "first_name": "", "location": ""},
        {"id": "1", "first_name": 'A "B" Zoé', "location": "Boston, MA"},
        {"id": "3", "first_name": "Ana", "location": None},
        {"id": "4", "first_name": "Ana", "location": "Boston"},
        {"id": "6", "first_name": "two\n\nlines", "location": " Paris "},
        {"id": "7", "note": "x"},
    ]


def test_fallback_is_used_only_for_unreadable_exports(spark, tmp_path, topic, caplog):
    store_files = {
        "good.csv": b"id\nstore\n",
        "packed [1].csv.gz": gzip.compress(b"id\n" + b"packed\n" * 50),
        "empty.csv": b"",
        "broken.csv.gz": b"this is no archive",
        "lost.csv.gz": b"nor is this",
    }
    local_files = {
        "good.csv": b"id\nunused\n",
        "empty.csv": b"id\nunused\n",
        "broken.csv.gz": gzip.compress(b"id\nrescued\n"),
        "only here.csv": b"id\nlocal\n",
    }
    source = _write_source_files(tmp_path / "store", store_files)
    fallback = _write_source_files(tmp_path / "local", local_files)
    report = ingest_csv(spark, source, fallback, topic)
    id_counts = Counter(
        record["id"] for record in _read_published_records(spark, topic)
    )
    assert id_counts == {"store": 1, "packed": 50, "rescued": 1, "local": 1}
    assert collect_tuples(report.unreadable) == [("lost.csv.gz",)]
    assert "1 exports have no readable file" in caplog.text


def test_same_filename_in_different_subfolders_is_a_distinct_export(
    spark, tmp_path, topic
):
    _write_source_files(
        tmp_path / "store", {"north/a.csv": b"id\n1\n", "south/a.csv": b"id\n2\n"}
    )
    fallback = _write_source_files(
        tmp_path / "local", {"south/a.csv": b"id\nunused\n", "west/a.csv": b"id\n3\n"}
    )
    ingest_csv(spark, TextFiles.public(f"{tmp_path}/store/*/a.csv"), fallback, topic)
    assert _read_published_records(spark, topic) == [
        {"id": "1"},
        {"id": "2"},
        {"id": "3"},
    ]


def test_fallback_is_used_when_store_is_unreachable(spark, tmp_path, topic):
    fallback = _write_source_files(tmp_path / "local", {"copy.csv": b"id\n1\n"})
    ingest_csv(spark, TextFiles.public("nowhere://bucket/export.csv"), fallback, topic)
    assert _read_published_records(spark, topic) == [{"id": "1"}]


def test_single_file_source_and_fallback_are_paired_regardless_of_name(
    spark, tmp_path, topic
):
    _write_source_files(tmp_path, {"export.csv": b"", "copy.csv": b"id\n1\n"})
    source, fallback = (
        TextFiles(str(tmp_path / name)) for name in ("export.csv", "copy.csv")
    )
    assert ingest_csv(spark, source, fallback, topic).n_published == 0


def test_ingest_fails_when_no_source_is_available(spark, tmp_path, topic):
    with pytest.raises(SourceUnavailableError):
        ingest_csv(
            spark, TextFiles(str(tmp_path / "a")), TextFiles(str(tmp_path / "b")), topic
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = new_session_with_config(
        spark, {"spark.sql.files.maxPartitionBytes": "500"}
    )
    lines = {line_no: b"line %d" % line_no for line_no in range(1, 400)}
    text_df = _write_source_files(
        tmp_path, {"long.csv": b"\n".join(lines.values())}
    ).scan(session)
    assert len(collect_multiset(text_df, "split_start")) > 5
    assert keyed(read_numbered_lines(text_df)[1], "line_no", "raw_line") == lines


@pytest.mark.parametrize(
    "endings", [[b"\n"], [b"\r\n"], [b"\r"], [b"\r\n", b"\n", b"\r"]]
)
def test_all_line_endings_produce_the_same_records(spark, tmp_path, topic, endings):
    lines = [b"id,location", b"1,Boston", b"", b'2,"two', b'lines"', b"3,"]
    content = b"".join(line + ending for line, ending in zip(lines, cycle(endings)))
    files = {
        "a.csv": content,
        "forces a check of all files.csv.gz": b"this is no archive",
    }
    ingest_csv(
        spark,
        _write_source_files(tmp_path / "store", files),
        None,
        topic,
        beside=["line_no"],
    )
    assert [row["location"] for row in _read_published_records(spark, topic)] == [
        "Boston",
        "two\nlines",
        "",
    ]
    assert sorted(collect_tuples(topic.read(spark, "line_no bigint"))) == [
        (2,),
        (4,),
        (6,),
    ]


def test_public_bucket_is_read_with_anonymous_credentials(spark, tmp_path, monkeypatch):
    captured = {}
    set_options = DataFrameReader.options
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **opts: captured.update(opts) or set_options(self, **opts),
    )
    TextFiles.public(str(tmp_path)).scan(spark)
    provider = captured["fs.s3a.aws.credentials.provider"]
    assert provider == "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"


def test_long_multiline_cell_is_parsed_intact(table):
    cell = "\n".join(['a,b ""c""', "", "d"] * 50_000)
    exports = _make_exports(
        table, f'id,location,age\n1,"{cell}","two\nlines"\n2,Boston,3'.encode()
    )
    parsed = read_csv_lines(exports.files.select("file_id"), exports.lines)
    assert keyed(parsed.customers(), "id", "location", "age") == {
        "1": (cell.replace('""', '"'), "two\nlines"),
        "2": ("Boston", "3"),
    }


def test_unbalanced_quotes_do_not_corrupt_other_records(table):
    exports = _make_exports(
        table,
        b'id,location\n1,5" Road\n2,"two\nlines"\n3,"never closed\n4,Boston',
        b'id,location\n5,"not closed by\n6,a\n7,"the next\ncell"',
        b'id,"location\n8,"Paris, TX"\n9,6 foot 2"',
    )
    parsed = read_csv_lines(exports.files.select("file_id"), exports.lines)
    assert keyed(parsed.customers(), "id", "location") == {
        "1": '5" Road',
        "2": "two\nlines",
        "3": "never closed",
        "4": "Boston",
        "5": "not closed by",
        "6": "a",
        "7": "the next\ncell",
        "8": "Paris, TX",
        "9": '6 foot 2"',
    }


def test_many_files_with_same_header_are_read_without_shuffling_lines(spark, table):
    session = new_session_with_config(
        spark, {**LARGE_SCALE_CONFIG, BROADCAST_THRESHOLD_BYTES.key: "16000"}
    )
    content = ",".join(FIELDS).encode() + b"\n1"
    exports = _make_exports(partial(table, session=session), *[content] * 100)
    records_df = read_csv_lines(
        exports.files.select("file_id"), exports.lines
    ).customers()
    assert collect_multiset(records_df, "id") == {("1",): 100}
    assert (
        "SortMergeJoin"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )


def test_records_with_invalid_encoding_are_quarantined_intact(spark, table, tmp_path):
    quarantine = Folder(str(tmp_path))
    exports = _make_exports(table, b'id,age\n1,2\n"3\n\xe9",4\n5\n6,7,')
    assert collect_tuples(audit_record_counts(exports, quarantine)) == [
        (0, 4, 3, 1, 1, 1)
    ]
    quarantined_df = quarantine.read(
        spark, "file_id bigint, line_no bigint, raw_record binary"
    )
    assert collect_tuples(quarantined_df) == [(0, 3, b'"3\n\xe9",4')]


def test_only_added_records_are_published_as_changes(spark, table, topic):
    changes_df = publish_changes(
        _make_exports(table, b"id\n1\n2\n2", b"id\n3\n2"), topic
    )
    assert collect_multiset(
        changes_df.where("export_id = 1"), "id", "change_kind"
    ) == Counter([("3", "added"), ("1", "removed")])
    assert [record["id"] for record in _read_published_records(spark, topic)] == [
        "1",
        "2",
        "3",
    ]


def test_export_stream_publishes_each_file_once_across_restarts(spark, tmp_path, topic):
    checkpoint = tmp_path / "checkpoint"
    for name in ("first.csv", "equal.csv"):
        source = _write_source_files(tmp_path / "store", {name: b"id\n1\n\n1\n"})
        start_export_stream(
            spark, source, topic, str(checkpoint), UNTIL_CAUGHT_UP
        ).awaitTermination()
        if name == "first.csv":
            delete_checkpoint_commit(checkpoint, 0)
    source_positions = collect_tuples(
        topic.read(spark, "file_id string, line_no bigint")
    )
    assert sorted(
        (uri.rpartition("/")[2], line_no) for uri, line_no in source_positions
    ) == [
        ("equal.csv", 2),
        ("equal.csv", 4),
        ("first.csv", 2),
        ("first.csv", 4),
    ]


def test_publishing_preserves_all_customer_records(spark, awkward_dir):
    published = collect_tuples(publish_customer_records(spark, awkward_dir))
    expected = Counter(row[1:] for row in awkward.tables()["customer_records"])
    assert Counter(row[1:-1] for row in published) == expected
    for json_text, *values, n_nulls in published:
        assert (json.loads(json_text), n_nulls) == (
            dict(zip(FIELDS, values)),
            values.count(None),
        )
