"""Tests for the table routing job: delivery, rejected requests, crashes and expired messages.

All payloads are synthetic and all failures are simulated.
"""

import json
import logging
from dataclasses import dataclass, replace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from sortyard.jobs.delivery import redeliver, retry_refused
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE, MESSAGE_SCHEMA, RECORD_KEY
from sortyard.sinks.endpoint import HttpResponse
from sortyard.sinks.folders import format_part_name
from sortyard.sinks.rest_tables import RequestJournal, RestTables
from sortyard.sinks.tables import Inserted, OnError, ParquetTableSink, TableWriter
from sortyard.sources.tables import SCHEMAS
from sortyard.sources.topics import FolderTopic
from sortyard.streaming.running import UNTIL_CAUGHT_UP
from sortyard.streaming.table_routing import route_to_tables
from tests.support.cases import MESSAGES, count_records_for_route
from tests.support.rows import (
    MONDAY,
    collect_multiset,
    deliver_messages,
    keyed,
    message,
    payload,
)

N_ACCEPTED = count_records_for_route("accepted")
N_ALERTS = count_records_for_route("alert")
LISTED = payload(id="1", location="Boston")
UNLISTED = payload(id="2", location="Lyon")


@dataclass(frozen=True)
class FailingTables(ParquetTableSink):
    """Parquet sink that raises when inserting batch ``batch_no`` into ``table``."""

    table: str
    batch_no: int

    def insert(self, table, prepared, part, on_error):
        if (table, part) == (self.table, format_part_name(self.batch_no)):
            raise OSError("made-up failure")
        return super().insert(table, prepared, part, on_error)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(str(tmp_path / "raw"), files_per_batch=1)


@pytest.fixture
def run(spark, cities, topic, tmp_path):
    def run_until_caught_up(tables, on_error=OnError.STOP):
        checkpoint = str(tmp_path / "progress")
        return route_to_tables(
            spark, topic, cities, tables, checkpoint, UNTIL_CAUGHT_UP, on_error
        )

    return run_until_caught_up


def _make_recording_tables(base_dir, refused=None):
    """Build a REST sink with a fake endpoint that records each request in the ``wire`` file.

    The endpoint returns 400 if any record has the ID "bad"; otherwise it returns 503 for the
    ``refused`` table and 201 for all others.
    """
    requests_path = base_dir / "wire"
    base_dir.mkdir(exist_ok=True)

    def transport(url, headers, body):
        table_name = urlsplit(url).path.rpartition("/")[2]
        with requests_path.open("a") as file:
            file.write(json.dumps([table_name, json.loads(body)]) + "\n")
        if any(record.get("id") == "bad" for record in json.loads(body)):
            return HttpResponse(400, f"bad id from {headers['apikey']}")
        return (
            HttpResponse(503, "try later")
            if table_name == refused
            else HttpResponse(201)
        )

    return RestTables.recorder(str(base_dir / "journal"), transport)


def _read_recorded_requests(base_dir):
    return [
        tuple(json.loads(line)) for line in (base_dir / "wire").read_text().splitlines()
    ]


def test_sends_accepted_rows_first_and_skips_empty_routes(topic, run, tmp_path, caplog):
    caplog.set_level(logging.INFO, "sortyard")
    for payloads in ([UNLISTED, LISTED, b"not json"], [LISTED, b""]):
        deliver_messages(topic.path, *(message(*pair) for pair in enumerate(payloads)))
        run(_make_recording_tables(tmp_path))
    assert _read_recorded_requests(tmp_path) == [
        (ACCEPTED_TABLE, [{"id": "1", "country": "Boston"}]),
        (ALERT_TABLE, [{"id": "2", "country": "Lyon"}, {}]),
        (ACCEPTED_TABLE, [{"id": "1", "country": "Boston"}]),
    ]
    assert f"sent 2 rows to {ALERT_TABLE}" in caplog.text


def test_rejected_request_stops_job_and_restart_sends_only_undelivered_rows(
    topic, run, tmp_path
):
    deliver_messages(topic.path, message(1, LISTED), message(2, UNLISTED))
    expected_error = (
        f"{ALERT_TABLE} failed with status 503: 1 rows; the endpoint said: try later"
    )
    with pytest.raises(StreamingQueryException, match=expected_error):
        run(_make_recording_tables(tmp_path, refused=ALERT_TABLE))
    assert run(_make_recording_tables(tmp_path)) == {
        ACCEPTED_TABLE: Inserted(),
        ALERT_TABLE: Inserted(1),
    }
    assert [name for name, _ in _read_recorded_requests(tmp_path)] == [
        ACCEPTED_TABLE,
        ALERT_TABLE,
        ALERT_TABLE,
    ]


def test_rejected_rows_are_counted_and_retried_idempotently(
    spark, topic, run, tmp_path
):
    deliver_messages(topic.path, *MESSAGES[::2])
    deliver_messages(topic.path, *MESSAGES[1::2])
    failing_sink = replace(
        _make_recording_tables(tmp_path, refused=ACCEPTED_TABLE), record_bodies=False
    )
    totals = run(failing_sink, OnError.CONTINUE)
    assert totals == {
        ACCEPTED_TABLE: Inserted(0, N_ACCEPTED),
        ALERT_TABLE: Inserted(N_ALERTS),
    }
    logged_totals = keyed(failing_sink.journal.totals(spark))
    assert {name: Inserted(*counts) for name, counts in logged_totals.items()} == totals

    retry_sink = replace(
        _make_recording_tables(tmp_path / "retry"), max_connections=1, body_records=4
    )
    for _ in range(2):
        retry_refused(spark, failing_sink.journal, TableWriter(retry_sink))
    resent_df = retry_sink.journal.delivered_records(spark)
    assert collect_multiset(resent_df) == collect_multiset(
        failing_sink.journal.failed_records(spark), *resent_df.columns
    )
    assert (
        sum(len(body) for _, body in _read_recorded_requests(tmp_path / "retry"))
        == N_ACCEPTED
    )


def test_invalid_records_are_isolated_and_logged_with_error_response(
    spark, topic, run, tmp_path
):
    customer_ids = ["bad" if index in (3, 40) else str(index) for index in range(64)]
    deliver_messages(
        topic.path,
        *(
            message(0, payload(id=customer_id, location="Boston"))
            for customer_id in customer_ids
        ),
    )
    tables = replace(_make_recording_tables(tmp_path), isolate_refused=True)
    assert run(tables)[ACCEPTED_TABLE] == Inserted(62, 2)
    assert collect_multiset(
        tables.journal.outcomes(spark), "id", "outcome", "http_status", "response_body"
    ) == {
        **{
            (customer_id, "stored", None, None): 1
            for customer_id in customer_ids
            if customer_id != "bad"
        },
        ("bad", "refused", 400, "bad id from [access key]"): 2,
    }
    assert len(_read_recorded_requests(tmp_path)) == 23


def test_default_trigger_interval_is_five_seconds(
    spark, cities, topic, tmp_path, monkeypatch
):
    def capture_trigger(writer, **trigger_kwargs):
        raise InterruptedError(trigger_kwargs)

    monkeypatch.setattr(DataStreamWriter, "trigger", capture_trigger)
    deliver_messages(topic.path)
    tables = ParquetTableSink(str(tmp_path / "tables"))
    checkpoint = str(tmp_path / "progress")
    with pytest.raises(InterruptedError) as exc_info:
        route_to_tables(spark, topic, cities, tables, checkpoint)
    assert exc_info.value.args == ({"processingTime": "5000 milliseconds"},)


def test_insert_exception_logs_records_with_their_unique_keys(
    spark, topic, run, tmp_path
):
    def failing_transport(url, headers, body):
        raise RuntimeError("made-up failure")

    deliver_messages(topic.path, message(7, LISTED), message(8, LISTED))
    recording_sink = _make_recording_tables(tmp_path)
    endpoint = replace(recording_sink.endpoint, unique_key=RECORD_KEY)
    failing_sink = RestTables(
        replace(endpoint, transport=failing_transport),
        RequestJournal(str(tmp_path / "old")),
    )
    assert run(failing_sink, OnError.CONTINUE)[ACCEPTED_TABLE] == Inserted(n_failed=2)
    retry_refused(
        spark,
        failing_sink.journal,
        TableWriter(replace(recording_sink, endpoint=endpoint)),
    )
    expected_records = [
        {"message_id": n, "record_no": 1, "id": "1", "country": "Boston"}
        for n in (7, 8)
    ]
    assert _read_recorded_requests(tmp_path) == [(ACCEPTED_TABLE, expected_records)]


def test_restart_after_crash_between_inserts_writes_no_duplicates(
    spark, topic, run, tmp_path
):
    tables = ParquetTableSink(str(tmp_path / "tables"))
    deliver_messages(topic.path, message(1, LISTED), message(2, UNLISTED))
    deliver_messages(topic.path, message(3, LISTED), message(4, UNLISTED))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run(FailingTables(tables.path, ALERT_TABLE, batch_no=1))
    assert run(tables) == {ACCEPTED_TABLE: Inserted(), ALERT_TABLE: Inserted(1)}
    target_tables = keyed(tables.read(spark), "message_id", "target_table")
    assert target_tables == {
        1: ACCEPTED_TABLE,
        2: ALERT_TABLE,
        3: ACCEPTED_TABLE,
        4: ALERT_TABLE,
    }


def test_continue_policy_logs_and_skips_failed_insert(topic, run, tmp_path, caplog):
    deliver_messages(topic.path, message(1, LISTED), message(2, UNLISTED))
    deliver_messages(topic.path, message(3, LISTED), message(4, UNLISTED))
    failing_sink = FailingTables(str(tmp_path / "tables"), ACCEPTED_TABLE, batch_no=0)
    totals = run(failing_sink, OnError.CONTINUE)
    assert totals == {ACCEPTED_TABLE: Inserted(1, n_failed=1), ALERT_TABLE: Inserted(2)}
    assert f"failed for {ACCEPTED_TABLE}" in caplog.text


def test_continue_policy_skips_unreadable_batch(topic, run, tmp_path, caplog):
    deliver_messages(topic.path).write_bytes(b"made-up damage in place of Parquet")
    deliver_messages(topic.path, message(1, LISTED))
    totals = run(ParquetTableSink(str(tmp_path / "tables")), OnError.CONTINUE)
    assert totals == {ACCEPTED_TABLE: Inserted(1), ALERT_TABLE: Inserted()}
    assert "lost uncounted" in caplog.text


def test_skips_messages_that_expire_before_processing(spark, topic, run, tmp_path):
    tables = ParquetTableSink(str(tmp_path / "tables"))
    expiring_file = deliver_messages(topic.path, message(1, LISTED))
    with pytest.raises(StreamingQueryException):
        run(FailingTables(tables.path, ACCEPTED_TABLE, batch_no=0))
    expiring_file.unlink()
    deliver_messages(topic.path, message(2, LISTED))
    run(tables)
    assert keyed(tables.read(spark)).keys() == {2}


def test_redeliver_sends_only_undelivered_records(table, cities, tmp_path):
    messages_df = table(
        MESSAGE_SCHEMA, [message(n, payload(id=n, location="Paris")) for n in range(4)]
    )
    request_log = [
        (1, 0, 0, 3, ACCEPTED_TABLE, MONDAY, None),
        (2, 0, 1, 2, ACCEPTED_TABLE, MONDAY, 201),
    ]
    writer = TableWriter(_make_recording_tables(tmp_path))
    redeliver(
        table(SCHEMAS["request_log"], request_log),
        messages_df,
        cities,
        writer,
        "monday",
    )
    assert sorted(
        record["id"] for _, body in _read_recorded_requests(tmp_path) for record in body
    ) == ["0", "2"]
    assert writer.totals == {ACCEPTED_TABLE: Inserted(2), ALERT_TABLE: Inserted()}
