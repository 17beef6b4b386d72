"""Tests that Arrow batches in Python workers stay bounded regardless of how much a task posts.

All customer records and error responses are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from threading import Event

import pytest

from sortyard.jobs.delivery import retry_refused
from sortyard.operators import packing
from sortyard.schema import ACCEPTED_TABLE, ALERT_TABLE, CUSTOMER_SCHEMA
from sortyard.sinks import endpoint
from sortyard.sinks.rest_tables import RequestJournal, RestTables
from sortyard.sinks.tables import Inserted, OnError, TableWriter
from sortyard.sources.topics import FolderTopic
from sortyard.streaming.running import UNTIL_CAUGHT_UP
from sortyard.streaming.table_routing import route_to_tables, start_insert_stream
from tests.support.rows import deliver_messages, keyed, message, payload
from tests.support.sessions import new_session_with_config

# About 8 MB of records, split into request bodies of about 250 KB each.
_IDS = [str(i) for i in range(32_000)]
_LONG_NAME = "x" * 200
_MAX_BUFFERED_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def largest_batch(monkeypatch, tmp_path):
    """Provide a function that returns the largest Arrow batch size, in bytes, at the given stages.

    ``taken`` and ``given`` are the input and output batches of a task that posts requests.
    ``packed`` is the input batches of the step that packs records into request bodies.
    """
    post_all, pack = endpoint._post_all, packing._pack

    def record_sizes(batches, stage):
        for batch in batches:
            with (tmp_path / stage).open("a") as size_log:
                size_log.write(f"{batch.nbytes}\n")
            yield batch

    def instrumented_post_all(*args):
        *options, batches = args
        return record_sizes(post_all(*options, record_sizes(batches, "taken")), "given")

    def instrumented_pack(batches, **limits):
        return pack(record_sizes(batches, "packed"), **limits)

    def get_max_batch_bytes(*stages):
        return max(
            int(size)
            for stage in stages
            for size in (tmp_path / stage).read_text().split()
        )

    monkeypatch.setattr(endpoint, "_post_all", instrumented_post_all)
    monkeypatch.setattr(packing, "_pack", instrumented_pack)
    return get_max_batch_bytes


def _make_backlog_topic(folder, *locations):
    payloads = (
        payload(
            id=id_, last_name=_LONG_NAME, location=locations[int(id_) % len(locations)]
        )
        for id_ in _IDS
    )
    deliver_messages(folder, *(message(*pair) for pair in enumerate(payloads)))
    return FolderTopic(str(folder))


def test_batches_are_bounded_for_backlog_in_one_trigger_interval(
    spark, cities, largest_batch, tmp_path
):
    stream = _make_backlog_topic(tmp_path / "raw", "Boston").read_stream(spark)
    tables = RestTables.recorder(f"{tmp_path}/journal")
    query = start_insert_stream(
        stream, cities, TableWriter(tables), f"{tmp_path}/progress"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    totals = keyed(tables.journal.totals(spark))
    assert totals == {ACCEPTED_TABLE: (len(_IDS), 0), ALERT_TABLE: (0, 0)}
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES


def test_batches_are_bounded_when_catching_up_both_tables(
    spark, cities, largest_batch, tmp_path
):
    topic = _make_backlog_topic(tmp_path / "raw", "Boston", "Lyon")
    tables = RestTables.recorder(f"{tmp_path}/journal")
    route_to_tables(
        spark, topic, cities, tables, f"{tmp_path}/progress", UNTIL_CAUGHT_UP
    )
    delivered = keyed(tables.journal.delivered_records(spark), "id", "target_table")
    assert delivered == {
        id_: ALERT_TABLE if int(id_) % 2 else ACCEPTED_TABLE for id_ in _IDS
    }
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES


def test_batches_are_bounded_when_catching_up_with_high_arrow_limit(
    spark, cities, largest_batch, tmp_path
):
    session = new_session_with_config(spark, {_ARROW_BATCH_BYTES_KEY: "256m"})
    topic = _make_backlog_topic(tmp_path / "raw", "Boston", "Lyon")
    tables = RestTables.recorder(f"{tmp_path}/journal")
    route_to_tables(
        session, topic, cities, tables, f"{tmp_path}/progress", UNTIL_CAUGHT_UP
    )
    totals = keyed(tables.journal.totals(spark))
    assert totals == dict.fromkeys([ACCEPTED_TABLE, ALERT_TABLE], (len(_IDS) // 2, 0))
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES


def _make_customers_df(table, session):
    rows = ((ACCEPTED_TABLE, id_, _LONG_NAME) for id_ in _IDS)
    return table(f"target_table string, {CUSTOMER_SCHEMA}", rows, session=session)


@pytest.mark.parametrize(
    ("own_limit", "bounded"), [(None, ["taken", "given"]), ("64m", ["given"])]
)
def test_full_table_insert_bounds_batches_and_preserves_session_config(
    spark, table, largest_batch, tmp_path, own_limit, bounded
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = new_session_with_config(
        spark, {config_key: own_limit} if own_limit else {}
    )
    tables = RestTables.recorder(f"{tmp_path}/journal")
    TableWriter(tables).insert(_make_customers_df(table, session), "customers")
    assert keyed(tables.journal.delivered_records(spark), "id").keys() == set(_IDS)
    assert largest_batch(*bounded) < _MAX_BUFFERED_BYTES
    assert session.conf.get(config_key, None) == own_limit


@dataclass(frozen=True)
class _BlockingJournal(RequestJournal):
    """Request log that blocks an insert just before it posts, until ``released`` is set."""

    reached: Event = field(default_factory=Event)
    released: Event = field(default_factory=Event)

    def record(self, table, requests, part):
        self.reached.set()
        assert self.released.wait(120)
        return super().record(table, requests, part)


@pytest.mark.parametrize("own_limit", [None, "256m"])
def test_concurrent_inserts_bound_batches_and_preserve_session_config(
    spark, table, largest_batch, tmp_path, own_limit
):
    session = new_session_with_config(
        spark, {_ARROW_BATCH_BYTES_KEY: own_limit} if own_limit else {}
    )
    recorder = RestTables.recorder(str(tmp_path))
    bodies = recorder.prepare(_make_customers_df(table, session))
    journals = [_BlockingJournal(f"{tmp_path}/{name}") for name in ("early", "late")]
    futures = []
    with ThreadPoolExecutor() as pool:
        for journal in journals:
            tables = replace(recorder, journal=journal)
            futures.append(
                pool.submit(tables.insert, ACCEPTED_TABLE, bodies, "all", OnError.STOP)
            )
            assert journal.reached.wait(120)
        for journal, future in zip(journals, futures, strict=True):
            journal.released.set()
            assert future.result() == Inserted(len(_IDS))
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES
    assert session.conf.get(_ARROW_BATCH_BYTES_KEY, None) == own_limit


def test_batches_are_bounded_when_retrying_rejected_requests(
    spark, table, largest_batch, tmp_path
):
    failing_tables = RestTables.recorder(
        f"{tmp_path}/first", lambda *_: endpoint.HttpResponse(503)
    )
    TableWriter(failing_tables, OnError.CONTINUE).insert(
        _make_customers_df(table, spark), "customers"
    )
    retry_tables = RestTables.recorder(f"{tmp_path}/retry")
    retry_refused(spark, failing_tables.journal, TableWriter(retry_tables))
    assert keyed(retry_tables.journal.delivered_records(spark), "id").keys() == set(
        _IDS
    )
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES


def test_batches_are_bounded_when_retrying_abandoned_requests_on_one_connection(
    spark, table, largest_batch, tmp_path
):
    session = new_session_with_config(spark, {_ARROW_BATCH_BYTES_KEY: "256m"})
    failing_tables = RestTables.recorder(f"{tmp_path}/first")
    failing_tables.give_up(
        ACCEPTED_TABLE,
        failing_tables.prepare(_make_customers_df(table, session)),
        "customers",
    )
    retry_tables = replace(RestTables.recorder(f"{tmp_path}/retry"), max_connections=1)
    retry_refused(session, failing_tables.journal, TableWriter(retry_tables))
    assert keyed(retry_tables.journal.delivered_records(spark), "id").keys() == set(
        _IDS
    )
    assert largest_batch("packed") < _MAX_BUFFERED_BYTES
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES


def test_batches_are_bounded_when_bisecting_to_isolate_rejected_records(
    spark, table, largest_batch, tmp_path
):
    def reject_ids_ending_in_000(url, headers, body):
        return endpoint.HttpResponse(400 if b'000"' in body else 201)

    recorder = RestTables.recorder(f"{tmp_path}/journal", reject_ids_ending_in_000)
    tables = replace(recorder, isolate_refused=True)
    TableWriter(tables).insert(_make_customers_df(table, spark), "customers")
    outcomes = keyed(tables.journal.outcomes(spark), "id", "outcome")
    assert outcomes == {
        id_: "refused" if id_.endswith("000") else "stored" for id_ in _IDS
    }
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES


def test_batches_are_bounded_when_all_records_get_large_error_responses(
    spark, table, largest_batch, tmp_path
):
    ids, error_body = _IDS[:100], "no " * 20_000
    recorder = RestTables.recorder(
        f"{tmp_path}/journal", lambda *_: endpoint.HttpResponse(400, error_body)
    )
    tables = replace(recorder, isolate_refused=True)
    rows = ((ACCEPTED_TABLE, id_) for id_ in ids)
    TableWriter(tables).insert(
        table(f"target_table string, {CUSTOMER_SCHEMA}", rows), "customers"
    )
    response_bodies = keyed(tables.journal.outcomes(spark), "id", "response_body")
    assert response_bodies == dict.fromkeys(ids, error_body)
    assert largest_batch("taken", "given") < _MAX_BUFFERED_BYTES
