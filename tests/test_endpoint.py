"""Tests for building and posting request bodies. No test opens a network connection."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest

from sortyard.jobs.delivery import pack_customers
from sortyard.operators.packing import pack_bodies
from sortyard.plans.operations import pack_request_bodies
from sortyard.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, RECORD_KEY
from sortyard.sinks.endpoint import HttpResponse, Endpoint, _post_all
from sortyard.sinks.rest_tables import RequestJournal, RestTables
from sortyard.sinks.tables import Inserted, OnError, TableWriter
from sortyard.sources.tables import SCHEMAS
from tests.support.rows import collect_multiset, collect_tuples
from tests.support.sessions import new_session_with_config
from tests.support.stated import REFERENCE_SQL, run_sql

# The API key and URL are test placeholders.
API_KEY = "made-up-key"
ENDPOINT = Endpoint("https://database.invalid/", API_KEY)

_ROUTED_SCHEMA = f"target_table string, {CUSTOMER_SCHEMA}"


@pytest.fixture
def network(monkeypatch):
    """Mock the network: record calls in ``requests`` and raise ``error`` if it is set."""
    network = SimpleNamespace(requests=[], error=None)

    def fake_open(opener, request, timeout):
        network.requests.append(request)
        if network.error:
            raise network.error
        return nullcontext(SimpleNamespace(status=201))

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", fake_open)
    return network


def _post_and_isolate_failures(records):
    """Post ``records`` in one body to an endpoint that requires ids; return the final requests."""

    def reject_missing_ids(url, headers, body):
        return HttpResponse(400 if b'"id":null' in body or b"{}" in body else 201)

    body = json.dumps(records, separators=(",", ":"), ensure_ascii=False)
    bodies = pa.record_batch(
        {"target_table": ["a"], "body": [body], "n_records": [len(records)]}
    )
    requests = _post_all(
        replace(ENDPOINT, transport=reject_missing_ids), True, True, [bodies]
    )
    return collect_tuples(
        pa.Table.from_batches(requests), "body", "n_records", "http_status"
    )


def test_insert_sends_authenticated_post(network):
    assert ENDPOINT.post("customers_usa", b"[{}]") == HttpResponse(201)
    (request,) = network.requests
    assert (request.method, request.data) == ("POST", b"[{}]")
    assert request.full_url == "https://database.invalid/rest/v1/customers_usa"
    assert {name.lower(): value for name, value in request.header_items()} == {
        "apikey": API_KEY,
        "authorization": f"Bearer {API_KEY}",
        "content-type": "application/json",
        "prefer": "return=minimal",
    }


def test_insert_with_unique_key_ignores_duplicates(network):
    replace(ENDPOINT, unique_key=RECORD_KEY).post("customers_usa", b"[{}]")
    (request,) = network.requests
    assert request.selector == "/rest/v1/customers_usa?on_conflict=message_id,record_no"
    assert request.get_header("Prefer") == "return=minimal,resolution=ignore-duplicates"


def test_http_error_returns_status_and_reason_with_key_redacted(network):
    reason = io.BytesIO(f"no such column; you sent {API_KEY}".encode())
    network.error = urllib.error.HTTPError(ENDPOINT.base_url, 400, "bad", {}, reason)
    response = ENDPOINT.post("customers_usa", b"[{}]")
    assert response == HttpResponse(400, "no such column; you sent [access key]")


@pytest.mark.parametrize(
    ("answers", "n_tries"),
    [([503, 429, 201], 3), ([503] * 9, 4), ([400, 201], 1), ([None, 201], 1)],
)
def test_retries_only_when_throttled_or_unavailable(answers, n_tries):
    remaining_statuses = iter(answers)
    retrying_endpoint = replace(ENDPOINT, retries=3, pause_seconds=0)
    endpoint = replace(
        retrying_endpoint, transport=lambda *_: HttpResponse(next(remaining_statuses))
    )
    assert endpoint.post("customers_usa", b"[{}]").status == answers[n_tries - 1]
    assert list(remaining_statuses) == answers[n_tries:]


def test_timeout_returns_no_status_and_does_not_log_key(network, caplog):
    network.error = TimeoutError("timed out")
    assert ENDPOINT.post("customers_usa", b"[{}]") == HttpResponse(None)
    assert "no answer" in caplog.text
    assert API_KEY not in caplog.text + repr(ENDPOINT)


def test_key_with_newline_is_rejected_without_leaking_it():
    with pytest.raises(ValueError, match="printable") as exc_info:
        Endpoint(ENDPOINT.base_url, f"{API_KEY}\n")
    assert API_KEY not in str(exc_info.value)


def test_requests_with_no_response_are_logged_without_key(spark, table, tmp_path):
    request_log = RequestJournal(str(tmp_path))
    writer = TableWriter(
        RestTables(Endpoint("nowhere://database", API_KEY), request_log),
        OnError.CONTINUE,
    )
    writer.insert(table(_ROUTED_SCHEMA, [("customers_usa", "1")]), "first")
    assert writer.totals["customers_usa"] == Inserted(n_failed=1)
    assert collect_tuples(request_log.requests(spark)) == [
        (
            "customers_usa",
            '[{"id":"1"}]',
            1,
            "nowhere://database/rest/v1/customers_usa",
            None,
            None,
        )
    ]


@pytest.mark.parametrize(("refused", "n_parses"), [((), 0), ((3, 40, 41), 1)])
def test_bisection_parses_body_at_most_once(refused, n_parses):
    records = [{"id": None if i in refused else str(i)} for i in range(64)]
    with patch("json.loads", wraps=json.loads) as loads:
        requests = _post_and_isolate_failures(records)
    assert loads.call_count == n_parses
    assert [record for body, _, _ in requests for record in json.loads(body)] == records
    assert [n_records for _, n_records, status in requests if status == 400] == [
        1
    ] * len(refused)


def test_bisection_preserves_null_empty_duplicate_and_edge_case_records():
    # Synthetic records; one id mimics the JSON delimiter between two records.
    records = [
        {"id": '"},{"id":"\\'},
        {"id": "", "country": "é\n\N{GRINNING FACE}"},
        {"id": "1", "message_id": 2**63 - 1},
        {"id": None},
        {},
        {"id": "1"},
        {"id": "1"},
    ]
    assert _post_and_isolate_failures(records) == [
        (json.dumps(records[:3], separators=(",", ":")), 3, 201),
        ('[{"id":null}]', 1, 400),
        ("[{}]", 1, 400),
        ('[{"id":"1"},{"id":"1"}]', 2, 201),
    ]


def test_bodies_are_packed_across_arrow_batches(spark, table):
    session = new_session_with_config(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    rows = [("ab"[i % 3 == 0], str(i)) for i in range(36)]
    bodies = collect_tuples(
        pack_bodies(table(_ROUTED_SCHEMA, rows, session=session), max_records=10)
    )
    sizes = sorted(
        (name, len(json.loads(body)), n_records) for name, body, n_records in bodies
    )
    assert sizes == [
        ("a", 4, 4),
        ("a", 10, 10),
        ("a", 10, 10),
        ("b", 2, 2),
        ("b", 10, 10),
    ]
    unpacked = [
        (name, record["id"]) for name, body, _ in bodies for record in json.loads(body)
    ]
    assert sorted(unpacked) == sorted(rows)


def test_bodies_split_at_max_bytes_and_oversized_record_gets_own_body(table):
    ids = ["1", "é", "3", "x" * 50, "5", "6", "7"]
    bodies_df = pack_bodies(
        table(_ROUTED_SCHEMA, [("a", record_id) for record_id in ids]), max_bytes=34
    )
    packed = [
        [record["id"] for record in json.loads(body)]
        for (body,) in collect_tuples(bodies_df, "body")
    ]
    assert packed == [["1", "é"], ["3"], ["x" * 50], ["5", "6", "7"]]


def test_null_fields_are_omitted_unless_keep_nulls_is_set(table):
    df = table(_ROUTED_SCHEMA, [("a", None), ("a", "")])
    assert pack_bodies(df).first().body == '[{},{"id":""}]'
    records_with_nulls = json.loads(pack_bodies(df, keep_nulls=True).first().body)
    assert [tuple(record) for record in records_with_nulls] == [CUSTOMER_COLUMNS] * 2


def test_rows_spread_across_partitions_are_packed_into_one_body(table, cities):
    rows = [
        (n, str(n), None, None, None, None, "Boston" if n >= 8 else "Lyon")
        for n in range(88)
    ]
    bodies_df = pack_customers(
        table(SCHEMAS["customer_records"], rows, n_files=8), cities, 10
    )
    assert collect_tuples(
        bodies_df.where("target_table = 'customers_alerts'"), "n_records"
    ) == [(8,)]


def test_packed_records_match_reference_sql(spark, awkward_dir):
    unpacked = Counter(
        (name, *map(record.get, CUSTOMER_COLUMNS))
        for name, body, _ in collect_tuples(pack_request_bodies(spark, awkward_dir))
        for record in json.loads(body)
    )
    assert unpacked == collect_multiset(
        run_sql(REFERENCE_SQL["post_customer_table"], awkward_dir)
    )
