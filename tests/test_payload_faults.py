"""Tests for field recovery and clustering of corrupt payloads. All payloads are synthetic."""

import base64
import json
from collections import Counter

from sortyard.jobs.payload_faults import (
    cluster_corrupt_payloads,
    recover_truncated_fields,
)
from sortyard.schema import FIELDS
from sortyard.sources.tables import SCHEMAS
from tests.support import plain
from tests.support.rows import MONDAY, keyed, collect_tuples


def test_recovers_only_fields_completed_before_truncation(messages):
    fields = {
        "note": {"id": "inner", "text": '}, "'},
        "id": 1234,
        "first_name": 'A "B" \\ é😀',
        "age": [3, {"a": None}],
        "email": None,
        "location": "Boston, MA",
    }
    payload, end_offsets = b" {", {}
    for name, value in fields.items():
        payload += f'"{name}" : {json.dumps(value, ensure_ascii=False)}'.encode()
        end_offsets[name] = len(payload) + (0 if isinstance(value, str) else len(" ,"))
        payload += b" , "
    expected = {}
    for end in range(len(payload)):
        complete_fields = {
            name: value for name, value in fields.items() if end_offsets[name] <= end
        }
        if plain.fields_of(complete_fields) != plain.NULL_FIELDS:
            expected[end] = plain.fields_of(complete_fields)
    truncated_df = messages([payload[:end] for end in range(len(payload))])
    assert (
        keyed(recover_truncated_fields(truncated_df), "message_id", *FIELDS) == expected
    )


def test_recovery_stops_at_first_syntax_error_and_skips_other_messages(messages):
    payloads = [
        b'{"id": "1", "age": tru, "location": "Boston"}',
        b'{"id": "1", "id": "2", "id": "3',
        b'{"id": "whole"}',
        b'[{"id": "in an array", ',
        b"{",
        None,
    ]
    recovered = keyed(
        recover_truncated_fields(messages(payloads)), "message_id", "id", "location"
    )
    assert recovered == {0: ("1", None), 1: ("2", None)}


def test_clusters_payloads_by_fault_type_and_template(messages, table):
    hosts = [f"node{letter}" for letter in "abcdefgh"]
    payloads_by_cluster = {
        ("cut_object", None): [b'{"id": "1", "loc', b'{"id', b'{"id'],
        ("malformed_object", None): [b'{"id": }'],
        ("array_of_records", None): [b'[{"id": "1"}]', b"[]"],
        ("cut_array", None): [b'[{"id": "1"}, {'],
        ("json_inside_string", None): [json.dumps('{"id": "1"}').encode()],
        ("bare_scalar", None): [b"42", b"null", b'"text"'],
        ("binary_data", None): [b"\xff\xfe\x00"],
        ("comma_delimited", None): [b"1,Ana,Roy,31,Boston"],
        ("plain_text", "timeout on * after # ms"): [
            f"timeout on {host} after {7 * n} ms".encode()
            for n, host in enumerate(hosts)
        ],
        ("plain_text", "heartbeat"): [b"heartbeat"] * 4,
    }
    live_payloads = [
        payload for payloads in payloads_by_cluster.values() for payload in payloads
    ]
    envelope = json.dumps({"value": base64.b64encode(b'{"age').decode()})
    archive_df = table(
        SCHEMAS["alert_archive"], [(1, "a", MONDAY, envelope), (2, "a", MONDAY, "{}")]
    )
    clusters = cluster_corrupt_payloads(
        messages([*live_payloads, b"{}", b"", None]), archive_df
    ).toArrow()
    cluster_sizes = collect_tuples(
        clusters, "fault", "template", "n_live", "n_archived"
    )
    assert {row[:2]: row[2:] for row in cluster_sizes} == {
        cluster_key: (len(payloads), int(cluster_key[0] == "cut_object"))
        for cluster_key, payloads in payloads_by_cluster.items()
    }
    for fault, template, example in collect_tuples(
        clusters, "fault", "template", "example"
    ):
        candidates = [*payloads_by_cluster[fault, template], b'{"age']
        assert example in [payload.decode(errors="replace") for payload in candidates]


def test_rare_templates_are_not_merged_into_frequent_template(messages, table):
    rare_counts = {"disk quota exceeded": 40, "invalid token supplied": 40}
    rare_counts |= {f"no route to {host}": 1 for host in ("alpha", "beta", "gamma")}
    for n_common in (1, 1000):
        payloads = Counter({"connection reset": n_common, **rare_counts}).elements()
        clusters_df = cluster_corrupt_payloads(
            messages(payloads), table(SCHEMAS["alert_archive"], [])
        )
        assert keyed(clusters_df, "template", "n_payloads") == {
            "connection reset": n_common,
            "disk quota exceeded": 40,
            "invalid token supplied": 40,
            "no route to *": 3,
        }
