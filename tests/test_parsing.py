"""Tests for parsing payloads into records. All malformed payloads are synthetic."""

import json
from random import Random

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from sortyard.operators.parsing import parse_messages, parse_records
from sortyard.plans.steps import payloads_as_text
from sortyard.plans.stream_steps import copy_topic_as_text
from sortyard.schema import FIELDS
from tests.support import awkward, plain
from tests.support.rows import collect_multiset, keyed, collect_tuples

PAYLOADS = [
    b'{"id": "1", "location": "Boston"}',
    b' \r\n{"location":" Bos\\u0074on\\n","id":"1"}\t',
    b'{"id": 20, "age": true, "email": {"a": [1, null]}, "location": [ "x" ], "other": 1}',
    b'{"id": 123456789012345678901234567890}',
    b'{"id": "first", "id": "last", "age": "3", "age": null}',
    b'{"ID": "1", "Location": "Boston", "p": {"id": "2"}}',
    b'{"id": "1", "_unparsed": "a member like any other"}',
    b'{"first_name": "Zo\xe9"}',
    b'{"location": "' + b"x" * 200_000 + b'"}',
    b"{}",
    b'{"id": "1", "location": "Boston"',
    b'{"id": "1", "age": {"years": 3}',
    b'{"id": "1", "location": Boston}',
    b'{"id": "1",}',
    b'[{"id": "1"}, {}, {"id": "1"}]',
    b'[{"id": "1"}, {"id": "2"',
    b'[{"id": "1"}',
    b"[]",
    b'"{\\"id\\": \\"1\\"}"',
    b'\xef\xbb\xbf{"id": "1"}',
    b"null",
    b"42",
    b"not json",
    b"\xff\xfe\x00",
    b" \xf0",
    b"\x80{}",
    b'{"id": "\xf0"}',
    " ".encode(),
    b" \t\r\n",
    b"",
    None,
]

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a "\\é😀', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text("ab"), children, max_size=2),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from([*FIELDS, "Id", "note"]), JSON_VALUES | st.text()
)


def _assert_matches_reference_parser(messages, payloads):
    parsed = keyed(parse_messages(messages(payloads)), "message_id", "status", *FIELDS)
    assert {payloads[message_id]: row for message_id, row in parsed.items()} == {
        payload: plain.parse_message(payload) for payload in payloads
    }


def test_parse_messages_returns_one_record_per_message(messages):
    _assert_matches_reference_parser(messages, PAYLOADS)


def test_parse_messages_preserves_raw_payloads(messages):
    parsed_df = parse_messages(messages(PAYLOADS))
    assert keyed(parsed_df, "message_id", "payload") == dict(enumerate(PAYLOADS))


def test_parse_records_explodes_arrays_and_skips_blank_payloads(messages):
    records = collect_tuples(
        parse_records(messages(PAYLOADS)), "message_id", "record_no", *FIELDS
    )
    assert sorted(records) == [
        (message_id, record_no, *fields)
        for message_id, payload in enumerate(PAYLOADS)
        for record_no, fields in enumerate(plain.parse_records(payload), 1)
    ]


def test_corrupt_payloads_yield_no_partial_fields(messages):
    valid_json = '{"id": "1", "age": [3, {"a": "b"}], "location": "Boston"}'
    rng = Random(0)
    truncated = [valid_json[:end] for end in range(len(valid_json))]
    mutated = [
        valid_json[:index]
        + rng.choice('"\\\t,:{[x')
        + valid_json[index + rng.randrange(2) :]
        for index in rng.choices(range(len(valid_json) - 1), k=600)
    ]
    _assert_matches_reference_parser(
        messages, [text.encode() for text in truncated + mutated]
    )


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(objects=st.lists(JSON_OBJECTS, min_size=10, max_size=30))
def test_whitespace_and_escaping_do_not_affect_parsed_fields(messages, objects):
    dump_options = ({}, {"indent": 2, "ensure_ascii": False})
    payloads = [
        json.dumps(obj, **options).encode()
        for obj in objects
        for options in dump_options
    ]
    _assert_matches_reference_parser(messages, payloads)


def test_batch_and_streaming_queries_decode_every_payload(spark, awkward_dir):
    expected = {
        row[0]: None if row[-1] is None else row[-1].decode(errors="replace")
        for row in awkward.tables()["topic_messages"]
    }
    decoded_df = payloads_as_text(spark, awkward_dir)
    assert keyed(decoded_df) == expected
    assert collect_multiset(copy_topic_as_text(spark, awkward_dir)) == collect_multiset(
        decoded_df, "text"
    )
