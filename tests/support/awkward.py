"""A small synthetic dataset of edge cases. All customers, locations and corrupt rows are fictional.

The data is skewed: one id, one producer, one partition and one file each account for at least a
third of their table. Timestamps tie and arrive out of order, offsets and line numbers have gaps,
and any optional value may be null.
"""

import base64
import csv
import io
import json
from collections.abc import Iterator
from datetime import datetime
from itertools import product
from pathlib import Path
from random import Random

from sortyard.schema import CUSTOMER_COLUMNS, FIELDS, SINK_ROUTES, TABLES
from sortyard.sources.tables import SCHEMAS
from tests.support import plain
from tests.support.rows import CITY_LINES, at, write_rows

_CITY_LINES = (
    *CITY_LINES,
    "Paris|KY|Kentucky|BOURBON|Old Town",
    "Springfield|IL|Illinois|SANGAMON|Old Town",
    '"Pipe|Town"|OH|Ohio|ERIE|"The ""Pipe"""',
    "Cañon City|CO|Colorado|FREMONT|Canyon, CO",
    "Weißdorf|PA",
    "St. Mary's|MD|Maryland",
    "York||||",
    "Lonely",
)
_REVISED_CITY_LINES = (
    *_CITY_LINES[:3],
    *_CITY_LINES[4:],
    "Lyon|MS|Mississippi",
    "|XX|Nowhere",
)

_FIELD_VALUES = {
    "id": ["0"] * 12 + [*map(str, range(1, 15)), "", None, " 7", "007", "-3", "9" * 19],
    "first_name": ["Ana", " ana", "Zoé", 'A "B"', "Иван", "", None],
    "last_name": ["Roy", "ROY\t", "Roy, Jr.", "two\nlines", "a\n\nb", "", None],
    "age": ["31", " 007", "120", "121", "n/a", "3.5", "٣١", "", None],
    "email": [
        "a@example.com",
        " A@Example.COM",
        "b@example",
        "a b@example.com",
        "@x.y",
        "",
        None,
    ],
    "location": [
        *["Boston"] * 6,
        *[
            "New York",
            "new york , ny, US",
            "\tParis\u00a0",
            "Paris, Kentucky",
            "Paris, France",
        ],
        *[
            "Paris,",
            "Lynchburg, Moore",
            "Washington, DC",
            "pipe|town",
            "cañon city",
            "WEISSDORF",
        ],
        *[
            "city",
            "York, PA",
            "Lonely",
            "Lyon",
            "lyon, FR",
            "NYC",
            "old town, x",
            "Canyon, CO",
        ],
        *[
            "12 Elm St, New York",
            "😀 st. mary's.",
            "Bostonian",
            "x " * 700 + "Boston",
            ",Boston",
        ],
        *["   ", "", "", None, None],
    ],
}

_MALFORMED_PAYLOADS = (
    None,
    b"",
    b" \t\r\n",
    b"not json",
    b"42",
    b"null",
    b'"a"',
    b"\xff\xfe",
    b"[]",
    b"{}",
)
_FIRST_OFFSETS = {0: 2**32 - 70, 1: 5, 2: 120}
_HEADERS = (
    FIELDS,
    FIELDS[::-1],
    ("id", "Location", " age", "extra"),
    ("id", "location", "id", "x", "x", ""),
    ("two\nlines", "id", "location"),
    (),
)


def write_tables(folder: Path) -> None:
    """Write every table to ``folder`` as two Parquet files."""
    for name, rows in tables().items():
        for half in (rows[::2], rows[1::2]):
            write_rows(folder / f"{name}.parquet", SCHEMAS[name], half)


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table deterministically, keyed by table name."""
    random = Random(5)
    customers = [
        {name: random.choice(_FIELD_VALUES[name]) for name in FIELDS}
        for _ in range(150)
    ]

    def sample_customer() -> tuple:
        return tuple(random.choice(customers).values())

    base_tables = {
        "topic_messages": list(_generate_messages(random, customers)),
        "export_files": list(_generate_export_files(random)),
        "export_lines": list(_generate_export_lines(random, customers)),
        "city_lines": list(enumerate(_CITY_LINES, 1)),
        "city_lines_revised": list(enumerate(_REVISED_CITY_LINES, 1)),
        "customer_records": [(row_id, *sample_customer()) for row_id in range(300)],
        "stored_customers": [
            (row_id, _random_timestamp(random), *sample_customer())
            for row_id in range(40)
        ],
        "alert_archive": list(_generate_archive(random, customers)),
        "sink_checkpoints": list(_generate_offset_log(random)),
        "request_log": list(_generate_requests(random)),
        "location_reviews": [],
    }
    accepted = [_random_accepted_line(random, sample_customer()) for _ in range(120)]
    routed = [("usa_topic", line.encode()) for line in accepted[20:]]
    routed += [("alerts_topic", _random_payload(random, customers)) for _ in range(100)]
    return base_tables | {
        "accepted_archive": [
            (n, f"part-{n % 9}", at(n), line) for n, line in enumerate(accepted)
        ],
        "routed_messages": [
            (n, sink, at(n), payload) for n, (sink, payload) in enumerate(routed)
        ],
    }


def _random_accepted_line(random: Random, values: tuple) -> str:
    record = dict(zip(CUSTOMER_COLUMNS, values))
    line = json.dumps(
        {name: value for name, value in record.items() if value is not None}
    )
    return random.choice(
        [line] * 9 + [json.dumps(record, sort_keys=True), line[:-1], "", "{}"]
    )


def _random_timestamp(random: Random) -> datetime:
    return at(
        random.choice([0, 0, 4.999999, 5, 60, 120.000001, 900]),
        days=random.randrange(5, 9),
    )


def _random_payload(random: Random, customers: list[dict]) -> bytes | None:
    customer = random.choice(customers)
    kind = random.randrange(25)
    text = json.dumps(customer, ensure_ascii=kind % 2 == 0)
    variants = (
        text[: len(text) // 2],
        json.dumps(text),
        json.dumps(random.sample(customers, 3)),
        json.dumps({name.title(): value for name, value in customer.items()}),
        json.dumps({**customer, "id": 3, "age": {"years": [4, True]}, "note": None}),
        text[:-1] + ', "id": "last"}',
    )
    if kind < len(variants):
        return variants[kind].encode()
    return random.choice(_MALFORMED_PAYLOADS) if kind < 8 else text.encode()


def _generate_messages(random: Random, customers: list[dict]) -> Iterator[tuple]:
    offsets = dict(_FIRST_OFFSETS)
    for message_id in range(400):
        partition = random.choice([0, 0, 1, 2])
        offsets[partition] += random.choice([1] * 30 + [2, 3, 70])
        producer = random.choice(["busy", "busy", "Busy", "", None])
        payload = _random_payload(random, customers)
        yield message_id, partition, offsets[partition], _random_timestamp(
            random
        ), producer, payload


def _generate_export_files(random: Random) -> Iterator[tuple]:
    yield 0, 0, 0, at(days=6), True, True
    for file_id in range(2, 44):
        export_id = file_id // 2
        feed_id = int(export_id > 18)
        exported_at = at(days=export_id % 4 + 5)
        yield file_id, export_id, feed_id, exported_at, file_id % 2 == 0, random.random() < 0.7


def _generate_export_lines(random: Random, customers: list[dict]) -> Iterator[tuple]:
    for file_id in [0, *random.sample(range(1, 44), 36)]:
        header = random.choice(_HEADERS) if file_id % 3 else FIELDS
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        writer.writerow(header)
        for customer in random.choices(
            customers, k=random.randrange(6) if file_id else 90
        ):
            cells = [customer.get(name, "?") for name in header]
            writer.writerow(
                random.choice([cells] * 6 + [cells[:2], [*cells, ""], [], header])
            )
        lines = (random.choice(["", "\ufeff"]) + buffer.getvalue()).split("\n")[:-1]
        for line_no, line in enumerate(lines, 1):
            accent_bytes = b"\xe9" if line_no % 3 == 0 else "é".encode()
            stored_line_no = 3 * line_no - 3 if file_id % 4 == 0 else line_no
            yield file_id, stored_line_no, line.encode().replace(
                "é".encode(), accent_bytes
            )


def _generate_archive(random: Random, customers: list[dict]) -> Iterator[tuple]:
    for row_id in range(150):
        payload = _random_payload(random, customers)
        status, *fields = plain.parse_message(payload)
        record = {
            name: value for name, value in zip(FIELDS, fields) if value is not None
        }
        envelope = {"p": record, **record} if status == "parsed" else {}
        if payload is not None:
            envelope["value"] = base64.b64encode(payload).decode()
        line = json.dumps(envelope)
        malformed = [
            line[:-1],
            "",
            '{"value": 1234}',
            '{"value": "e30"}',
            '{"p": "{}"}',
            f"[{line}]",
        ]
        yield row_id, f"part-{row_id % 9}", _random_timestamp(random), random.choice(
            [line] * 20 + malformed
        )


def _generate_offset_log(random: Random) -> Iterator[tuple]:
    for partition, sink in product([0, 1, 9], [*SINK_ROUTES, "retired"]):
        for batch_no in range(random.randrange(4)):
            offset = _FIRST_OFFSETS.get(partition, 9) + random.randrange(-5, 300)
            yield partition, sink, batch_no, offset, _random_timestamp(
                random
            ), random.random() < 0.7


def _generate_requests(random: Random) -> Iterator[tuple]:
    for request_id in range(90):
        partition = random.choice([0, 0, 1, 9])
        start = _FIRST_OFFSETS.get(partition, 9) + random.randrange(-5, 500)
        end = start + (
            2**40 if request_id == 7 else random.choice([-3, 0, 1, 20, 50, 140])
        )
        status = random.choice([200, 201, 299, 300, 503, None])
        request = (
            request_id,
            partition,
            start,
            end,
            random.choice(TABLES),
            _random_timestamp(random),
            status,
        )
        yield from [request] * random.choice([1, 1, 2])
