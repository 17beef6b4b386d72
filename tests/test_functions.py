"""Tests for text, CSV, validation and time column expressions. All malformed input is synthetic."""

import base64
import csv
import io
import re
from datetime import UTC, date, datetime
from itertools import product
from random import Random

from pyspark.sql import functions as F

from sortyard.functions import payloads, text, validation
from sortyard.functions.delimited import leaves_cell_open, split_cells
from sortyard.functions.times import utc_date
from tests.support.rows import keyed


def _apply_column_function(table, column_fn, values, data_type="string"):
    df = table(f"value {data_type}", [(value,) for value in values])
    return keyed(df.select("value", column_fn(F.col("value")).alias("result")))


def test_normalise_matches_python_upper_and_strip(table):
    padded = [f"{space}a{space}b{space}" for space in text.WHITE_SPACE]
    values = [*padded, "", "Straße", "cañon", "\u200bx", "ǆ", text.WHITE_SPACE]
    assert _apply_column_function(table, text.normalise, values) == {
        v: v.upper().strip() for v in values
    }


def test_first_token_ends_at_first_comma(table):
    cases = {
        " new york\t, NY, US": "NEW YORK",
        "Paris": "PARIS",
        ",Paris": "",
        "": "",
        None: None,
    }
    assert _apply_column_function(table, text.first_token, cases) == cases


def test_whitespace_is_not_treated_as_missing(table):
    cases = {None: True, "": True, " ": False, "x": False}
    assert _apply_column_function(table, text.is_missing, cases) == cases


def test_split_cells_round_trips_csv_writer_output(table):
    rng, cases = Random(0), {}
    for _ in range(500):
        cells = [
            "".join(rng.choices('a ,"\né\\', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        cases[buffer.getvalue().removesuffix("\r\n")] = cells
    assert _apply_column_function(table, split_cells, cases) == cases


def test_split_cells_does_not_truncate_long_cells(table):
    record = '1,"' + 'a"",' * 100_000 + '"'
    assert _apply_column_function(table, split_cells, [record]) == {
        record: ["1", 'a",' * 100_000]
    }


def test_only_leading_quote_opens_quoted_cell(table):
    cases = {
        'a,"b': True,
        '"a""': True,
        '\ufeff"a': True,
        'a,b"': False,
        '"a",5" nail': False,
    }
    assert _apply_column_function(table, leaves_cell_open, cases) == cases


def test_customer_id_accepts_up_to_18_ascii_digits(table):
    invalid = ["", "-1", "+1", "1.0", "1e3", "٣", "9" * 19, "1\n2", None]
    cases = {" 007 ": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)}
    assert _apply_column_function(table, validation.customer_id, cases) == cases


def test_age_must_be_in_valid_range(table):
    cases = {"0": 0, "120": 120, "031": 31, "121": None, "0031": None, "n/a": None}
    assert _apply_column_function(table, validation.age_years, cases) == cases


def test_email_requires_local_part_and_dotted_domain(table):
    invalid = [
        "@example.com",
        "a@example",
        "a@example..com",
        "a@b@example.com",
        "a b@example.com",
    ]
    invalid += [f"a@exam{space}ple.com" for space in text.WHITE_SPACE]
    cases = {" A.B@Example.com\n": "a.b@example.com", **dict.fromkeys(invalid)}
    assert _apply_column_function(table, validation.email_address, cases) == cases


def test_invalid_utf8_bytes_are_replaced(table):
    cases = {b"Zo\xe9": "Zo\ufffd", "Zoé".encode(): "Zoé", b"": "", None: None}
    assert (
        _apply_column_function(table, payloads.payload_text, cases, "binary") == cases
    )


def test_only_standard_base64_is_decoded(table):
    values = [
        "".join(chars) for size in range(7) for chars in product("Q/= -", repeat=size)
    ]
    values += [
        "QQQQQQ==",
        "QQQQQQQ=",
        "QQ==QQQQ",
        "QQQQ QQQ",
        "QQQQ    ",
        "QQQ\nQQ==",
        "éé",
    ]
    base64_pattern = re.compile("([Q/]{4})*([Q/]{2}==|[Q/]{3}=)?")
    cases = {
        v: base64.b64decode(v) if base64_pattern.fullmatch(v) else None for v in values
    }
    assert _apply_column_function(table, payloads.from_base64, cases) == cases


def test_to_json_keeps_or_omits_nulls(table):
    df = table("a string, b string", [("", None)]).select(
        payloads.to_json_keeping_nulls("a", "b"),
        payloads.to_json_omitting_nulls("a", "b"),
    )
    assert tuple(df.first()) == ('{"a":"","b":null}', '{"a":""}')


def test_utc_date_uses_utc_day_boundaries(table):
    cases = {
        datetime(2025, 3, 9, 23, 59, 59, 999_999, UTC): date(2025, 3, 9),
        datetime(2025, 3, 10, tzinfo=UTC): date(2025, 3, 10),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC): date(1969, 12, 31),
    }
    assert _apply_column_function(table, utc_date, cases, "timestamp") == cases
