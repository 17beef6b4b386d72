"""Repair a truncated JSON object by closing it after its last complete field.

Values can be nested to any depth, which built-in expressions cannot handle, so this uses a Python
UDF. It is only applied to corrupt payloads.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAME = re.compile(r'[ \t\r\n]*("(?:[^"\\]++|\\.)*+")[ \t\r\n]*:[ \t\r\n]*')
_COMMA = re.compile(r"[ \t\r\n]*,")


def repair_truncated_object(text: Column) -> Column:
    """Return valid JSON for the complete leading fields of ``text``, which must start with ``{``."""
    return F.arrow_udf(_repair_batch, "string")(text)


def _repair_batch(texts: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(parse_int=float)
    repaired = [
        text and text[: _valid_prefix_length(text, decoder)] + "}"
        for text in texts.to_pylist()
    ]
    return pa.array(repaired, pa.string())


def _valid_prefix_length(text: str, decoder: json.JSONDecoder) -> int:
    """Return the length of ``text`` up to the end of its last complete field.

    A string value is complete at its closing quote; any other value must be followed by a comma.
    """
    valid_length = position = 1
    while key_match := _NAME.match(text, position):
        try:
            decoder.decode(key_match[1])
            value, value_end = decoder.raw_decode(text, key_match.end())
        except (ValueError, RecursionError):
            break
        comma_match = _COMMA.match(text, value_end)
        if not comma_match:
            return value_end if isinstance(value, str) else valid_length
        valid_length = value_end
        position = comma_match.end()
    return valid_length
