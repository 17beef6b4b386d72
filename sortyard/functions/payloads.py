"""Conversions between message bytes, JSON text and records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITE_SPACE = " \t\r\n"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRING_LITERAL = r"""(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""


def payload_text(payload: Column) -> Column:
    """Decode ``payload`` as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def payload_size(payload: Column | str = "payload") -> Column:
    """Return the size of ``payload`` in bytes, or 0 if it is null."""
    return F.zeroifnull(F.length(payload))


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 hash of ``content``, for use where only equality matters."""
    return F.unhex(F.sha2(content, 256))


def normalize_json_text(payload: Column) -> Column:
    """Cast ``payload`` to a string and trim leading whitespace; empty if it is null or blank.

    The parsers below expect this form. They replace invalid bytes themselves.
    """
    return F.ltrim(
        F.coalesce(payload.cast("string"), F.lit("")), F.lit(JSON_WHITE_SPACE)
    )


def try_parse_object(text: Column, schema: str) -> Column:
    """Try to parse one JSON object with ``schema`` (DDL). Unwrap the result with :func:`if_sound`."""
    attempt = F.from_json(
        text,
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # Each failed parse throws an exception internally, so skip text that cannot be an object.
    return F.when(
        text.startswith("{") & (text.endswith("}") | text.contains("}")), attempt
    )


def try_parse_value(text: Column, data_type: str) -> Column:
    """Try to parse one JSON value of ``data_type`` (DDL), wrapped as an object's ``value`` field."""
    return try_parse_object(
        F.concat(F.lit('{"value":'), text, F.lit("}")), f"value {data_type}"
    )


def if_sound(attempt: Column) -> Column:
    """Return the fields parsed by ``attempt``, or null if the JSON was malformed.

    ``from_json`` alone is not enough: for malformed input it returns an all-null or partially
    parsed struct, which is indistinguishable from a valid object.
    """
    return F.when(
        attempt[_CORRUPT_RECORD_COLUMN].isNull(),
        attempt.dropFields(_CORRUPT_RECORD_COLUMN),
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse one JSON object into a struct with ``schema`` (DDL). Any other input returns null."""
    return _unwrap_parse_result(try_parse_object(text, schema))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse one JSON value as ``data_type`` (DDL); null on malformed input or a type mismatch."""
    return _unwrap_parse_result(try_parse_value(text, data_type))["value"]


def to_json_omitting_nulls(*columns: Column | str) -> Column:
    """Serialise ``columns`` as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def to_json_keeping_nulls(*columns: Column | str) -> Column:
    """Serialise ``columns`` as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def prefix_json_strings(text: Column) -> Column:
    """Prefix every string in JSON ``text`` with ``s``, including object keys.

    When parsed as strings, ``1`` and ``"1"`` are indistinguishable. With the prefix,
    :func:`json_type` can infer the type of any value from its first character.
    """
    return F.regexp_replace(text, _STRING_LITERAL, "$1$3s$2$4")


def strip_string_prefix(prefixed: Column) -> Column:
    """Remove the prefix added by :func:`prefix_json_strings` from a parsed key or string."""
    return F.substr(prefixed, F.lit(2))


def json_type(prefixed_value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from :func:`prefix_json_strings` output."""
    return (
        F.when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith("s"), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def from_base64(text: Column) -> Column:
    """Decode ``text`` to bytes, or return null if it is not standard, padded base64."""
    decoded = F.try_to_binary(text, F.lit("base64"))
    encoded_size = F.octet_length(text)
    n_padding = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    # Spark also accepts whitespace and missing padding. Both change the length, so check it.
    return F.when((F.length(decoded) + n_padding) * 4 == encoded_size * 3, decoded)


def _unwrap_parse_result(attempt: Column) -> Column:
    """Apply :func:`if_sound` as a lambda, so repeated references to ``attempt`` parse only once."""
    return F.transform(F.array(attempt), if_sound)[0]
