"""Parse raw messages into customer records, using a declared schema of string fields.

Parsing dominates the cost of routing, so each payload is parsed exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import evaluate_once
from sortyard.functions.payloads import (
    try_parse_object,
    try_parse_value,
    if_sound,
    normalize_json_text,
)
from sortyard.schema import FIELDS, string_columns_ddl


def parse_messages(messages_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each message into exactly one record.

    Adds ``status`` (``parsed``, ``blank`` or ``corrupt``), the ``record`` struct, and its
    ``fields`` as columns. Only a single JSON object counts as parsed; otherwise the record is null.
    Non-string values are returned as compact JSON text.
    """
    parse_result = try_parse_object(F.col("_text"), string_columns_ddl(fields))
    parsed_df = _with_decoded_text(messages_df).withColumn(
        "record", evaluate_once(parse_result)
    )
    return _flatten_record(parsed_df.withColumn("record", if_sound(F.col("record"))))


def parse_records(
    messages_df: DataFrame, fields: Sequence[str] = FIELDS, *, keep_empty: bool = False
) -> DataFrame:
    """Explode each message into its records, numbered by a 1-based ``record_no``.

    An array yields one record per element, a corrupt payload one all-null record, and a blank
    payload none. With ``keep_empty``, a message without records is kept with a null ``record_no``.
    The other added columns match :func:`parse_messages`, which treats an array as corrupt.
    """
    text = F.col("_text")
    fields_ddl = string_columns_ddl(fields)
    array_result = F.when(
        text.startswith("["), try_parse_value(text, f"array<struct<{fields_ddl}>>")
    )
    parse_results = F.struct(
        try_parse_object(text, fields_ddl).alias("object"), array_result.alias("array")
    )
    records = F.coalesce(
        if_sound(F.col("_as.array"))["value"], F.array(if_sound(F.col("_as.object")))
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return _flatten_record(
        _with_decoded_text(messages_df)
        .withColumn("_as", evaluate_once(parse_results))
        .select(
            "*",
            explode(F.when(F.col("_opening") != "", records)).alias(
                "record_no", "record"
            ),
        )
        .withColumn("record_no", F.col("record_no") + 1)
        .drop("_as")
    )


def _with_decoded_text(messages_df: DataFrame) -> DataFrame:
    """Add the decoded payload as ``_text`` and its first character as ``_opening``.

    The status needs only the first character, which avoids copying the text to every record.
    """
    decoded_df = messages_df.withColumn("_text", normalize_json_text(F.col("payload")))
    return decoded_df.withColumn("_opening", F.substring("_text", 1, 1))


def _flatten_record(df: DataFrame) -> DataFrame:
    status_expr = """
        CASE WHEN _opening = '{' AND record IS NOT NULL THEN 'parsed'
             WHEN _opening = '' THEN 'blank'
             ELSE 'corrupt' END AS status"""
    return df.selectExpr("*", status_expr, "record.*").drop("_text", "_opening")
