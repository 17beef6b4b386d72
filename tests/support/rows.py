"""Helpers for writing small test tables and collecting results as Python values."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sortyard.schema import MESSAGE_SCHEMA

MONDAY = datetime(2025, 3, 10, tzinfo=UTC)

CITY_LINES = (
    "City|State short|State full|County|City Alias",
    "New York|NY|New York|NEW YORK|Manhattan",
    "New York|NY|New York|NEW YORK|NYC",
    "  boston |MA|Massachusetts|SUFFOLK|Boston",
    "",
    "Paris|TX|Texas|LAMAR|Paris",
    "Lynchburg, Moore|TN|Tennessee|MOORE|Lynchburg",
)


def at(seconds: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds, **offset)


def payload(**fields: object) -> bytes:
    """Encode ``fields`` as a JSON object."""
    return json.dumps(fields).encode()


def message(
    message_id: int,
    content: bytes | str | None,
    sent_at: datetime = MONDAY,
    producer: str | None = "shop",
    partition: int = 0,
) -> tuple:
    """Build a topic row that uses ``message_id`` as both its id and its offset."""
    data = content.encode() if isinstance(content, str) else content
    return message_id, partition, message_id, sent_at, producer, data


def write_rows(folder: Path | str, schema: str, rows: Iterable[Sequence]) -> Path:
    """Write ``rows`` to a new Parquet file in ``folder`` and return its path."""
    arrow_schema = _arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    file = Path(folder, f"{uuid.uuid4().hex}.parquet")
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, file)
    return file


def deliver_messages(topic_path: Path | str, *messages: tuple) -> Path:
    """Append ``messages`` to a file-backed topic as a single Parquet file."""
    return write_rows(topic_path, MESSAGE_SCHEMA, messages)


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows of ``result`` as tuples, selecting only ``columns`` if given."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a ``Counter``, ignoring order but counting duplicates."""
    return Counter(collect_tuples(result, *columns))


def keyed(result: DataFrame | pa.Table, *columns: str) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique.

    Values are tuples of the remaining columns, or scalars if only one column remains.
    """
    rows = collect_tuples(result, *columns)
    by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(by_key) == len(rows), "a key occurs twice"
    return by_key


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
