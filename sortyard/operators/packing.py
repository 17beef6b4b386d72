"""Batch records into size-limited JSON array request bodies, without a shuffle."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.payloads import to_json_keeping_nulls, to_json_omitting_nulls
from sortyard.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY_RECORDS = 1000
BODY_BYTES = 4 * 1024 * 1024
BODY_SCHEMA = "target_table string, body string, n_records int"


def pack_bodies(
    customers_df: DataFrame,
    max_records: int = BODY_RECORDS,
    columns: Sequence[str] = CUSTOMER_COLUMNS,
    *,
    max_bytes: int = BODY_BYTES,
    keep_nulls: bool = False,
) -> DataFrame:
    """Pack customers into JSON arrays of 1 to ``max_records`` objects, each for one ``target_table``.

    A body is also flushed before it would exceed ``max_bytes``; an oversized record gets its own
    body. There is no shuffle: each task fills bodies from its own partition and emits at most one
    partial body per table. Use ``keep_nulls`` for endpoints that need the same keys in every object.
    """
    if max_records < 1:
        raise ValueError("a body holds at least one record")
    to_json = to_json_keeping_nulls if keep_nulls else to_json_omitting_nulls
    objects_df = customers_df.select("target_table", to_json(*columns).alias("object"))
    pack_partition = partial(_pack, max_records=max_records, max_bytes=max_bytes)
    return objects_df.mapInArrow(pack_partition, BODY_SCHEMA)


def unpack_bodies(
    bodies_df: DataFrame, schema: str = CUSTOMER_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode bodies into one row per object: ``target_table``, ``keep`` and ``schema`` (DDL) fields."""
    objects = F.from_json("body", f"array<struct<{schema}>>")
    return bodies_df.select("target_table", *keep, F.inline(objects))


def _pack(
    batches: Iterator[pa.RecordBatch], max_records: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffers: dict[str, pa.Array] = {}
    for batch in batches:
        for table in pc.unique(batch["target_table"]).to_pylist():
            objects = batch["object"].filter(pc.equal(batch["target_table"], table))
            if table in buffers:
                objects = pa.concat_arrays([buffers[table], objects])
            starts = _find_body_boundaries(objects, max_records, max_bytes)
            if len(starts) > 1:
                yield _build_body_batch(table, objects, starts)
            buffers[table] = objects[starts[-1] :]
    for table, objects in buffers.items():
        yield _build_body_batch(table, objects, [0, len(objects)])


def _find_body_boundaries(
    objects: pa.Array, max_records: int, max_bytes: int
) -> list[int]:
    """Return the start index of each body under greedy packing. The last body may not be full."""
    # Body size is the opening bracket plus each object and its trailing comma or closing bracket.
    offsets = np.append(0, np.cumsum(pc.binary_length(objects).to_numpy() + 1))
    starts = [0]
    while starts[-1] < len(objects):
        max_end = np.searchsorted(offsets, offsets[starts[-1]] + max_bytes) - 1
        starts.append(min(max(max_end, starts[-1] + 1), starts[-1] + max_records))
    return starts[:-1]


def _build_body_batch(
    table: str, objects: pa.Array, bounds: Sequence[int]
) -> pa.RecordBatch:
    offsets = np.array(bounds, np.int32)
    joined_objects = pc.binary_join(pa.ListArray.from_arrays(offsets, objects), ",")
    return pa.record_batch(
        {
            "target_table": pa.repeat(table, len(joined_objects)),
            "body": pc.binary_join_element_wise("[", joined_objects, "]", ""),
            "n_records": np.diff(offsets),
        }
    )
