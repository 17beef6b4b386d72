"""Running NumPy code over a partition's Arrow batches in pieces of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sortyard.llm.arrays import lengths_to_bounds, run_start_mask
from sortyard.llm.columns import quoted_columns_except, sanitized_text

# Work on texts takes some fifty times their size in arrays, which should stay near the CPU's cache.
SLICE_BYTES = 1 << 19

DeriveFn = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


def iter_slices_by_size(cells: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut string or binary ``cells`` into stretches of about ``n_bytes``; no cell is split."""
    starts = lengths_to_bounds(pc.binary_length(cells).to_numpy())[:-1]
    return iter_key_runs(starts // n_bytes)


def iter_key_runs(keys: np.ndarray) -> Iterator[slice]:
    """The stretches of equal ``keys``."""
    edges = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    return (slice(*pair) for pair in pairwise(edges))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that each holds about ``n_bytes`` of ``column``."""
    return (
        batch[part]
        for batch in batches
        for part in iter_slices_by_size(batch[column], n_bytes)
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """For each value of the column ``key``, by which ``batches`` are sorted, its rows in pieces."""

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from ((keys[part.start], batch[part]) for part in iter_key_runs(keys))

    return (map(itemgetter(1), group) for _, group in groupby(pieces(), itemgetter(0)))


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each value of ``key``. The caller sees to it that every group is bounded."""
    return (
        pa.concat_batches(list(pieces)) for pieces in group_batches_by_key(batches, key)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`sliced`, but the cuts do not depend on where the given batches end."""

    def numbered() -> Iterator[pa.RecordBatch]:
        passed = 0
        for batch in batches:
            bounds = passed + lengths_to_bounds(
                pc.binary_length(batch[column]).to_numpy()
            )
            yield batch.append_column("stretch", pa.array(bounds[:-1] // n_bytes))
            passed = bounds[-1]

    return iter_group_batches(numbered(), "stretch")


def derive_struct_column(
    derive: DeriveFn, schema: str, text: Column, *more: Column
) -> Column:
    """The columns of ``schema`` that ``derive`` makes of slices of ``text`` and ``more``."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def derive_columns(*inputs: pa.Array) -> pa.Array:
        parts = (
            derive(*(cells[part] for cells in inputs))
            for part in iter_slices_by_size(inputs[0])
        )
        rows = [pa.record_batch(dict(part), schema=arrow_fields) for part in parts]
        return pa.concat_batches(rows).to_struct_array()

    # Behind a generator, the function is not copied into filters on its results.
    return F.inline(F.array(F.arrow_udf(derive_columns, fields)(text, *more)))


def with_derived_columns(docs: DataFrame, derive: DeriveFn, schema: str) -> DataFrame:
    """``docs`` with the columns that ``derive`` makes of their texts, without a shuffle."""
    others = quoted_columns_except(docs, StructType.fromDDL(schema).names)
    return docs.select(*others, derive_struct_column(derive, schema, sanitized_text()))


def run_on_executor[Result](
    rows: DataFrame, work: Callable[[pa.Table], Result]
) -> Result:
    """Let an executor do ``work`` on ``rows``, of bounded size, and fetch just its plain result.

    An executor is sized for NumPy work, which the submitting process need not be.
    """
    schema = to_arrow_schema(rows.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = pickle.dumps(work(pa.Table.from_batches(batches)))
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"result": [result]})

    fetched = rows.coalesce(1).mapInArrow(run, "result binary").collect()
    return pickle.loads(fetched[0].result) if fetched else work(schema.empty_table())
