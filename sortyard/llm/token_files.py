"""Read and write a corpus as compact binary files of token ids, ordered by document id.

Token ids are replaced by their frequency rank, so the most common take one byte. Directory layout:

``ranks.bin``
    The token id for each rank, as little-endian uint32.
``shard-NNNNNN.bin``
    A sequence of blocks. Each block contains a ``_HEADER``, one ``_ENTRY`` per document, and the
    :mod:`sortyard.llm.varbytes` control and data bytes for the ranks of all its tokens.
``index``
    A Parquet table of the blocks and their global token offsets. It is written last, so a
    directory without it is incomplete.

Executors access the files through PyArrow, which must support the directory's file system.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.llm import varbytes
from sortyard.llm.arrays import lengths_to_bounds, from_binary, to_binary
from sortyard.llm.batches import rebatch_by_size, split_batches
from sortyard.llm.shards import SHARD_TOKENS, partition_into_shards
from sortyard.llm.tokenizing import Vocabulary, encode_documents
from sortyard.operators.skew import repartition_evenly
from sortyard.operators.staging import stage

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

_HEADER = np.dtype(
    [("n_documents", "<u4"), ("n_tokens", "<u8"), ("n_data_bytes", "<u8")]
)
_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = (
    "shard int, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"
)
_BLOCK_BYTES = 1 << 21


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize ``docs`` and write files of about ``shard_tokens`` tokens each to ``output_dir``.

    The directory must be new or empty. Token frequencies are counted over all documents, with ties
    ranked by ascending token id. The output depends only on the documents, so task retries are
    idempotent.

    An empty text produces only the end-of-document token. Rows are not deduplicated: those with
    the same id are adjacent in a deterministic order, and null ids sort last. Other columns are
    ignored. Empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    if storage.has_entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    uri = storage.uri(spark, output_dir)
    with storage.scratch_scope():
        encoded = encode_documents(docs, vocabulary)
        id_of_rank = _rank_ids_by_frequency(encoded.rows, vocabulary)
        with _open_atomic_output(uri, "ranks.bin") as file:
            file.write(id_of_rank.astype("<u4").tobytes())
        rank_of_id = np.argsort(id_of_rank).astype(vocabulary.dtype)
        write_shard = partial(_write_shard, uri=uri, rank_of_id=rank_of_id)
        blocks = stage(
            partition_into_shards(encoded, shard_tokens).mapInArrow(
                write_shard, _BLOCK_SCHEMA
            )
        ).rows
        _with_global_starts(blocks).write.parquet(
            storage.join_path(output_dir, "index")
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents in ``input_dir``, decoding blocks in parallel across the executors.

    ``start`` is a document's global token offset, and ``token_ids`` stores its ``n_tokens`` token
    ids as little-endian uint32.
    """
    index = spark.read.schema(_BLOCK_SCHEMA).parquet(
        storage.join_path(input_dir, "index")
    )
    read_blocks = partial(_read_blocks, uri=storage.uri(spark, input_dir))
    return repartition_evenly(index).mapInArrow(read_blocks, DOCUMENT_SCHEMA)


def _rank_ids_by_frequency(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return all token ids by descending frequency. Collects one count per id to the driver."""
    count_ids = partial(_count_ids, dtype=vocabulary.dtype, n_ids=vocabulary.size)
    partial_counts = encoded.select("ids").mapInArrow(count_ids, "id bigint, n bigint")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary.size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(-counts, kind="stable")


def _with_global_starts(blocks: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative to a global token offset.

    The unpartitioned window and the broadcast handle at most about ``MAX_SHARDS`` rows.
    """
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    joined_df = blocks.join(
        F.broadcast(totals.select("shard", shard_offset.alias("before"))), "shard"
    )
    return joined_df.withColumn("start", F.col("start") + F.col("before")).drop(
        "before"
    )


def _count_ids(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, n_ids: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in split_batches(batches, "ids", _BLOCK_BYTES):
        counts += np.bincount(from_binary(batch["ids"], dtype)[0], minlength=n_ids)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, rank_of_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    block_batches = rebatch_by_size(batches, "ids", _BLOCK_BYTES)
    if (first_batch := next(block_batches, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    start = 0
    index_rows = []
    with _open_atomic_output(uri, _shard_name(shard)) as file:
        for batch in chain([first_batch], block_batches):
            ids, bounds = from_binary(batch["ids"], rank_of_id.dtype)
            block = _encode_block(batch["doc_id"], rank_of_id[ids], bounds)
            index_rows.append((file.tell(), len(block), start, len(ids)))
            file.write(block)
            start += len(ids)
    columns = [np.full(len(index_rows), shard, np.int32), *np.transpose(index_rows)]
    yield pa.record_batch(
        columns, names=["shard", "offset", "n_bytes", "start", "n_tokens"]
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, directory = _resolve_filesystem(uri)
    with file_system.open_input_file(f"{directory}/ranks.bin") as file:
        id_of_rank = np.frombuffer(file.read(), "<u4")
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(
            f"{directory}/{_shard_name(block['shard'])}"
        ) as file:
            entries, ranks = _decode_block(
                file.read_at(block["n_bytes"], block["offset"])
            )
        bounds = lengths_to_bounds(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": block["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": to_binary(id_of_rank[ranks], bounds),
            }
        )


def _encode_block(doc_ids: pa.Array, ranks: np.ndarray, bounds: np.ndarray) -> bytes:
    control, data = varbytes.encode(ranks)
    header = np.array((len(doc_ids), len(ranks), len(data)), _HEADER)
    entries = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(bounds)], _ENTRY
    )
    return b"".join(part.tobytes() for part in (header, entries, control, data))


def _decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_documents, n_tokens, _ = np.frombuffer(block, _HEADER, 1).item()
    entries = np.frombuffer(block, _ENTRY, n_documents, _HEADER.itemsize)
    streams = np.frombuffer(block, np.uint8, offset=_HEADER.itemsize + entries.nbytes)
    control, data = np.split(streams, [varbytes.n_control_bytes(n_tokens)])
    return entries, varbytes.decode(control, data, n_tokens)


@contextmanager
def _open_atomic_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file, unique to this attempt, and rename it to ``name`` on success."""
    file_system, directory = _resolve_filesystem(uri)
    file_system.create_dir(directory)
    temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, f"{directory}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
