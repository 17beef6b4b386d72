"""Verify candidate pairs in *tiles*, each comparing one bounded block of documents with another.

Rows are grouped by ``tile``. Each row has a ``doc_id``, its currently known ``component_id``, and
``is_left`` and ``is_right`` flags for its block (both true when a block is compared with itself).
``band`` is the LSH band of the tile's bucket, or ``ANY_BAND``. Pairs are materialized only within
the task that processes a tile, and only edges that merge two components are emitted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sortyard.llm import minhash
from sortyard.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    concat_ranges,
    segment_sums,
)
from sortyard.llm.batches import iter_group_batches, split_batches, iter_key_runs
from sortyard.llm.minhash import SIGNATURE_DTYPE, SimilarityTest

ANY_BAND = -1

_PAIR_BATCH_SIZE = 1 << 15


def verified_links(
    tiles: DataFrame, candidates: DataFrame, test: SimilarityTest, shingle_words: int
) -> DataFrame:
    """Return the verified edges ``(a, b)`` within ``tiles``.

    ``candidates`` provides each document's ``signature`` and ``text``. Pairs are screened by
    signature first, so text is only shuffled to tiles for documents in a pair that passes.
    """

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "doc_id")

    with_signatures = partition_by_tile(
        tiles.join(candidates.drop("text"), "doc_id").select(*tiles, "signature")
    )
    screened = with_signatures.mapInArrow(
        partial(_screen_candidates, test=test), tiles.schema
    )
    verify = partial(_verify_candidates, test=test, shingle_words=shingle_words)
    return partition_by_tile(screened.join(candidates, "doc_id")).mapInArrow(
        verify, "a bigint, b bigint"
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, test: SimilarityTest, component_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the tile's cross-component pairs that pass the Bayesian test.

    A pair that matches on several bands is handled only in the first band's bucket. The caller may
    merge components in ``component_ids`` between iterations to skip pairs already connected.
    """
    signatures = from_binary(tile["signature"], SIGNATURE_DTYPE)[0].reshape(
        len(tile), -1
    )
    band_keys = test.band_keys(signatures)
    band = np.asarray(tile["band"])
    is_right = np.asarray(tile["is_right"])
    left_rows = np.flatnonzero(tile["is_left"])
    right_rows = np.flatnonzero(is_right)
    chunk_size = 1 + _PAIR_BATCH_SIZE // (1 + len(right_rows))
    for start in range(0, len(left_rows), chunk_size):
        left_chunk = left_rows[start : start + chunk_size, np.newaxis]
        is_candidate = (component_ids[left_chunk] != component_ids[right_rows]) & (
            (left_chunk < right_rows) | ~is_right[left_chunk]
        )
        rows, columns = np.nonzero(is_candidate)
        a, b = left_chunk[rows, 0], right_rows[columns]
        belongs_to_tile = (band_keys[a] == band_keys[b]).argmax(axis=1) >= band[a]
        yield test.survivors(signatures, a[belongs_to_tile], b[belongs_to_tile])


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], test: SimilarityTest
) -> Iterator[pa.RecordBatch]:
    for tile in iter_group_batches(batches, "tile"):
        has_candidate = np.zeros(len(tile), bool)
        for a, b in _iter_candidate_pairs(tile, test, np.asarray(tile["component_id"])):
            has_candidate[a] = has_candidate[b] = True
        if has_candidate.any():
            yield tile.drop_columns("signature").filter(has_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], test: SimilarityTest, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_lists = minhash.compute_shingle_lists(batch["text"], shingle_words)
        return batch.drop_columns("text").append_column("shingles", shingle_lists)

    for tile in iter_group_batches(
        map(with_shingles, split_batches(batches, "text")), "tile"
    ):
        if edges := list(_iter_spanning_edges(tile, test)):
            a, b = np.asarray(tile["doc_id"])[np.transpose(edges)]
            yield pa.record_batch({"a": a, "b": b})


def _iter_spanning_edges(
    tile: pa.RecordBatch, test: SimilarityTest
) -> Iterator[tuple[int, int]]:
    """Yield exactly verified row pairs that form a spanning forest over the tile's components."""
    shingles, bounds = from_lists(tile["shingles"])
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(bounds)
    in_row = np.zeros(len(unique_shingles), bool)
    component_ids = np.array(tile["component_id"])
    for a, b in _iter_candidate_pairs(tile, test, component_ids):
        for run in iter_key_runs(a):
            row, neighbors = a[run.start], b[run]
            neighbors = neighbors[component_ids[neighbors] != component_ids[row]]
            row_shingle_ids = shingle_ids[bounds[row] : bounds[row + 1]]
            in_row[row_shingle_ids] = True
            is_shared = in_row[
                shingle_ids[concat_ranges(bounds[neighbors], sizes[neighbors])]
            ]
            in_row[row_shingle_ids] = False
            n_shared = segment_sums(
                is_shared, lengths_to_bounds(sizes[neighbors]), np.int64
            )
            matches = neighbors[
                test.confirms(n_shared, sizes[row] + sizes[neighbors] - n_shared)
            ]
            merged_ids, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, merged_ids)] = component_ids[row]
            yield from ((row, neighbor) for neighbor in matches[first_indices])
