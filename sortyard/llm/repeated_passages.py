"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

Shuffling every word window would move several times the corpus size, so this uses two smaller
shuffles instead:

1. Recompression groups each text's windows into segments that share an anchor symbol, and segments
   are shuffled by anchor. A segment with the same hash as an earlier one is a full duplicate. A
   segment whose anchor appears in no different segment cannot partially match another, which rules
   out most of the corpus.
2. The remaining *contested* segments, mostly at the boundaries of duplicate passages, are shuffled
   again and compared window by window.

Both passes combine on the map side and reduce their input incrementally, so a hot key, such as a
passage shared by a third of all documents, needs no more memory than any other.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    from_binary,
    mix64,
    concat_ranges,
    segment_sums,
    to_binary,
)
from sortyard.llm.batches import (
    derive_struct_column,
    group_batches_by_key,
    rebatch_by_size,
    split_batches,
)
from sortyard.llm.columns import (
    document_sort_keys,
    quoted_columns_except,
    sanitized_text,
)
from sortyard.llm.recompression import Segments
from sortyard.llm.words import Words

_RESULT_COLUMNS = ("text", "n_words", "n_removed", "removed")
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
_FINDING_SCHEMA = "place bigint, tie int, start int, n_windows int, state tinyint"
_DOCUMENT = ("place", "tie")

_RECORD = np.dtype(
    [
        ("anchor", "<u8"),
        ("name", "<u8"),
        ("tie", "<i4"),
        ("place", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("state", "i1"),
    ]
)

# Approximate input text size per bucket. A task holds a bucket's distinct records in memory.
_BUCKET_TEXT_BYTES = 1 << 23
_FOLD_BYTES = 1 << 24


class _State(IntEnum):
    OPEN = 0
    # Already reported as contested; forwarded only to flag other records with the same anchor.
    WITNESS = 1
    CONTESTED = 2
    REPEAT = 3


# Splits records into unresolved ones, which need further comparison, and findings (duplicate or
# contested ranges of windows).
_ResolveFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs earlier in ``docs``.

    Earlier means in a document with a lower ``doc_id``, or at a lower offset in the same document.
    Windows are matched against the original input and compared by 128-bit hash. Each word is
    removed with its trailing whitespace; the rest of ``text`` is unchanged. Adds ``n_words`` (the
    count before removal), ``n_removed`` and ``removed`` (half-open ranges of word indices).

    A null text becomes an empty string. Null ids sort last, and different texts with the same id
    are ordered deterministically. Rows with the same id and text are treated as one document and
    all get the same result. Other columns pass through.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = n_partitions * max(
        1, math.ceil(n_bytes / _BUCKET_TEXT_BYTES / n_partitions)
    )
    passthrough = F.struct(*quoted_columns_except(docs, _RESULT_COLUMNS)).alias(
        "others"
    )
    # All three passes reuse this shuffle, which co-partitions the texts with their findings.
    keyed_df = docs.select(
        *document_sort_keys(), sanitized_text().alias("text"), passthrough
    )
    keyed_df = keyed_df.repartition(n_partitions, *_DOCUMENT)

    def compute_findings(
        df: DataFrame, describe: Callable, settle: _ResolveFn
    ) -> DataFrame:
        describe = partial(describe, window=window)
        map_fn = partial(_send, describe=describe, settle=settle, n_buckets=n_buckets)
        # The map-side combine depends on row order, so sort to keep task retries deterministic.
        bucketed_df = df.sortWithinPartitions(*_DOCUMENT).mapInArrow(
            map_fn, "bucket int, records binary"
        )
        shuffled_df = bucketed_df.repartitionById(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket", "records")
        findings_df = shuffled_df.mapInArrow(
            partial(_reduce_buckets, settle=settle), _FINDING_SCHEMA
        )
        findings_agg = F.collect_list(F.struct("start", "n_windows", "state")).alias(
            "findings"
        )
        return (
            findings_df.repartition(n_partitions, *_DOCUMENT)
            .groupBy(*_DOCUMENT)
            .agg(findings_agg)
        )

    segment_findings_df = compute_findings(
        keyed_df, _build_segment_records, _resolve_segments
    )
    window_findings_df = compute_findings(
        keyed_df.join(segment_findings_df, list(_DOCUMENT)),
        _build_window_records,
        _resolve_repeats,
    )
    result_col = derive_struct_column(
        partial(_remove_repeated_spans, window=window),
        _RESULT_SCHEMA,
        F.col("text"),
        F.col("findings"),
    )
    return keyed_df.join(window_findings_df, list(_DOCUMENT), "left").select(
        "others.*", result_col
    )


def _send(
    batches: Iterator[pa.RecordBatch],
    describe: Callable,
    settle: _ResolveFn,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Build, combine and serialize each batch's records by bucket. Findings only pass through."""
    for docs in split_batches(batches, "text"):
        unresolved, findings = _reduce_records(describe(docs), settle)
        records = np.concatenate([unresolved, findings])
        shuffle_keys = np.concatenate(
            [unresolved["anchor"], mix64(findings["place"] ^ findings["tie"])]
        )
        buckets = (shuffle_keys % np.uint64(n_buckets)).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
        serialized = to_binary(
            records.take(order), np.append(bucket_starts, len(records))
        )
        yield pa.record_batch(
            {"bucket": buckets[order][bucket_starts], "records": serialized}
        )


def _reduce_buckets(
    batches: Iterator[pa.RecordBatch], settle: _ResolveFn
) -> Iterator[pa.RecordBatch]:
    for bucket in group_batches_by_key(batches, "bucket"):
        unresolved = np.empty(0, _RECORD)
        for batch in rebatch_by_size(bucket, "records", _FOLD_BYTES):
            records = from_binary(batch["records"], _RECORD)[0]
            unresolved, findings = _reduce_records(
                np.concatenate([unresolved, records]), settle
            )
            columns = (*_DOCUMENT, "start", "n_windows", "state")
            yield pa.record_batch({name: findings[name].copy() for name in columns})


def _reduce_records(
    records: np.ndarray, settle: _ResolveFn
) -> tuple[np.ndarray, np.ndarray]:
    is_finding = records["state"] >= _State.CONTESTED
    unresolved, new_findings = settle(records.compress(~is_finding))
    return unresolved, _merge_adjacent_findings(
        np.concatenate([records.compress(is_finding), new_findings])
    )


def _resolve_repeats(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest record per anchor and hash, sorted by anchor, and later ones as repeats."""
    records = records.take(np.argsort(records["anchor"]))
    is_anchor_start = run_start_mask(records["anchor"])
    shared_anchor_idx = np.flatnonzero(~is_anchor_start | ~np.roll(is_anchor_start, -1))
    sort_keys = ("anchor", "name", *_DOCUMENT, "start")
    records[shared_anchor_idx] = _sort_records(
        records.take(shared_anchor_idx), sort_keys
    )
    is_first = run_start_mask(records["anchor"], records["name"])
    is_new_position = run_start_mask(*(records[name] for name in sort_keys))
    return records.compress(is_first), _marked(
        records, is_new_position & ~is_first, _State.REPEAT
    )


def _resolve_segments(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per anchor, plus findings for the repeated and contested segments."""
    earliest, repeats = _resolve_repeats(records)
    is_anchor_start = run_start_mask(earliest["anchor"])
    flagged_anchors = records["anchor"][records["state"] == _State.WITNESS]
    is_contested = ~is_anchor_start | ~np.roll(is_anchor_start, -1)
    is_contested[np.searchsorted(earliest["anchor"], flagged_anchors)] = True
    contested = _marked(
        earliest, is_contested & (earliest["state"] == _State.OPEN), _State.CONTESTED
    )
    earliest["state"][is_contested] = _State.WITNESS
    return earliest.compress(is_anchor_start), np.concatenate([repeats, contested])


def _merge_adjacent_findings(findings: np.ndarray) -> np.ndarray:
    """Merge findings with the same document and state whose window ranges are contiguous."""
    findings = _sort_records(findings, (*_DOCUMENT, "state", "start"))
    is_run_start = run_start_mask(findings["place"], findings["tie"], findings["state"])
    is_run_start[1:] |= np.diff(findings["start"]) != findings["n_windows"][:-1]
    merged = findings.compress(is_run_start)
    bounds = np.flatnonzero(np.append(is_run_start, True))
    merged["n_windows"] = segment_sums(findings["n_windows"], bounds)
    merged["anchor"] = merged["name"] = 0
    return merged


def _sort_records(records: np.ndarray, names: Iterable[str]) -> np.ndarray:
    return records.take(np.lexsort([records[name] for name in names][::-1]))


def _marked(records: np.ndarray, mask: np.ndarray, state: _State) -> np.ndarray:
    selected = records.compress(mask)
    selected["state"] = state
    return selected


def _build_segment_records(docs: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words.of(docs["text"])
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    if not len(starts):
        return np.empty(0, _RECORD)
    return _build_unresolved_records(
        docs, words, Segments.anchored(words.hashes(), starts, window)
    )


def _build_window_records(docs: pa.RecordBatch, window: int) -> np.ndarray:
    """Expand contested segments into one record per window and pass known repeats through."""
    doc_idx, start, n_windows, state = _flatten_findings(docs["findings"])
    findings = _build_records(
        docs, doc_idx, start=start, n_windows=n_windows, state=state
    )
    is_contested = state == _State.CONTESTED
    contested_doc_idx, inverse_idx = np.unique(
        doc_idx[is_contested], return_inverse=True
    )
    docs = docs.select([*_DOCUMENT, "text"]).take(contested_doc_idx)
    words = Words.of(docs["text"])
    starts = concat_ranges(
        words.bounds[inverse_idx] + start[is_contested], n_windows[is_contested]
    )
    window_records = _build_unresolved_records(
        docs, words, Segments.single(words.hashes(), starts, window)
    )
    return np.concatenate([window_records, findings.compress(~is_contested)])


def _build_unresolved_records(
    docs: pa.RecordBatch, words: Words, segments: Segments
) -> np.ndarray:
    doc_idx = np.searchsorted(words.bounds, segments.starts, side="right") - 1
    return _build_records(
        docs,
        doc_idx,
        anchor=segments.anchors,
        name=segments.names,
        start=segments.starts - words.bounds[doc_idx],
        n_windows=segments.n_windows,
    )


def _build_records(
    docs: pa.RecordBatch, doc_idx: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    records = np.zeros(len(doc_idx), _RECORD)
    for name, values in (
        fields | {key: np.asarray(docs[key])[doc_idx] for key in _DOCUMENT}
    ).items():
        records[name] = values
    return records


def _flatten_findings(findings: pa.Array) -> list[np.ndarray]:
    """Flatten the ``findings`` lists into row index, ``start``, ``n_windows`` and ``state`` arrays."""
    columns = pc.list_parent_indices(findings), *findings.flatten().flatten()
    return [np.asarray(column) for column in columns]


def _remove_repeated_spans(texts: pa.Array, findings: pa.Array, window: int) -> dict:
    words = Words.of(texts)
    doc_idx, span_starts, span_ends = _find_repeated_spans(words, findings, window)
    # Each removed byte range extends to the start of the next word, or to the end of its text.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.byte_bounds[doc_idx + 1],
    )
    removed_ranges = np.stack([words.starts[span_starts], byte_ends], axis=1)
    lengths = np.diff(removed_ranges.ravel(), prepend=0, append=len(words.data))
    remaining_bytes = words.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    bounds = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    spans = pa.record_batch(
        {
            "start": span_starts - words.bounds[doc_idx],
            "end": span_ends - words.bounds[doc_idx],
        }
    )
    return {
        "text": to_binary(
            remaining_bytes,
            words.byte_bounds - lengths_to_bounds(lengths[1::2])[bounds],
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(span_ends - span_starts, bounds),
        "removed": pa.ListArray.from_arrays(bounds, spans.to_struct_array()),
    }


def _find_repeated_spans(
    words: Words, findings: pa.Array, window: int
) -> list[np.ndarray]:
    """Merge repeated windows into maximal word spans; return row indices, starts and exclusive ends."""
    doc_idx, start, n_windows, _ = _flatten_findings(findings)
    order = np.argsort(words.bounds[doc_idx] + start)
    doc_idx, span_starts = doc_idx[order], (words.bounds[doc_idx] + start)[order]
    running_max_end = np.maximum.accumulate(span_starts + n_windows[order] + window - 1)
    is_span_start = run_start_mask(doc_idx)
    is_span_start[1:] |= span_starts[1:] > running_max_end[:-1]
    return [
        doc_idx[is_span_start],
        span_starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    ]
