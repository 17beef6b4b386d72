"""Pack documents into fixed-capacity training sequences, preserving document order."""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sortyard.llm.arrays import from_binary, to_binary
from sortyard.llm.batches import rebatch_by_size
from sortyard.llm.shards import SHARD_TOKENS, partition_into_shards
from sortyard.llm.tokenizing import Vocabulary, encode_documents

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)

# Split points are optimal within each batch of this many bytes of token ids.
_PACKING_BATCH_BYTES = 1 << 23
_SEQUENCES_PER_SHARD = 1 << 32

_SENTENCE_END = re.compile(r"[.!?…][\"')\]»”]*$")
_UNAMBIGUOUS_SENTENCE_END = re.compile(r"[\n。！？]$")


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, expressed as an equivalent number of padding tokens."""

    between_sentences: int = 8
    inside_sentence: int = 40

    def __post_init__(self) -> None:
        if not 0 <= self.between_sentences <= self.inside_sentence:
            raise ValueError(
                "a cut between sentences must cost no more than one inside a sentence"
            )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    penalties: SplitPenalties = SplitPenalties(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens and return one row per piece.

    A piece is the part of a document that falls in one sequence: ``length`` tokens from position
    ``start`` in the document, placed at ``offset`` in the sequence. ``token_ids`` stores them as
    little-endian uint32. Sequence ids increase with document ids but are not consecutive.

    A single shuffle partitions the documents into shards of about ``shard_tokens`` tokens. Within
    each shard, :func:`choose_split_points` minimises padding plus ``penalties``.

    An empty text produces only the end-of-document token. Rows are not deduplicated: those with
    the same id are adjacent in a deterministic order, and null ids sort last. Other columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    lookup_tables = vocabulary.inspect(
        docs.sparkSession, partial(_SentenceBoundaryDetector.tables, vocabulary.size)
    )
    packer = _Packer(
        capacity, penalties, vocabulary.dtype, _SentenceBoundaryDetector(*lookup_tables)
    )
    shards = partition_into_shards(encode_documents(docs, vocabulary), shard_tokens)
    return shards.mapInArrow(packer.pack_shard, PIECE_SCHEMA)


def choose_split_points(
    boundaries: Iterable[tuple[int, int]], capacity: int, default_penalty: int
) -> list[int]:
    """Return the end positions of the minimum-cost split into windows of at most ``capacity``.

    ``boundaries`` holds ``(position, penalty)`` pairs in ascending position order; the last marks
    the end of the input. Splitting anywhere else costs ``default_penalty``, which must be the
    highest penalty. The token count is fixed, so charging ``capacity`` per window minimises
    total padding.

    Runs in linear time using a monotonic queue of the split points still in range. Entries
    increase in both position and cost, so the head is the best predecessor. A split away from a
    boundary is only worthwhile if it fills its window, which is where the head goes out of range.
    """
    queue: deque[tuple] = deque([(0, 0, None)])
    for boundary, penalty in boundaries:
        position = None
        while position != boundary:
            head = queue[0]
            if head[0] + capacity < boundary:
                queue.popleft()
                position = head[0] + capacity
                cost = head[1] + capacity + default_penalty
            else:
                position = boundary
                cost = head[1] + capacity + penalty
            while queue and queue[-1][1] >= cost:
                queue.pop()
            if not queue or queue[-1][0] < position:
                queue.append((position, cost, head))
    split_points, (position, _, previous) = [], queue[-1]
    while previous:
        split_points.append(position)
        position, _, previous = previous
    return split_points[::-1]


@dataclass(frozen=True)
class _SentenceBoundaryDetector:
    """Detects sentence boundaries using lookup tables indexed by token id."""

    may_end: np.ndarray
    must_end: np.ndarray
    opens_with_space: np.ndarray

    @staticmethod
    def tables(n_ids: int, tokenizer: Tokenizer) -> tuple[np.ndarray, ...]:
        tokens = [tokenizer.decode([i]) for i in range(n_ids)]
        return (
            np.array([bool(_SENTENCE_END.search(token)) for token in tokens]),
            np.array(
                [bool(_UNAMBIGUOUS_SENTENCE_END.search(token)) for token in tokens]
            ),
            np.array([token[:1].isspace() for token in tokens]),
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions of the boundaries between sentences in ``ids``."""
        current_ids, next_ids = ids[:-1], ids[1:]
        is_end = self.must_end[current_ids] | (
            self.may_end[current_ids] & self.opens_with_space[next_ids]
        )
        return np.flatnonzero(is_end) + 1


@dataclass(frozen=True)
class _Packer:
    capacity: int
    penalties: SplitPenalties
    dtype: np.dtype
    sentences: _SentenceBoundaryDetector

    def pack_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in rebatch_by_size(batches, "ids", _PACKING_BATCH_BYTES):
            ids, doc_bounds = from_binary(batch["ids"], self.dtype)
            sequence_bounds = np.array([0, *self._cuts(ids, doc_bounds)])
            piece_bounds = np.union1d(sequence_bounds, doc_bounds)
            piece_starts = piece_bounds[:-1]
            doc_indices = np.searchsorted(doc_bounds, piece_starts, side="right") - 1
            sequence_indices = (
                np.searchsorted(sequence_bounds, piece_starts, side="right") - 1
            )
            first_sequence_id = (
                batch["shard"][0].as_py() * _SEQUENCES_PER_SHARD + n_sequences
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_bounds[doc_indices],
                    "length": np.diff(piece_bounds),
                    "doc_tokens": np.diff(doc_bounds)[doc_indices],
                    "sequence_id": first_sequence_id + sequence_indices,
                    "offset": piece_starts - sequence_bounds[sequence_indices],
                    "token_ids": to_binary(ids.astype("<u4"), piece_bounds),
                }
            )
            n_sequences += len(sequence_bounds) - 1

    def _cuts(self, ids: np.ndarray, doc_bounds: np.ndarray) -> list[int]:
        positions = np.union1d(self.sentences.ends(ids), doc_bounds[1:])
        penalties = np.full(len(positions), self.penalties.between_sentences)
        penalties[np.searchsorted(positions, doc_bounds[1:])] = 0
        boundaries = zip(positions.tolist(), penalties.tolist())
        return choose_split_points(
            boundaries, self.capacity, self.penalties.inside_sentence
        )
