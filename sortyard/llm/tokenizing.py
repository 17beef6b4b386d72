"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split into chunks at boundaries where the tokenizer
would split anyway. Each Python worker caches chunk encodings and only tokenizes cache misses.
"""

import os
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sortyard.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    segment_sums,
    to_binary,
)
from sortyard.llm.batches import run_on_executor, split_batches, iter_slices_by_size
from sortyard.llm.columns import document_id, document_sort_keys, sanitized_text
from sortyard.llm.words import is_whitespace, span_hashes
from sortyard.operators.staging import Measured, stage

# Target bytes of text per call, to amortise the cost of copying the chunk cache on every call.
_CALL_BYTES = 1 << 22

_REMEMBERED_CHUNKS = 750_000
_REMEMBERED_BYTES = 1 << 25
_TOKENIZER_CALL_BYTES = 1 << 14
_CHUNKS_PER_STRING = 128

_ID_LISTS = pa.list_(pa.uint32())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# The code points that represent ASCII whitespace in byte-level vocabularies.
_SPELT_SPACES = dict.fromkeys(0x100 + byte for byte in b" \t\n\x0b\x0c\r")

# Chunking is only enabled if it matches whole-text encoding for every triple of these strings.
_PROBE_PARTS = (
    "Word",
    "don't",
    "é",
    "語",
    "12",
    ".",
    ",",
    "?!",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
)


def vocabulary_path(name: str) -> str:
    """Return the path of the file ``name`` in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class _ChunkCache:
    """A bounded cache of token ids by chunk. It never evicts, as early chunks tend to be frequent.

    Chunks are looked up by hash and then compared by value, so a collision only causes a miss.
    """

    def __init__(self) -> None:
        # Sentinel: an empty chunk with the maximum hash keeps every binary search in bounds.
        self._chunks = pa.array([b""])
        self._ids = pa.array([[]], _ID_LISTS)
        self._hashes = ~np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def ids_of(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for each of the distinct ``chunks``, calling ``encode`` on misses only."""
        data, bounds = from_binary(chunks)
        hashes = span_hashes(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        rows = np.empty(len(chunks), np.int32)
        rows[order] = self._rows[np.searchsorted(self._hashes, hashes[order])]
        is_miss = np.asarray(pc.not_equal(self._chunks.take(rows), chunks), bool)
        new_chunks = chunks.filter(is_miss)
        cached_ids = self._ids.take(rows[~is_miss])
        new_ids = encode(new_chunks)
        self._add(new_chunks, new_ids, hashes[is_miss])
        return _interleave(is_miss, new_ids, cached_ids)

    def _add(self, chunks: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        end_offsets = from_binary(chunks)[1][1:]
        n_within_budget = np.searchsorted(
            end_offsets, _REMEMBERED_BYTES - self._chunks.nbytes
        )
        if (
            n_added := min(n_within_budget, _REMEMBERED_CHUNKS - len(self._chunks))
        ) <= 0:
            return
        order = np.argsort(hashes[:n_added])
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, len(self._chunks) + order)
        self._chunks = pa.concat_arrays([self._chunks, chunks[:n_added]])
        self._ids = pa.concat_arrays([self._ids, ids[:n_added]])


class Encoder:
    """A caching encoder equivalent to ``tokenizer`` without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = _load_tokenizer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memory = _ChunkCache()
        self._widths = _token_widths(self.tokenizer)
        self._measurable = rf"\A[\t-\r ]+[{self._steady_characters()}]+\z"
        probes = pa.array(map("".join, product(_PROBE_PARTS, repeat=3)))
        expected = from_lists(self._ask_tokenizer(probes))
        chunked = self._encode_chunks(probes)
        self.cuts_texts = all(map(np.array_equal, expected, chunked))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if self.cuts_texts:
            return self._encode_chunks(texts)
        return from_lists(self._ask_tokenizer(texts))

    def _encode_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_bounds = from_binary(texts)
        chunk_bounds = np.flatnonzero(_chunk_boundary_mask(data, byte_bounds))
        dict_encoded = to_binary(data, chunk_bounds).dictionary_encode()
        chunk_ids = self._memory.ids_of(dict_encoded.dictionary, self._ask_together)
        ids, bounds = from_lists(chunk_ids.take(dict_encoded.indices))
        return ids, bounds[np.searchsorted(chunk_bounds, byte_bounds)]

    def _ask_together(self, chunks: pa.Array) -> pa.Array:
        """Tokenize ``chunks``, concatenating them where possible because that is much cheaper.

        The token ids are split back into chunks by aligning non-whitespace byte counts.
        """
        chunks = chunks.cast(pa.string())
        can_concat = np.asarray(
            pc.match_substring_regex(chunks, self._measurable), bool
        )
        data, bounds = from_binary(chunks.filter(can_concat))
        string_bounds = np.append(bounds[:-1:_CHUNKS_PER_STRING], len(data))
        ids, id_bounds = from_lists(self._ask_tokenizer(to_binary(data, string_bounds)))
        text_offsets = lengths_to_bounds(~is_whitespace(data))
        token_offsets = lengths_to_bounds(self._widths[ids])
        if not np.array_equal(text_offsets[string_bounds], token_offsets[id_bounds]):
            return self._ask_tokenizer(chunks)
        chunk_ids = pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, text_offsets[bounds]), ids
        )
        return _interleave(
            can_concat, chunk_ids, self._ask_tokenizer(chunks.filter(~can_concat))
        )

    def _steady_characters(self) -> str:
        """Return a regex class body of the 1- and 2-byte characters whose tokens preserve length.

        Excludes combining marks, which could merge with the preceding character, and separators
        and control characters, which could be dropped.
        """
        candidates = [
            c for c in map(chr, range(0x800)) if unicodedata.category(c)[0] not in "MZC"
        ]
        ids, bounds = from_lists(self._ask_tokenizer(pa.array(candidates)))
        preserves_length = segment_sums(self._widths[ids], bounds) == [
            len(c.encode()) for c in candidates
        ]
        return (
            "".join(
                rf"\x{{{ord(c):x}}}" for c in compress(candidates, preserves_length)
            )
            or r"^\s\S"
        )

    def _ask_tokenizer(self, texts: pa.Array) -> pa.Array:
        id_lists = [pa.array([], _ID_LISTS)]
        for batch_slice in iter_slices_by_size(texts, _TOKENIZER_CALL_BYTES):
            strings = texts[batch_slice].cast(pa.string()).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_lists)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer broadcast to the executors, with its end-of-document token id."""

    size: int
    end_id: int
    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Load and broadcast the tokenizer file at ``path``, which need only exist on the driver."""
        if end_id < 0:
            raise ValueError("token ids are not negative")
        definition = Path(path).read_text(encoding="utf-8")
        shared = spark.sparkContext.broadcast({"definition": definition})
        max_id = _inspect_tokenizer(
            spark, shared, lambda tokenizer: max(tokenizer.get_vocab().values())
        )
        return cls(max(max_id, end_id) + 1, end_id, shared)

    def inspect[Result](
        self, spark: SparkSession, look: Callable[[Tokenizer], Result]
    ) -> Result:
        """Return ``look(tokenizer)``, run on an executor so the driver never loads the tokenizer."""
        return _inspect_tokenizer(spark, self._shared, look)

    @property
    def dtype(self) -> np.dtype:
        """The narrower of uint16 and uint32 that can hold every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, cached in the broadcast value for reuse across tasks."""
        shared = self._shared.value
        if "encoder" not in shared:
            shared["encoder"] = Encoder(shared["definition"])
        return shared["encoder"]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> Measured:
    """Tokenize ``docs`` into a staged table of ``doc_id``, ``place``, ``tie``, ``size`` and ``ids``.

    ``ids`` is a binary column of ``size`` values of the vocabulary's dtype: the text's token ids
    followed by the end-of-document id. The ``n_tokens`` metric is the sum of ``size``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CALL_BYTES):
            ids, bounds = vocabulary.encoder.encode(batch["text"])
            ids = np.insert(ids.astype(vocabulary.dtype), bounds[1:], vocabulary.end_id)
            bounds += np.arange(len(bounds))
            batch_with_size = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(bounds))
            )
            yield batch_with_size.append_column("ids", to_binary(ids, bounds))
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        document_id(), *document_sort_keys(), sanitized_text().alias("text")
    )
    schema = "doc_id bigint, place bigint, tie int, size bigint, ids binary"
    return stage(
        texts.mapInArrow(encode_batches, schema),
        compression="zstd",
        n_tokens=F.sum("size"),
    )


def _inspect_tokenizer(
    spark: SparkSession, shared: Broadcast, look: Callable
) -> object:
    return run_on_executor(
        spark.range(1), lambda _: look(_load_tokenizer(shared.value["definition"]))
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark allocates one core per task, so tokenizer threads would compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays in order, taking from ``first`` where ``is_first`` is true, else ``second``."""
    positions = np.where(
        is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)
    )
    return pa.concat_arrays([first, second]).take(positions - 1)


def _token_widths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the non-whitespace byte length of each token id, assuming a byte-level vocabulary."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    token_to_id = tokenizer.get_vocab()
    widths = np.zeros(max(token_to_id.values()) + 1, np.int32)
    widths[list(token_to_id.values())] = [
        len(token.removesuffix(suffix).translate(_SPELT_SPACES))
        for token in token_to_id
    ]
    return widths


def _chunk_boundary_mask(data: np.ndarray, byte_bounds: np.ndarray) -> np.ndarray:
    """Mark text boundaries, starts of whitespace, and commas or periods after an ASCII letter."""
    is_space = is_whitespace(data)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & (data[:-1] > 0x20)) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[byte_bounds] = True
    return is_boundary
