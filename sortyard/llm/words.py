"""Vectorized whitespace tokenization, with words represented as byte offsets into the texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sortyard.llm.arrays import (
    lengths_to_bounds,
    combine,
    from_binary,
    mix64,
    concat_ranges,
    segment_sums,
)

_WORD_BYTES = 8
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_WORD_BYTES + 1)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` and ``byte_bounds`` hold the text boundaries as word indices and byte offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace. The input must not contain nulls."""
        data, byte_bounds = from_binary(texts)
        is_word_byte = ~is_whitespace(data)
        inside_word = np.zeros(len(data) + 1, bool)
        inside_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        inside_word[byte_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~inside_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~inside_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span ``data[starts[i]:ends[i]]``, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine(
            mix64(chunks[offsets] & _BYTE_MASKS[np.minimum(remaining, _WORD_BYTES)]),
            remaining,
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > _WORD_BYTES)
    n_extra_chunks = (lengths[long_spans] - 1) // _WORD_BYTES
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = _WORD_BYTES * concat_ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_spans] += segment_sums(extra_hashes, lengths_to_bounds(n_extra_chunks))
    return hashes
