"""Locally consistent parsing by recompression: equal passages get equal symbols at any position.

Each round replaces every run of one symbol, and then every pair of a left and a right symbol, with
a new symbol (Jeż, "Recompression", 2016). A symbol is identified by a hash of its children, and
one bit of that hash makes it a left or right symbol, so all tasks agree without a shared
dictionary. Each symbol also has a *context*: the span of words that determined it. The symbol
recurs wherever those words do, so it can anchor every window that contains its context
(Kempa and Kociumaka, "String synchronizing sets", 2019).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from sortyard.llm.arrays import lengths_to_bounds, run_start_mask, combine

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Symbols:
    """A parse of ``n_words`` words. Symbol ``i`` has hash ``names[i]`` and context ``first[i]`` to ``last[i]``.

    ``first`` and ``last`` are both sorted. A context that depends on words beyond either end of
    the input has an out-of-range bound (-1 or ``n_words``).
    """

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray
    n_words: int

    @classmethod
    def of(cls, word_hashes: np.ndarray, context_words: float) -> "Symbols":
        """Recompress ``word_hashes`` while the average context stays within ``context_words``."""
        positions = np.arange(len(word_hashes), dtype=np.int32)
        symbols = cls(word_hashes, positions, positions, len(word_hashes))
        # Each round widens the context by three symbols and merges one pair per four symbols.
        avg_context, words_per_symbol = 1.0, 1.0
        while (avg_context := avg_context + 3 * words_per_symbol) <= context_words:
            symbols = symbols.with_runs_named().with_pairs_named()
            words_per_symbol *= 4 / 3
        return symbols

    def with_runs_named(self) -> "Symbols":
        """Compress each run into one symbol. Its context includes both neighbors, which delimit it."""
        run_starts = np.flatnonzero(run_start_mask(self.names))
        run_ends = np.append(run_starts[1:], len(self.names))
        return self._replaced(
            combine(self.names[run_starts], run_ends - run_starts),
            run_starts - 1,
            run_ends,
        )

    def with_pairs_named(self) -> "Symbols":
        """Compress each pair into one symbol. Left symbols look ahead; right symbols look behind."""
        is_left = self.names.view(np.int64) < 0
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        hashes = combine(self.names[starts], self.names[starts + is_pair_start[starts]])
        rightmost = starts + is_left[starts]
        return self._replaced(hashes, rightmost - 1, rightmost)

    def _replaced(
        self, hashes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> "Symbols":
        """Build new symbols whose contexts span the current symbols from ``left`` to ``right``."""
        first = np.append(self.first, np.int32(-1))[left]
        last = np.append(self.last, np.int32(self.n_words))[right]
        return Symbols(hashes, first, last, self.n_words)


class SpanSparseTable:
    """Sparse table for range queries over spans of up to ``max_length`` values."""

    def __init__(
        self, values: np.ndarray, max_length: int, merge: Callable = combine
    ) -> None:
        self._levels = np.tile(values, (max_length.bit_length(), 1))
        for level in range(1, len(self._levels)):
            half = 1 << (level - 1)
            prev_level = self._levels[level - 1]
            self._levels[level, :-half] = merge(prev_level[:-half], prev_level[half:])
        self._level_of = np.array(
            [0, *(n.bit_length() - 1 for n in range(1, max_length + 1))]
        )

    def halves(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the aggregates of the two overlapping power-of-two blocks that cover each span."""
        level = self._level_of[lengths]
        left = level * self._levels.shape[1] + starts
        right = left + lengths - (1 << level)
        return self._levels.take(left, mode="clip"), self._levels.take(
            right, mode="clip"
        )

    def names(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a hash of each span."""
        return combine(combine(*self.halves(starts, lengths)), lengths)


@dataclass(frozen=True)
class Segments:
    """Runs of ``n_windows`` consecutive windows that share an anchor, at word offsets ``starts``.

    Identical windows have equal ``anchors``. ``names`` are content hashes: segments with equal
    values contain the same words.
    """

    anchors: np.ndarray
    names: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def anchored(
        cls, word_hashes: np.ndarray, starts: np.ndarray, window: int
    ) -> "Segments":
        """Group the windows at the sorted ``starts`` by their minimum top-level symbol (minimizer).

        A window that contains no symbol's full context, e.g. inside a long run, is its own anchor.
        """
        symbols = Symbols.of(word_hashes, window / 2)
        span_table = SpanSparseTable(word_hashes, 2 * window)
        context_words = np.minimum(symbols.last - symbols.first + 1, window)
        keys = combine(symbols.names, span_table.names(symbols.first, context_words))
        first_symbol = _counts_below(symbols.first, len(word_hashes))[starts]
        n_symbols = (
            _counts_below(symbols.last, len(word_hashes))[starts + window]
            - first_symbol
        )
        indexed_keys = keys & ~_POSITION_MASK | np.arange(len(keys), dtype=np.uint64)
        min_keys = np.minimum(
            *SpanSparseTable(indexed_keys, window, np.minimum).halves(
                first_symbol, n_symbols.clip(1)
            )
        )
        anchor_idx = np.where(
            n_symbols > 0, (min_keys & _POSITION_MASK).view(np.int64), -1 - starts
        )

        run_starts = np.flatnonzero(run_start_mask(anchor_idx))
        n_windows = np.diff(run_starts, append=len(starts))
        hashes = span_table.names(starts[run_starts], n_windows + window - 1)
        anchors = np.where(
            anchor_idx[run_starts] < 0,
            hashes,
            keys.take(anchor_idx[run_starts], mode="clip"),
        )
        return cls(anchors, hashes, starts[run_starts], n_windows)

    @classmethod
    def single(
        cls, word_hashes: np.ndarray, starts: np.ndarray, window: int
    ) -> "Segments":
        """Build one segment per window at ``starts``. Anchor and hash together identify its words."""
        left, right = SpanSparseTable(word_hashes, window).halves(
            starts, np.full(len(starts), window)
        )
        return cls(combine(left, right), left, starts, np.ones_like(starts))


def _counts_below(positions: np.ndarray, n_words: int) -> np.ndarray:
    """Count the ``positions`` less than each index from 0 to ``n_words``. Positions may be -1."""
    return lengths_to_bounds(np.bincount(positions + 1, minlength=n_words + 1))[1:]
