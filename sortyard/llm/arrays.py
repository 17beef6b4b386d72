"""NumPy helpers for hashing and for ragged arrays (variable-length segments in one flat array).

Segments are delimited by offsets: segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# Odd multipliers: 2**64 divided by the golden ratio, and the two SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with a bijective mixing function."""
    mixed = values.astype(np.uint64, copy=False) * _FIRST_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``left`` must already be hashed."""
    return mix64(left * GOLDEN_GAMMA + right.astype(np.uint64, copy=False))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    is_nonempty = bounds[1:] > bounds[:-1]
    totals = np.zeros(len(is_nonempty), dtype or values.dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any of ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def from_binary(
    array: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, as a zero-copy ``dtype`` view, and bounds of a string or binary array."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Build a binary array with one element per segment, or per matrix row without ``bounds``."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a list array, which must not contain nulls."""
    return array.flatten().to_numpy(), lengths_to_bounds(
        array.value_lengths().to_numpy()
    )
