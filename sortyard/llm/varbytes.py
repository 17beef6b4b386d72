"""Variable-byte integer encoding: one to four data bytes per value, plus a control stream.

Each control byte stores the byte lengths, minus one, of four values, starting from the lowest two
bits. Data bytes are little-endian. The layout follows Lemire, Kurz and Rupp, "Stream VByte", 2018.
"""

import numpy as np

_GROUP_SIZE = 4
_SHIFTS = 2 * np.arange(_GROUP_SIZE, dtype=np.uint8)

# Maps each control byte to a mask of which of its four values' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, -1)


def n_control_bytes(n_values: int) -> int:
    """Return the number of control bytes needed for ``n_values`` values."""
    return -(-n_values // _GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(_GROUP_SIZE * n_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[i::_GROUP_SIZE] << shift for i, shift in enumerate(_SHIFTS)
    )
    return (
        control,
        padded.view(np.uint8)[_STORED_BYTE_MASKS.take(control, axis=0).ravel()],
    )


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode the first ``n_values`` from the ``control`` and ``data`` output of :func:`encode`."""
    byte_mask = _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    decoded_bytes = np.zeros(len(byte_mask), np.uint8)
    decoded_bytes[byte_mask] = data
    return decoded_bytes.view("<u4")[:n_values]
