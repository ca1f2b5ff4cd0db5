"""Golomb-Rice coding of sorted integers, using a power-of-two divisor (Rice 1979).

Deltas between sorted hashes are geometrically distributed, so this code comes within a few percent
of their entropy. A message holds one byte for the divisor's exponent, all remainders in binary, and
then all quotients in unary. Storing them separately lets NumPy decode each in one vectorised step.
"""

import numpy as np


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    mean_delta = int(values[-1]) // len(values) if len(values) else 0
    bit_width = max(0, mean_delta.bit_length() - 1)
    remainders = np.unpackbits(
        deltas.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1
    )[:, 64 - bit_width :]
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        bytes([bit_width])
        + np.packbits(np.concatenate((remainders.ravel(), quotients))).tobytes()
    )


def decode_sorted(message: bytes, count: int) -> np.ndarray:
    """Decode a message of ``count`` integers produced by ``encode_sorted``."""
    bit_width = message[0]
    bits = np.unpackbits(np.frombuffer(message, np.uint8, offset=1))
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, 64 - bit_width :] = bits[: count * bit_width].reshape(
        count, bit_width
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | np.packbits(remainders).view(">i8"))
