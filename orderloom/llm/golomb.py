"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

n values distributed uniformly over a range of u take about log2(u / n) + 1.5 bits each. A message stores all
remainders followed by all unary quotients, so decoding both sections can be vectorised.
"""

import struct

import numpy as np

# Header fields: the value count and the remainder width in bits.
HEADER_FORMAT = "<IB"


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode non-negative values sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    bit_width = max(0, int(deltas.sum() // max(1, len(deltas))).bit_length() - 1)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        struct.pack(HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode_sorted(message: bytes) -> np.ndarray:
    """Decode a message produced by `encode_sorted`."""
    count, bit_width = struct.unpack_from(HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
