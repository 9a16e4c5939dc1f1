"""Places on a Hilbert curve through a grid of any number of dimensions.

The curve visits every cell once and each step leads to an adjacent cell, so rows with
places close together lie close in all dimensions.
"""

from __future__ import annotations

import numpy as np


def hilbert_places(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``cells`` (one number below ``2 ** bits`` per dimension) as
    bytes that sort in the order of the curve."""
    x = np.array(cells, "i8").reshape(len(cells), -1)
    # Undo the turns and mirrorings of the curve, from the largest squares to the smallest.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for k in range(x.shape[1]):
            upper = (x[:, k] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, k]) & below)
            x[:, 0] ^= np.where(upper, below, swapped)
            x[:, k] ^= swapped
    # What is left is a Gray code over the dimensions of each level.
    x = np.bitwise_xor.accumulate(x, axis=1)
    flips = np.zeros(len(x), "i8")
    for level in range(1, bits):
        flips ^= (x[:, -1] >> level & 1) * ((1 << level) - 1)
    x ^= flips[:, None]
    by_level = x[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None] & 1
    return [row.tobytes() for row in np.packbits(by_level.reshape(len(x), -1).astype("u1"), axis=1)]
