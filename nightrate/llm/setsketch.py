"""SetSketch: mergeable, locality-sensitive summaries of sets (Ertl, 2021).

Every register holds the largest value floor(1 - log_b(x)) over the set's
elements, where x is an exponential variate of rate ``RATE`` hashed from the
element: an exponentially spaced, truncated minimum. Sketches of two sets merge
by taking the larger register. With the base close to 1, two registers are
equal with a probability close to the Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

BASE = 1.001
RATE = 20.0
TOP = 65_534
BANDS = 36
ROWS = 6
REGISTERS = BANDS * ROWS

_rng = np.random.Generator(np.random.PCG64(20210101))
_FACTORS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**64, REGISTERS, dtype=np.uint64, endpoint=False)
_STEP = 2048


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers (uint16) of a non-empty set of well-mixed 64-bit elements."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(elements), _STEP):
        hashed = elements[None, at:at + _STEP] * _FACTORS[:, None]
        hashed += _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2**-53)) / RATE
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    return np.clip(levels, 0, TOP + 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def at_least(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the joint maximum-likelihood estimate of the Jaccard similarity reaches ``similarity``.

    ``b`` holds one sketch per row, ``a`` the same or a single one; ``size_a`` and
    ``size_b`` are the known set sizes. The likelihood of the numbers of larger, smaller and equal
    registers is concave in the similarity, so its maximum lies at or above a
    value exactly where the slope at that value isn't negative.
    """
    more = (a > b).sum(axis=1).astype(float)
    less = (a < b).sum(axis=1).astype(float)
    same = b.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1.0 - u
    possible = np.minimum(u, v) / np.maximum(u, v) >= similarity
    scale, log_b = (BASE - 1) / BASE, np.log(BASE)

    def chance(x):
        return -np.log1p(-x * scale) / log_b

    def slope(x):
        return scale / ((1 - x * scale) * log_b)

    x, y = np.maximum(u - v * similarity, 1e-12), np.maximum(v - u * similarity, 1e-12)
    p, q = chance(x), chance(y)
    dp, dq = -v * slope(x), -u * slope(y)
    rising = more * dp / p + less * dq / q - same * (dp + dq) / np.maximum(1 - p - q, 1e-12)
    return possible & (rising >= 0)
