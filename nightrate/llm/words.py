"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Each word is known by a 64-bit
hash, which is the same in every task. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
#: Texts are worked on in slices of about this size; the arrays made for one take some hundred times as much.
CHUNK_BYTES = 250_000

#: Byte to byte: A-Z to lower case, every space character to a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 0x20
FOLD[0x09:0x0E] = SPACE

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to size-1 in arithmetic modulo 2**64; kept only for slices of the usual size."""
    usual = 2 * CHUNK_BYTES
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, usual), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= usual:
            _powers[base] = table
    return table[:size]


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end."""
    hashes = (sums[end] - sums[start]) * _power_table(_INVERSE, len(sums))[start]
    return mix(hashes + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of ``n_docs`` texts in order; ``doc`` is non-decreasing."""

    n_docs: int
    raw: np.ndarray      # bytes of all texts, a space after each
    data: np.ndarray     # the same, folded
    sums: np.ndarray     # running sums that hashes are taken from
    doc: np.ndarray      # which text a word is in
    start: np.ndarray    # first byte of the word in data
    end: np.ndarray      # byte after the word
    hash: np.ndarray     # 64-bit hash of the word
    first: np.ndarray    # n_docs + 1 positions: where each text's words begin
    stop: np.ndarray     # the space after each text


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``size`` bytes, whole texts each."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield at, texts.slice(at, upto - at)
        at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space after each, and where each begins and the last ends."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()),
                                         pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if len(joined) else np.zeros(0, np.uint8)
    return raw, at - (at[0] if len(at) else 0)


def words_of(texts: pa.Array) -> Words:
    raw, at = text_bytes(texts)
    data = FOLD[raw]
    inside = np.concatenate(([False], data != SPACE))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * _power_table(_BASE, len(data)), dtype=np.uint64)))
    first = np.searchsorted(start, at).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(len(texts), raw, data, sums, doc, start, end, span_hash(sums, start, end), first, at[1:] - 1)
