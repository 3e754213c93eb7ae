"""Prediction by partial matching over bytes: a context trie with escapes and symbol exclusion.

A byte is predicted from the longest context, up to ``ORDER`` bytes, that was
followed by it in training. A context that was seen, but never before this byte,
escapes to the next shorter one with a chance of d / 2n, where n counts what
followed it and d counts the different bytes among that (method D). What a
longer context has ruled out is excluded from the shorter ones' counts. After
the empty context, all bytes not yet excluded are equally likely, so the chances
of all 256 bytes add up to 1 in every context.

The trie is kept as sorted arrays. A node is the number that its bytes make, the
predicted byte last, so that a node's parent (the context one byte shorter) is
the same number without its leading byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDER = 4


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0 where sorted ``keys`` lack it."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def tail(nodes: np.ndarray, order: int) -> np.ndarray:
    """The nodes' own ancestors that have ``order`` bytes of context."""
    return nodes & np.int64((1 << 8 * (order + 1)) - 1)


@dataclass
class Level:
    """All contexts of one length: what followed them, and how often."""

    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    seen: np.ndarray        # n, per context
    different: np.ndarray   # d, per context
    excluded: np.ndarray    # per context: how often its bytes follow the context one byte shorter


def build_levels(tables: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Levels of the trie from (nodes, counts) of each order, the empty context's first."""
    levels = []
    for order, (nodes, counts) in enumerate(tables):
        contexts, seen = totals(nodes >> 8, counts)
        different = totals(nodes >> 8, np.ones(len(nodes), np.int64))[1]
        below = find(levels[-1].nodes, levels[-1].counts, tail(nodes, order - 1)) if order else np.zeros(len(nodes), np.int64)
        levels.append(Level(nodes, counts, contexts, seen, different, totals(nodes >> 8, below)[1]))
    return levels


def log10_chances(levels: list[Level], wanted: np.ndarray) -> np.ndarray:
    """log10 of the chance of each wanted node's last byte after its full context."""
    result, open_ = np.zeros(len(wanted)), np.ones(len(wanted), bool)
    excluded = different_above = np.zeros(len(wanted), np.int64)
    for order in range(len(levels) - 1, -1, -1):
        level, nodes = levels[order], tail(wanted, order)
        count = find(level.nodes, level.counts, nodes)
        different = find(level.contexts, level.different, nodes >> 8)
        new = different - different_above
        rest = 2 * (find(level.contexts, level.seen, nodes >> 8) - excluded)
        here = open_ & (count > 0)
        escapes = open_ & (count == 0) & (new > 0)
        result[here] += np.log10((2 * count[here] - 1) / rest[here])
        result[escapes] += np.log10(new[escapes] / rest[escapes])
        open_ &= count == 0
        excluded, different_above = find(level.contexts, level.excluded, nodes >> 8), different
    result[open_] -= np.log10(256 - different_above[open_])
    return result
