"""Suffix arrays by induced sorting, and common prefixes, in numpy.

Suffixes are of type S if they are smaller than the next one, else L. Once the
leftmost S suffixes are in order, the order of all others follows by going through the
symbols once upwards and once downwards. Whole buckets of suffixes are handled at a
time, so the work per suffix is a few array operations.
"""

from __future__ import annotations

import numpy as np


def _spread(found: list[list[np.ndarray]], text: np.ndarray, at: np.ndarray) -> None:
    """Append suffixes to the buckets of their first symbols, in the order given."""
    if not len(at):
        return
    symbols = text[at]
    order = np.argsort(symbols, kind="stable")
    at, symbols = at[order], symbols[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    for part, symbol in zip(np.split(at, cuts), symbols[np.concatenate(([0], cuts))]):
        found[symbol].append(part)


def _bucket(found: list[list[np.ndarray]], text: np.ndarray, wanted: np.ndarray, symbol: int) -> np.ndarray:
    """Complete one bucket: its suffixes may be preceded by others of the same bucket.
    ``wanted`` marks the type of suffix that this pass places."""
    done, waiting = [], found[symbol]
    while waiting:
        new = np.concatenate(waiting)
        done.append(new)
        before = new[new > 0] - 1
        before = before[wanted[before]]
        same = text[before] == symbol
        waiting = [before[same]] if same.any() else []
        _spread(found, text, before[~same])
    return np.concatenate(done) if done else np.empty(0, "i8")


def _induce(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray, symbols: int) -> np.ndarray:
    """The order of all suffixes that follows from that of the leftmost S suffixes."""
    starts: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    _spread(starts, text, leftmost)
    upward: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    small = []
    for c in range(symbols):
        small.append(_bucket(upward, text, ~is_s, c))
        for group in starts[c]:
            before = group[group > 0] - 1
            _spread(upward, text, before[~is_s[before]])
    downward: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    downward[text[-1]].append(np.array([len(text) - 1]))
    result = []
    for c in range(symbols - 1, -1, -1):
        large = _bucket(downward, text, is_s, c)
        before = small[c][::-1]
        before = before[before > 0] - 1
        _spread(downward, text, before[is_s[before]])
        result += [large[::-1], small[c]]
    return np.concatenate(result[::-1])


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix order from ranks of prefixes that double in length each time."""
    rank = np.unique(text, return_inverse=True)[1]
    step = 1
    while True:
        after = np.zeros(len(rank), "i8")
        after[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) > 0)))
        rank = np.empty(len(rank), "i8")
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.

    ``text`` holds small non-negative integers; its last symbol occurs once and is the
    smallest. The shortened text of named substrings is sorted the same way, or by rank
    doubling when it has too many symbols for going through them one by one.
    """
    n, symbols = len(text), int(text.max()) + 1
    if symbols > 64 + n // 64:
        return _by_doubling(text)
    steps = np.sign(np.diff(text.astype("i8")))
    at = np.where(steps != 0, np.arange(n - 1), n - 1)
    next_step = np.minimum.accumulate(at[::-1])[::-1]
    is_s = np.append(np.append(steps, 1)[next_step] > 0, True)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(leftmost) > 1:
        order = _induce(text, is_s, leftmost, symbols)
        place = np.full(n, -1)
        place[leftmost] = np.arange(len(leftmost))
        order = place[order]
        order = order[order >= 0]  # the leftmost suffixes by their substrings
        ends = np.append(leftmost[1:], n - 1)
        a, b = leftmost[order[:-1]], leftmost[order[1:]]
        size = ends[order[:-1]] - a
        same = size == ends[order[1:]] - b
        open_ = np.flatnonzero(same)
        k = 0
        while len(open_):
            equal = text[a[open_] + k] == text[b[open_] + k]
            same[open_[~equal]] = False
            open_ = open_[equal & (size[open_] > k)]
            k += 1
        names = np.empty(len(order), "i8")
        names[order] = np.concatenate(([0], np.cumsum(~same)))
        if names.max() < len(names) - 1:
            order = suffix_array(names)
        leftmost = leftmost[order]
    return _induce(text, is_s, leftmost, symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how far its suffix agrees with the one before it in order.

    Where both suffixes follow the same symbol, the value is one less than at the
    position before; only the others are compared, four symbols at a time.
    """
    n = len(text)
    previous = np.full(n, n - 1)
    previous[order[1:]] = order[:-1]
    padded = np.append(text, np.zeros(4, text.dtype)).astype("u8")
    four = sum(padded[i:n + i] << np.uint64(16 * i) for i in range(4))
    fresh = np.ones(n, bool)
    fresh[1:] = (previous[1:] == 0) | (text[:-1] != text[previous[1:] - 1])
    at = np.flatnonzero(fresh)
    at = at[at != order[0]]
    length = np.zeros(n, "i8")
    open_ = at
    while len(open_):
        x = four[open_ + length[open_]] ^ four[previous[open_] + length[open_]]
        for i in range(1, 4):  # symbols that agree before the first difference
            length[open_[(x != 0) & (x & np.uint64((1 << 16 * i) - 1) == 0)]] += 1
        open_ = open_[x == 0]
        length[open_] += 4
    fresh[order[0]] = True
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return np.maximum(0, length[last] - (np.arange(n) - last))
