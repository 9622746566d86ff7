"""Words and windows of words in packed text, as arrays: each word is followed by one space."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = 0x5851F42D4C957F2D
BACK = pow(STEP, -1, 1 << 64)
BLOCK_BYTES = 1 << 20
BLOCK_WORDS = 1 << 17


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word of packed text; ``ends`` are the places of the spaces."""
    found = np.empty(len(ends), np.uint64)
    starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
    at, up, down = 0, powers(STEP, 0), powers(BACK, 0)
    while at < len(ends):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES)))
        block = data[begin : ends[to - 1]]
        if len(up) <= len(block):
            up, down = powers(STEP, len(block) + 1), powers(BACK, len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=sums[1:])
        found[at:to] = (sums[ends[at:to] - begin] - sums[starts[at:to] - begin]) * down[starts[at:to] - begin]
        at = to
    return mixed(found)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = found * np.uint64(STEP) + words[i : i + n]
    return mixed(found)


def window_hashes(text: bytes, ends: np.ndarray, length: int) -> np.ndarray:
    """``run_hashes`` of the words of packed text, some at a time, so their own hashes are never held all at once."""
    n = max(0, len(ends) - length + 1)
    found = np.empty(n, np.uint64)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, n, BLOCK_WORDS):
        to = min(n, at + BLOCK_WORDS)
        begin, last = ends[at - 1] + 1 if at else 0, ends[to + length - 2]
        found[at:to] = run_hashes(word_hashes(data[begin : last + 1], ends[at : to + length - 1].astype(np.int64) - begin), length)
    return found


def run_minima(values: np.ndarray, length: int) -> np.ndarray:
    n = max(0, len(values) - length + 1)
    found = values[:n].copy()
    for i in range(1, length):
        np.minimum(found, values[i : i + n], out=found)
    return found


def smallest_holders(text: bytes, ends: np.ndarray, windows: np.ndarray, length: int, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window the smallest id among the windows of equal words.

    ``windows``: numbers of their first words, in the order of ``ids``. Windows of equal hash are compared word for word:
    where neighbours equal neighbours, in one go.
    """
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    leads = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else order
    del ranked
    first = np.empty(len(order), windows.dtype)
    first[order] = np.repeat(order[leads].astype(first.dtype), np.diff(np.r_[leads, len(order)]))
    del order, leads
    holders = ids[first]
    asked = np.flatnonzero(holders < ids)
    if not len(asked):
        return holders
    mine, theirs = windows[asked], windows[first[asked]]
    cuts = np.flatnonzero((np.diff(mine) != 1) | (np.diff(theirs) != 1)) + 1
    begin, last = np.r_[0, cuts], np.r_[cuts, len(asked)] - 1
    starts = lambda w: np.where(w > 0, ends[w - 1] + 1, 0)
    spans = [starts(mine[begin]), ends[mine[last] + length - 1], starts(theirs[begin]), ends[theirs[last] + length - 1]]
    differ = [k for k, (a, b, c, d) in enumerate(zip(*(s.tolist() for s in spans))) if text[a:b] != text[c:d]]
    if differ:
        doubtful = np.concatenate([hashes[asked[begin[k] : last[k] + 1]] for k in differ])
        least: dict[bytes, int] = {}
        again = np.flatnonzero(np.isin(hashes, doubtful))
        words = [text[a:b] for a, b in zip(starts(windows[again]).tolist(), ends[windows[again] + length - 1].tolist())]
        for held, own in zip(words, ids[again].tolist()):
            least[held] = min(own, least.get(held, own))
        holders[again] = [least[held] for held in words]
    return holders
