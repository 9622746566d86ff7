"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np

LANE = 128


def words_at(data: np.ndarray, n: int, order: str = "<") -> np.ndarray:
    """The eight bytes from each of the first ``n`` places of ``data`` as one number."""
    return np.ndarray((n,), f"{order}u8", data, strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in byte order, by Larsson-Sadakane refinement.

    Suffixes are first sorted by eight bytes. Every round then sorts only the groups that are still equal, by the
    rank of what follows the sorted part, which doubles the sorted length.
    """
    n = len(text)
    keys = words_at(np.r_[text, np.zeros(8, np.uint8)], n, ">")
    order = np.argsort(keys)
    keys = keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]][:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    done = 8
    while True:
        unsorted = np.flatnonzero(~(new & np.r_[new[1:], True][:n]))
        if not len(unsorted):
            return order
        members = order[unsorted]
        behind = members + done
        # Of suffixes that end before, the shorter one comes first.
        following = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, n - behind) + done
        keys = (rank[members] << 32) | following
        by = np.argsort(keys)
        members, keys = members[by], keys[by]
        order[unsorted] = members
        new[unsorted] = np.r_[True, keys[1:] != keys[:-1]]
        rank[members] = np.maximum.accumulate(np.where(new[unsorted], unsorted, 0))
        done *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix in ``order`` shares with the one before it, by Kasai's rule.

    A suffix shares at least one byte less than the suffix that starts a place earlier. The text is cut into lanes
    that follow this rule side by side.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at = np.arange(0, n, LANE)
    ends, length = np.minimum(at + LANE, n), np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        inside = (other >= 0) & (length < most) & (np.maximum(at, other) + length < n)
        reach = np.where(inside, length, 0)
        longer = inside & (text[at + reach] == text[np.maximum(other, 0) + reach])
        shared[at[~longer]] = length[~longer]
        length = np.where(longer, length + 1, np.maximum(length - 1, 0))
        at = at + ~longer
        going = at < ends
        if not going.all():
            at, ends, length = at[going], ends[going], length[going]
    return shared[order]
