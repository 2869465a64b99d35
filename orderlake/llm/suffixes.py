"""Suffix arrays with numpy: prefix doubling after Larsson and Sadakane, and common prefixes after Kasai."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, sorted by their first ``depth`` bytes at least.

    Suffixes start sorted by eight bytes.  Each round sorts the groups that are
    still tied by the rank of what follows, which doubles the sorted length
    (Larsson and Sadakane, "Faster suffix sorting", 2007).  Groups of one
    suffix are done and leave.
    """
    n = len(text)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = text.astype(np.uint64) + np.uint64(1)  # up to 256, so the end sorts before every byte
    head = np.zeros(n, np.uint64)
    for i in range(7):
        head = head * np.uint64(257) + padded[i : i + n]
    order = np.argsort(head)
    ranks = np.zeros(2 * n + 1, np.int64)  # past the end all ranks are 0
    first = np.r_[True, head[order][1:] != head[order][:-1]] if n else np.zeros(0, bool)
    ranks[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0)) + 1
    tied = ~(first & np.r_[first[1:], True]) if n else first
    slots, done = np.flatnonzero(tied), 7
    while len(slots) and done < depth:
        suffixes = order[slots]
        key = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + done, n)]
        by = np.argsort(key)
        suffixes, key = suffixes[by], key[by]
        order[slots] = suffixes
        first = np.r_[True, key[1:] != key[:-1]]
        ranks[suffixes] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        slots = slots[~(first & np.r_[first[1:], True])]
        done *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For every slot of a suffix array, the bytes that its suffix shares with the one before, counted up to ``depth``.

    If two neighbours share some bytes, the suffixes one byte later share one
    less (Kasai et al., 2001).  So only those suffixes are compared whose
    neighbour is not just the next of their predecessor's, or whose predecessor
    shares nothing with its neighbour.
    """
    n = len(order)
    before = np.full(n + 1, -2, np.int64)
    before[order[1:]] = order[:-1]
    before = before[:n]
    fresh = np.r_[True, (before[1:] != before[:-1] + 1) | (text[:-1] != text[before[:-1]])] if n else np.zeros(0, bool)
    fresh[0::depth] = True  # a count that reached the depth says nothing about suffixes further on
    shared = np.zeros(n, np.int64)
    padded = np.r_[text, np.zeros(2 * depth + 8, np.uint8)]
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # the eight bytes from each place
    mine = np.flatnonzero(fresh & (before >= 0))
    for at in range(0, 2 * depth, 8):
        differ = words[mine + at] ^ words[before[mine] + at]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        shared[mine[ended]] = at + np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8
        mine = mine[~ended]
        if not len(mine):
            break
    shared[mine] = 2 * depth
    start = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    shared = np.maximum(shared[start] - (np.arange(n) - start), 0)
    return np.minimum(np.minimum(shared, n - np.maximum(np.arange(n), before)), depth)[order]
