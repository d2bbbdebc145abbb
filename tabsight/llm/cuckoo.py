"""A cuckoo filter over 128-bit keys: set membership in two bytes per slot, with deletion.

A key's fingerprint may lie in one of two buckets of four slots; either bucket
can be computed from the other and the fingerprint, so entries can move without
their keys.  A filter is a plain numpy array (buckets x 4, 0 = free), stored as
bytes.  Keys come as arrays of two 64-bit halves and must be distinct; only keys
that were inserted may be deleted.
"""

from __future__ import annotations

import numpy as np

from tabsight.llm.hashing import mix

SLOTS = 4
LOAD = 0.7


def empty(keys: int) -> np.ndarray:
    """A filter with room for about ``keys`` keys."""
    buckets = 1 << max(int(np.ceil(np.log2(max(keys, 1) / (SLOTS * LOAD)))), 3)
    return np.zeros((buckets, SLOTS), dtype=np.uint16)


def _other(bucket: np.ndarray, print_: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ (mix(print_.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)


def _places(high: np.ndarray, low: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    print_ = (low.view(np.uint64) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    first = (high.view(np.uint64) & np.uint64(buckets - 1)).astype(np.int64)
    return print_, first, _other(first, print_, buckets)


def contains(table: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never False for one that is."""
    print_, one, two = _places(high, low, len(table))
    return ((table[one] == print_[:, None]) | (table[two] == print_[:, None])).any(axis=1)


def insert(table: np.ndarray, high: np.ndarray, low: np.ndarray, rounds: int = 500) -> bool:
    """Insert keys in place; False if the filter is too full, when it must be built anew with more room."""
    print_, bucket, _ = _places(high, low, len(table))
    for turn in range(rounds):
        order = np.argsort(bucket, kind="stable")
        print_, bucket = print_[order], bucket[order]
        lead = np.flatnonzero(np.diff(bucket, prepend=-1))
        rank = np.arange(len(bucket)) - np.repeat(lead, np.diff(np.append(lead, len(bucket))))
        free = table[bucket] == 0
        fits = rank < free.sum(axis=1)
        slot = (np.cumsum(free, axis=1) == rank[:, None] + 1).argmax(axis=1)
        table[bucket[fits], slot[fits]] = print_[fits]
        print_, bucket, rank = print_[~fits], bucket[~fits], rank[~fits]
        if not len(bucket):
            return True
        if turn:  # one entry of each full bucket makes room for a waiting one
            swap = np.flatnonzero(np.diff(bucket, prepend=-1))
            at = bucket[swap], np.full(len(swap), turn % SLOTS)
            out = table[at].copy()
            table[at] = print_[swap]
            print_[swap] = out
        bucket = _other(bucket, print_, len(table))
    return False


def delete(table: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
    """Remove keys in place, one entry each."""
    for print_, one, two in zip(*_places(high, low, len(table)), strict=True):
        for bucket in (one, two):
            found = np.flatnonzero(table[bucket] == print_)
            if len(found):
                table[bucket, found[0]] = 0
                break
