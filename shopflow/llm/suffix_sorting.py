"""Two-stage suffix sorting of a byte string.

Only suffixes smaller than their successors are sorted directly. Scanning the buckets of
first bytes in order then yields all others: each suffix that follows a larger byte puts
that longer suffix at the end of its own bucket's first part.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """The starts of the suffixes of ``text``, ordered by at least their first ``depth`` bytes.

    ``wanted`` flags the suffixes to sort, by default all.
    """
    data, n = np.frombuffer(text, dtype=np.uint8), len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # A suffix is smaller than its successor if the next other byte is larger.
    changes = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    next_change = np.repeat(changes, np.diff(changes, prepend=-1))
    smaller = np.append(data, 0)[next_change + 1] > data
    smaller[next_change == n - 1] = False
    # A wanted suffix is found by way of those that follow it, up to the next smaller one.
    needed = np.ones(n, dtype=bool)
    if wanted is not None:
        place = np.flatnonzero(wanted)
        ends = np.append(np.flatnonzero(smaller), n - 1)
        last = ends[np.searchsorted(ends[:-1], place)]
        depths = np.bincount(place, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1)
        needed = np.cumsum(depths)[:n] > 0
    direct = np.array(sorted(np.flatnonzero(smaller & needed).tolist(), key=lambda i: text[i:i + depth]), dtype=np.int64)
    by_byte = np.searchsorted(data[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        waiting[data[-1]].append(np.array([n - 1]))  # the end of the text comes before everything
    order = []
    for byte in range(256):
        bucket = list(waiting[byte])
        newest = np.concatenate(bucket) if bucket else np.zeros(0, dtype=np.int64)
        while len(newest := newest[newest > 0] - 1):
            newest = newest[(data[newest] == byte) & needed[newest]]
            bucket.append(newest)
        bucket = np.concatenate([*bucket, direct[by_byte[byte]:by_byte[byte + 1]]])
        order.append(bucket)
        longer = bucket[bucket > 0] - 1
        longer = longer[(data[longer] > byte) & needed[longer]]
        longer = longer[np.argsort(data[longer], kind="stable")]
        found, firsts = np.unique(data[longer], return_index=True)
        for value, part in zip(found, np.split(longer, firsts[1:]), strict=False):
            waiting[value].append(part)
    order = np.concatenate(order)
    return order if wanted is None else order[wanted[order]]
