"""Stretches of text that repeat themselves word by word, found with an enhanced suffix array.

Pasted boilerplate, looping generators and broken exports leave runs such as ``a b c a b c
a b c a``. The last two periods of each run form a square that the next word breaks off.
Its two halves are suffixes that agree in exactly one period, so they lie in different
parts of one interval of the suffix array. For every interval, the suffixes of all parts but
the largest look for their partner one period before or after them. Turning such a square
to the left, word by word, as long as it stays a square gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of several texts sorted together, and suffixes that look for partners in one go.
SORTED_WORDS, LOOKED_UP = 200_000, 500_000
RUNS = "runs array<struct<start:long,length:long,period:long>>"


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The starts of all suffixes in order, and for 1, 2, 4, ... symbols the rank of the
    string of that many symbols at each place. Equal strings have equal ranks; in the last
    ranking all differ. An extra place at the end stands for the end of the text."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    key, shared, rank = symbols[order], np.arange(n), np.full(n + 1, -1, dtype=np.int32)
    suffixes, rankings = order, []
    while True:
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(first, append=len(key))
        rank = rank.copy()
        rank[suffixes] = np.repeat(shared[first], sizes)
        rankings.append(rank)
        # Only strings that occur again are told apart by what follows them.
        shared = shared[np.repeat(sizes > 1, sizes)]
        if not len(shared):
            return order, rankings
        suffixes = order[shared]
        follower = np.minimum(suffixes + (1 << (len(rankings) - 1)), n)
        key = rank[suffixes].astype(np.int64) * (n + 1) + rank[follower] + 1
        turn = np.argsort(key, kind="stable")
        key, suffixes = key[turn], suffixes[turn]
        order[shared] = suffixes


def common_prefixes(order: np.ndarray, rankings: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in ``order``; 0 at both ends."""
    prefixes = np.zeros(len(order) + 1, dtype=np.int64)
    place = 1 + np.flatnonzero(rankings[0][order[1:]] == rankings[0][order[:-1]])
    left, right, found = order[place - 1], order[place], np.zeros(len(place), dtype=np.int64)
    for level in reversed(range(len(rankings))):
        same = rankings[level][left + found] == rankings[level][right + found]
        found += same * (1 << level)
    prefixes[place] = found
    return prefixes


def _interval_bounds(prefixes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest places before and after each ``place`` that have a shorter common prefix."""
    lowest, depth = [prefixes], prefixes[place]
    edges = np.flatnonzero(prefixes == 0)
    while (1 << len(lowest)) <= np.diff(edges).max():
        half, last = 1 << (len(lowest) - 1), lowest[-1]
        lowest.append(np.minimum(last, np.append(last[half:], np.zeros(half, dtype=last.dtype))[:len(last)]))
    before, after = place - 1, place + 1
    for level in reversed(range(len(lowest))):
        size = 1 << level
        from_here = before - size + 1
        before = before - size * ((from_here >= 0) & (lowest[level][np.maximum(from_here, 0)] >= depth))
        after = after + size * (lowest[level][np.minimum(after, len(prefixes) - 1)] >= depth)
    return before, after


def _ending_squares(order: np.ndarray, rankings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the symbol after it breaks off."""
    prefixes, place_of, n = common_prefixes(order, rankings), rankings[-1], len(order)
    place = np.flatnonzero(prefixes)
    none = np.zeros(0, dtype=np.int64)
    if not len(place):
        return none, none
    before, after = _interval_bounds(prefixes, place)
    depth = prefixes[place]
    turn = np.lexsort((place, depth, before))
    place, depth, before, after = place[turn], depth[turn], before[turn], after[turn]
    first = np.append(True, (before[1:] != before[:-1]) | (depth[1:] != depth[:-1]))
    # An interval is cut into parts wherever neighbours share no more than its depth.
    interval = np.cumsum(first) - 1
    heads = np.flatnonzero(first) + np.arange(interval[-1] + 1)
    begin = np.empty(len(place) + len(heads), dtype=np.int64)
    begin[np.arange(len(place)) + interval + 1] = place
    begin[heads] = before[first]
    end = np.append(begin[1:], 0)
    end[np.append(heads[1:], len(begin)) - 1] = after[first]
    owner = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(begin)))
    largest = np.maximum.reduceat((end - begin) * len(begin) + np.arange(len(begin)), heads) % len(begin)
    small = np.ones(len(begin), dtype=bool)
    small[largest] = False
    begin, end, owner = begin[small], end[small], owner[small]
    low, high, depth = before[first][owner], after[first][owner], depth[first][owner]

    sizes = end - begin
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // LOOKED_UP, prepend=0))
    starts, periods = [none], [none]
    for part in np.split(np.arange(len(sizes)), cuts):
        own = np.repeat(part, sizes[part])
        offset = np.arange(len(own)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        suffix = order[begin[own] + offset]
        for partner in (suffix + depth[own], suffix - depth[own]):
            at = place_of[np.clip(partner, 0, n)]
            found = ((partner >= 0) & (at >= low[own]) & (at < high[own]) & ((at < begin[own]) | (at >= end[own])))
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(depth[own][found])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, least_length: int = 24, least_periods: int = 3) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in ``symbols``, in order, that
    are as long as ``least_length`` symbols and ``least_periods`` periods (2 or more)."""
    if not len(symbols):
        return np.zeros((0, 3), dtype=np.int64)
    order, rankings = sorted_suffixes(symbols)
    start, period = _ending_squares(order, rankings)
    end = start + 2 * period
    for level in reversed(range(len(rankings))):
        rank, size = rankings[level], 1 << level
        turned = np.maximum(start - size, 0)
        start = start - size * ((start >= size) & (rank[turned] == rank[turned + period]))
    # A run's squares of several periods turn into the same stretch.
    turn = np.lexsort((period, end, start))
    start, end, period = start[turn], end[turn], period[turn]
    kept = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    kept &= end - start >= np.maximum(least_length, least_periods * period)
    return np.stack([start, end - start, period], axis=1)[kept]


def _collapsed(least_length: int, least_periods: int):
    def compared(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        sizes = np.array([len(words) for words in texts])
        ends = np.cumsum(sizes)
        words = np.fromiter((word for own in texts for word in own), dtype=object, count=int(sizes.sum()))
        codes, known = pd.factorize(words)
        # Words count as different in different texts, so no run reaches across.
        runs = find_runs(np.repeat(np.arange(len(texts)), sizes) * (len(known) + 1) + codes, least_length, least_periods)
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped)[:-1] == 0
        text_of = np.searchsorted(ends, runs[:, 0], side="right")
        bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
        rows = []
        for i, (doc_id, own) in enumerate(zip(ids, texts, strict=True)):
            found = runs[bounds[i]:bounds[i + 1]]
            if len(found):
                begin = ends[i] - sizes[i]
                own = words[begin:ends[i]][kept[begin:ends[i]]]
                found = found - [begin, 0, 0]
            rows.append((doc_id, [dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()],
                         b" ".join(own).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "runs", "collapsed"]).astype({"doc_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id)
                texts.append((text or "").encode("utf-8", "replace").split())
                size += len(texts[-1])
                if size >= SORTED_WORDS:
                    yield compared(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield compared(ids, texts)
    return run


def collapse_runs(documents: DataFrame, least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """Find the periodic runs of words in each text of ``documents`` (doc_id, text), and keep
    only the first period of each.

    A run is a stretch of words in which words one period apart are equal, of at least
    ``least_length`` words and ``least_periods`` periods, that no neighbouring word extends.
    ASCII white space separates words; others are compared as they are. Returns per row:
    doc_id, runs (start, in words from 0, length and smallest period of each, in order of
    start and period) and collapsed, the words left joined by one space. Null and empty texts
    have no runs and collapse to an empty text; rows that repeat others are judged alone.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(_collapsed(least_length, least_periods), f"doc_id long, {RUNS}, collapsed string")
