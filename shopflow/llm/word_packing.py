"""Simple-8b: varying numbers of small integers in each 64-bit word.

The top four bits of a word select how many values share its other 60 bits. Selector 0 is
an escape: the next word is one value of more than 60 bits, as it is. Values are coded in
blocks of ``BLOCK``; a list of the words per block lets all blocks be decoded at once.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.where(COUNTS > 0, 60 // np.maximum(COUNTS, 1), 0)
BLOCK = 1024


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits of each unsigned 64-bit value; zero takes none."""
    high = np.frexp((values >> np.uint64(32)).astype(np.float64))[1] if values.max(initial=0) >> 32 else 0
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return np.where(np.greater(high, 0), high + 32, low).astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words of unsigned 64-bit ``values``, and the words in each block."""
    n = len(values)
    n_blocks = -(-n // BLOCK)
    widths = np.zeros((n_blocks, BLOCK + 60), dtype=np.uint8)
    padded = np.zeros(n_blocks * BLOCK, dtype=np.uint8)
    padded[:n] = _bit_lengths(values)
    widths[:, :BLOCK] = padded.reshape(n_blocks, BLOCK)

    # For each value, the selector that packs the most values from there on.
    best = np.zeros((n_blocks, BLOCK), dtype=np.uint8)
    widest = np.zeros((n_blocks, BLOCK), dtype=np.uint8)
    selector_of = {int(count): s for s, count in enumerate(COUNTS) if count}
    for count in range(1, 61):
        np.maximum(widest, widths[:, count - 1:count - 1 + BLOCK], out=widest)
        if count in selector_of:
            best[widest <= 60 // count] = selector_of[count]

    # Walk through all blocks together, a word at a time.
    sizes = np.minimum(BLOCK, n - BLOCK * np.arange(n_blocks))
    at, going, starts = np.zeros(n_blocks, dtype=np.int64), np.arange(n_blocks), []
    while len(going):
        starts.append(going * BLOCK + at[going])
        at[going] += np.maximum(COUNTS[best[going, at[going]]], 1)
        going = going[at[going] < sizes[going]]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, dtype=np.int64)

    selectors = best.reshape(-1)[starts]
    taken = np.diff(starts, append=n)
    place = np.arange(n) - np.repeat(starts, taken)
    parts = values << (place * np.repeat(WIDTHS[selectors], taken)).astype(np.uint64)
    words = np.bitwise_or.reduceat(parts, starts) if n else np.zeros(0, dtype=np.uint64)
    escaped = selectors == 0
    words = np.where(escaped, np.uint64(0), words | selectors.astype(np.uint64) << np.uint64(60))
    words = np.insert(words, np.flatnonzero(escaped) + 1, values[starts[escaped]])
    return words, np.bincount(starts // BLOCK, weights=1 + escaped, minlength=n_blocks).astype(np.int32)


def decode(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` was given."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    raw[1:] = selectors[:-1] == 0  # a value that needs an escape has a top bit set
    counts = np.where(raw, 1, COUNTS[selectors])
    widths = np.where(raw, 64, WIDTHS[selectors])
    ends = np.cumsum(counts)
    place = np.arange(counts.sum()) - np.repeat(ends - counts, counts)
    widths = np.repeat(widths, counts)
    masks = np.uint64(2**64 - 1) >> (64 - np.maximum(widths, 1)).astype(np.uint64)
    values = np.repeat(words, counts) >> (place * widths % 64).astype(np.uint64) & masks
    # The last word of a block can hold more places than the block has values left.
    per_block = np.add.reduceat(counts, np.cumsum(block_words) - block_words) if n else counts[:0]
    sizes = np.minimum(BLOCK, n - BLOCK * np.arange(len(block_words)))
    inside = np.arange(len(values)) - np.repeat(np.cumsum(per_block) - per_block, per_block)
    return values[inside < np.repeat(sizes, per_block)]
