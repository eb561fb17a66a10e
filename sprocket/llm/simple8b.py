"""Simple-8b coding of unsigned 32-bit ids into 64-bit words.

The top four bits of a word select how many ids it packs and at which width.
Selector 15 is an escape: the word holds one id at 60 bits. A greedy choice
takes the selector that packs most ids from each position.
"""

from __future__ import annotations

import numpy as np

# Ids per word and bits per id, by selector.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2)
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30)
ESCAPE = 15
LANE = 1024


def _choices(ids: np.ndarray) -> np.ndarray:
    """The selector of a word that would start at each position. Words never
    cross the end of a lane of `LANE` ids, so lanes are coded side by side."""
    total = len(ids)
    left = LANE - np.arange(total) % LANE
    left = np.minimum(left, total - np.arange(total))
    chosen = np.full(total, ESCAPE, np.uint8)
    # The most bits that any of the next `span` ids takes, for growing spans.
    bits, span = np.frexp(ids.astype(np.float64))[1].astype(np.uint8), 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        count, width = COUNTS[selector], WIDTHS[selector]
        if count > total:
            break
        bits, span = np.maximum(bits[: total - count + 1], bits[count - span :]), count
        fits = (bits <= width) & (left[: len(bits)] >= count)
        if not fits.any():
            break
        chosen[: len(bits)][fits] = selector
    return chosen


def encode(ids: np.ndarray) -> np.ndarray:
    """The words of an id array."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if not len(ids):
        return np.zeros(0, np.uint64)
    chosen = _choices(ids)
    steps = np.ones(16, np.int64)
    steps[: len(COUNTS)] = COUNTS
    # All lanes walk from word to word together.
    starting = np.zeros(len(ids), bool)
    at = np.arange(0, len(ids), LANE)
    ends = np.minimum(at + LANE, len(ids))
    while len(at):
        starting[at] = True
        at = at + steps[chosen[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.flatnonzero(starting)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        count, width = (1, 60) if selector == ESCAPE else (COUNTS[selector], WIDTHS[selector])
        for k in range(count):
            words[mine] |= ids[starts[mine] + k].astype(np.uint64) << np.uint64(k * width)
    return words


def decode(words: np.ndarray) -> np.ndarray:
    """The ids of a word array."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    steps = np.ones(16, np.int64)
    steps[: len(COUNTS)] = COUNTS
    counts = steps[selectors]
    starts = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), np.uint32)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        count, width = (1, 60) if selector == ESCAPE else (COUNTS[selector], WIDTHS[selector])
        mask = np.uint64((1 << width) - 1)
        for k in range(count):
            out[starts[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    return out
