"""Words of whole text columns as numpy arrays of 64-bit hashes.

The functions work on the UTF-8 buffers of Arrow columns, so no Python string
is made per word. A byte table says which bytes belong to words and how they
fold; separators must be ASCII, which keeps multi-byte characters whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 1 << 20


class Words(NamedTuple):
    """Hashes of all words, their byte spans, and each row's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def word_bytes(separators: str) -> np.ndarray:
    """A byte table: the byte with A-Z lower-cased, or 0 where that is a
    separator (a regex class). UTF-8 never uses 255, which stands for byte 0."""
    folded = np.arange(256, dtype=np.uint8)
    folded[65:91] += 32
    apart = re.compile(separators.encode("latin-1"))
    table = np.where([bool(apart.fullmatch(bytes([b]))) for b in folded], 0, folded).astype(np.uint8)
    if not apart.fullmatch(b"\0"):
        table[0] = 255
    return table


SPACED = word_bytes(r"[\x20\x09-\x0D]")
ALPHANUMERIC = word_bytes(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most `max_bytes` of text each; a
    longer text stands alone and whole."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


_POWERS: list[np.ndarray] = []


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < length:
        size = max(length, _STEP + 4096)
        both = []
        for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[:] = both
    return _POWERS[0], _POWERS[1]


def words(column: pa.Array, table: np.ndarray = SPACED) -> Words:
    """All words of a string column. Equal words have equal hashes anywhere."""
    data, offsets = text_bytes(column)
    folded = table[data]
    inside = folded != 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _STEP)))
        base, top = starts[first], ends[last - 1]
        up, down = _powers(int(top - base))
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(_BYTE_CODES[folded[base:top]] * up[: top - base], out=sums[1:])
        own = starts[first:last] - base
        hashes[first:last] = (sums[ends[first:last] - base] - sums[own]) * down[own]
        first = last
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words, by their first word; a shorter text
    gives one hash of its whole sequence, and no words give none."""
    width = min(width, len(hashes))
    if not width:
        return hashes[:0]
    count = len(hashes) - width + 1
    out = hashes[:count].copy()
    for k in range(1, width):
        out = mix(out * np.uint64(_MULTIPLIER) + hashes[k : k + count])
    return out
