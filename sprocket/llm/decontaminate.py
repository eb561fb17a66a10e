"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every run of words in the test items. Document words
stream through it; the length of the longest match at each word shows where a
window of item words ends. Items are small next to a corpus, but their size is
checked: larger sets are dealt into groups, each with its own automaton and
pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.words import ALPHANUMERIC, bounded_slices, mix, text_bytes, words
from sprocket.settings import ensure_checkpoint_dir

WINDOW = 10
# Item text in one automaton.
GROUP_BYTES = 2_000_000


class ItemAutomaton:
    """A suffix automaton of item word sequences, with the items behind each
    window. Items shorter than a window count as one window of their own."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        found = words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.window = window
        self.vocabulary = np.unique(found.hashes)
        codes = np.searchsorted(self.vocabulary, found.hashes).tolist()
        sequences = [codes[a:b] for a, b in zip(found.rows, found.rows[1:])]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(_pairs(found.hashes[a:b]) for a, b in zip(found.rows, found.rows[1:]))]))
        self.shortest = min((min(len(s), window) for s in sequences if s), default=0)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        # Items by the state of their windows, and by state and length if short.
        self.windows: dict[int, set[str]] = defaultdict(set)
        self.whole: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for (item, _), sequence in zip(items, sequences):
            state = length = 0
            for word in sequence:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.windows[self._suffix(state, window)].add(item)
            if 0 < len(sequence) < window:
                self.whole[self._suffix(state, len(sequence))].append((len(sequence), item))

    def _new(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state for the shorter strings of `target` reached from `state`."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        fresh = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = fresh
            state = self.link[state]
        if state >= 0:
            self.link[fresh] = self._split(state, self.next[state][word], word)
        return fresh

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last `length` words matched at `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside windows, merged and in order, and the items
        whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for first, last in self._candidates(hashes):
            state = length = 0
            for at, word in enumerate(np.searchsorted(self.vocabulary, hashes[first:last]).tolist(), first + 1):
                state, length = self.step(state, length, word)
                reach = 0
                if length >= self.window:
                    items |= self.windows[self._suffix(state, self.window)]
                    reach = self.window
                if self.whole:
                    shorter = state
                    while shorter > 0:
                        for size, item in self.whole.get(shorter, ()):
                            if size <= length:
                                items.add(item)
                                reach = max(reach, size)
                        shorter = self.link[shorter]
                if reach:
                    start = at - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items

    def _candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches whose neighbouring words all stand side by side in some
        item and which are long enough to hold a window."""
        if not self.shortest or len(hashes) < self.shortest:
            return
        known = _within(hashes, self.vocabulary)
        tied = np.zeros(len(hashes) + 1, bool)
        tied[1:-1] = _within(_pairs(hashes), self.pairs)
        starts = np.flatnonzero(known & ~tied[:-1])
        ends = np.flatnonzero(known & ~tied[1:]) + 1
        long = ends - starts >= self.shortest
        yield from zip(starts[long].tolist(), ends[long].tolist())


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


MATCHES = "n_words long, spans array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>, item_ids array<string>"


def find_items(docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", text: str = "text", window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The rows of `docs` with a column `matches`: the number of words, the
    spans of words (and UTF-8 bytes) inside item windows, and the ids of items
    that occur, as sorted strings.

    Null texts have no words. Items without an id or without words, and empty
    inputs on either side, match nothing; repeated ids count once. A column of
    `docs` named `matches` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // group_bytes
    kept = [f for f in docs.schema.fields if f.name != "matches"]
    found = docs.select([f.name for f in kept])
    schema = T.StructType([*kept, T.StructField("matches", T.StructType.fromDDL(MATCHES))])
    for group in range(groups):
        own = [tuple(r) for r in named.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).collect()]
        found = found.mapInArrow(_matcher(own, window, text, schema), schema)
        if group + 1 < groups:
            found = found.checkpoint()
    return found


def _matcher(items: list[tuple[str, str]], window: int, text: str, schema: T.StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(items, window)
        for batch in batches:
            for part in bounded_slices(batch, text):
                column = part.column(text)
                found = words(column, ALPHANUMERIC)
                _, offsets = text_bytes(column)
                earlier = part.column("matches").to_pylist() if "matches" in part.schema.names else [None] * part.num_rows
                rows = []
                for row, (a, b) in enumerate(zip(found.rows.tolist(), found.rows[1:].tolist())):
                    spans, hit = automaton.match(found.hashes[a:b])
                    if earlier[row]:
                        hit |= set(earlier[row]["item_ids"])
                        spans = merged(spans + [(s["first_word"], s["end_word"]) for s in earlier[row]["spans"]])
                    placed = [{"first_word": s, "end_word": e, "first_byte": int(found.starts[a + s] - offsets[row]), "end_byte": int(found.ends[a + e - 1] - offsets[row])} for s, e in spans]
                    rows.append({"n_words": b - a, "spans": placed, "item_ids": sorted(hit)})
                columns = [part.column(f.name) for f in schema.fields[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, _MATCHES_ARROW)], names=schema.names)

    return run


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans, in order; touching spans become one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


_MATCHES_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "first_byte", "end_byte")]))),
    ("item_ids", pa.list_(pa.string())),
])


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", coverage: float = 0.5, **options) -> DataFrame:
    """`docs` without benchmark text: matched spans leave the text, and rows of
    which more than the share `coverage` of all words is matched leave whole.

    Texts without matches, null and empty ones included, stay unchanged.
    """
    spans = F.col("matches.spans")
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end_word"] - s["first_word"])
    raw = F.encode(text, "utf-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end_byte"]))
    starts = F.concat(F.transform(spans, lambda s: s["first_byte"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda p: F.decode(F.substring(raw, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")), "utf-8"))
    found = find_items(docs, items, text=text, **options).where((F.size(spans) == 0) | (hit <= coverage * F.col("matches.n_words")))
    return found.withColumn(text, F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(F.col(text))).drop("matches")
