"""How the tokens of two tokenizers match, counted over a corpus.

Both tokenizers cut the same bytes. Where tokens of both end, they are linked.
How often two ids are linked in the whole corpus tells which ids stand for the
same text; each document is then scored by the counts of its links.

The counting is external. Each block of documents writes its records (id pair,
document, links) as sorted and compressed runs, one for each digit of a radix of
the second id, so no step needs all records or all pairs in memory. Runs of one
digit are merged by a heap, in several levels if there are many. As a run holds
the pairs of a second id side by side, its highest count is known when they end.
The counts then stream back to the runs, which add them up for each document.
"""

from __future__ import annotations

import os
import pickle
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sprocket.llm.arrays import before, ranges
from sprocket.llm.token_files import piece_ends
from sprocket.llm.words import bounded_slices, text_bytes
from sprocket.settings import ensure_checkpoint_dir, fresh_dir

# Digits of the radix; a pair's key is its digit, its second id and its first id.
RADIX = 16
_ID_BITS = 28
# Pairs in a compressed frame, and runs that one merge reads.
FRAME_PAIRS = 1 << 15
FAN_IN = 64
MEMO_ENTRIES = 400_000
BLOCK_BYTES = 1 << 21
# Texts are cut into runs before a space or sign after a word. No piece may reach
# across such a place, nor hold a line break.
_ACROSS = r"[^▁]▁|[0-9A-Za-z][!-/:-@\[-`{-~]|\n"
_OTHER_SPACES = np.frombuffer(b"\t\n\x0b\f\r", np.uint8)

DOC = "struct<id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups:string>"
RUN = "struct<radix:int,pairs:array<binary>,docs:binary>"


class Tokenizers(NamedTuple):
    """Two tokenizers, the bytes of each token of b, and the sizes in bytes of
    both kinds of token."""

    a: Tokenizer
    b: SentencePieceProcessor
    b_bytes: list[bytes]
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    memo: dict[str, bytes]


@lru_cache(2)
def load_tokenizers(a_path: str, b_path: str) -> Tokenizers:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    if crossing := [p for i, p in enumerate(pieces) if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i)) and re.search(_ACROSS, p)]:
        raise ValueError(f"pieces of {b_path} reach across words, such as {crossing[0]!r}")
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    a_sizes = np.zeros(max(a.get_vocab().values()) + 1, np.int64)
    for token, i in a.get_vocab().items():
        a_sizes[i] = len(token)  # one character stands for each byte
    return Tokenizers(a, b, b_bytes, a_sizes, np.array([len(x) for x in b_bytes]), {})


def encode_runs(runs: list[str], t: Tokenizers) -> list[bytes]:
    """For each run the number of its tokens of a, their ids, and those of b, of
    which there are none if they don't give back the run. Runs are remembered."""
    if len(t.memo) > MEMO_ENTRIES:
        t.memo.clear()
    new = [run for run in runs if run not in t.memo]
    # No piece holds a line break, so what stands before one is cut off again
    # with it: the space that b puts before every text.
    skip = len(t.b.encode("\n"))
    for run, a, b in zip(new, t.a.encode_batch_fast(new, add_special_tokens=False), t.b.encode(["\n" + run for run in new], num_threads=1)):
        b = b[skip:]
        same = b"".join([t.b_bytes[i] for i in b]) == run.encode()
        t.memo[run] = array("I", [len(a.ids), *a.ids, *(b if same else ())]).tobytes()
    return [t.memo[run] for run in runs]


@lru_cache(2)
def _printed(ids: int) -> pa.Array:
    """Ids as text, each followed by a comma, a bar and a semicolon in turn."""
    return pa.array([f"{i}{sign}".encode() for i in range(ids) for sign in ",|;"], pa.large_binary())


class Aligned(NamedTuple):
    """What distinct runs hold: counts of each run, its groups as text, and the
    keys of its links."""

    counts: np.ndarray
    text: pa.Array
    keys: np.ndarray


def align_runs(coded: list[bytes], t: Tokenizers) -> Aligned:
    values = np.frombuffer(b"".join(coded), np.uint32).astype(np.int64)
    start = before(np.array([len(x) for x in coded], np.int64) // 4)
    n_a = values[start[:-1]]
    n_b = np.diff(start) - 1 - n_a
    a, b = values[ranges(start[:-1] + 1, start[:-1] + 1 + n_a)], values[ranges(start[:-1] + 1 + n_a, start[1:])]
    first_a, first_b = before(n_a), before(n_b)
    a_upto, b_upto = before(t.a_sizes[a]), before(t.b_sizes[b])
    # Ends of tokens as places in the joined runs; a run that b can't give back has none of b.
    a_end = a_upto[1:]
    b_end = b_upto[1:] + np.repeat(a_upto[first_a[:-1]] - b_upto[first_b[:-1]], n_b)
    a_last, b_last = np.isin(a_end, b_end), np.isin(b_end, a_end)
    ends = a_end[a_last]
    run_of_a = np.repeat(np.arange(len(coded)), n_a)
    links = np.bincount(run_of_a[a_last], minlength=len(coded))
    second, first = b[b_last], a[a_last]
    keys = ((second % RADIX) << 2 * _ID_BITS) | (second << _ID_BITS) | first
    # Tokens in the order of their groups, those of a before those of b.
    group = np.concatenate([np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)])
    side = np.repeat([0, 1], [len(a), len(b)])
    run = np.concatenate([run_of_a, np.repeat(np.arange(len(coded)), n_b)])
    order = np.lexsort((side, group, run))
    shown = np.concatenate([3 * a + a_last, 3 * b + 2 * b_last])[order]
    text = _printed(max(len(t.a_sizes), len(t.b_sizes))).take(pa.array(shown))
    places = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)[before(n_a + n_b)]
    text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(coded), [None, pa.py_buffer(places), text.buffers()[2]])
    return Aligned(np.stack([n_a, n_b, links]), text, keys)


def _packed(*arrays: np.ndarray) -> bytes:
    small = [x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in arrays]
    return zstandard.compress(pickle.dumps(small), 1)


def _unpacked(frame: bytes) -> list[np.ndarray]:
    return [x.astype(np.int64) for x in pickle.loads(zstandard.decompress(frame))]


def _frames(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [_packed(keys[k : k + FRAME_PAIRS], counts[k : k + FRAME_PAIRS]) for k in range(0, len(keys), FRAME_PAIRS)]


def sorted_runs(keys: np.ndarray, docs: np.ndarray) -> list[dict]:
    """The links of a block as one sorted run for each digit: its pairs with
    their counts, and for each pair its documents with theirs."""
    known, rank = np.unique(keys, return_inverse=True)
    width = int(docs.max(initial=0)) + 1
    record, links = np.unique(rank * width + docs, return_counts=True)
    rank, docs = record // width, record % width
    first = np.searchsorted(rank, np.arange(len(known) + 1))
    counts = np.add.reduceat(links, first[:-1]) if len(known) else links
    digits = np.searchsorted(known, np.arange(RADIX + 1) << 2 * _ID_BITS)
    runs = []
    for radix, (a, b) in enumerate(zip(digits, digits[1:])):
        if a < b:
            own = slice(first[a], first[b])
            runs.append({"radix": radix, "pairs": _frames(known[a:b], counts[a:b]), "docs": _packed(np.diff(first[a : b + 1]), docs[own], links[own])})
    return runs


def align_texts(column: pa.Array, t: Tokenizers) -> tuple[dict[str, pa.Array | np.ndarray], list[dict]]:
    """The alignment of texts that are empty or begin with a space, and the runs
    of their links."""
    data, offsets = text_bytes(column)
    cut = np.zeros(len(data) + 1, bool)
    ends = piece_ends(data)
    cut[ends[~np.isin(data[ends], _OTHER_SPACES)]] = True
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    codes = runs.indices.to_numpy()
    known = align_runs(encode_runs(runs.dictionary.to_pylist(), t), t)

    bounds = np.searchsorted(cuts, offsets)
    broken = before((known.counts[1] == 0)[codes])
    whole = np.diff(broken[bounds]) == 0
    n_a, n_b, n_links = (np.diff(before(x[codes])[bounds]) * whole for x in known.counts)
    text = known.text.take(pa.array(codes))
    places = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)[bounds] if len(text) else np.zeros(len(bounds), np.int64)
    groups = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(places), text.buffers()[2])
    groups = pc.if_else(pa.array(whole), pc.ascii_rtrim(groups, ";"), "")

    links = known.counts[2]
    first = before(links)
    doc = np.repeat(np.repeat(np.arange(len(column)), np.diff(bounds)), links[codes])
    keys = known.keys[ranges(first[codes], first[codes + 1])]
    found = {"n_a": n_a, "n_b": n_b, "n_groups": n_links, "n_links": n_links, "groups": groups}
    return found, sorted_runs(keys[whole[doc]], doc[whole[doc]])


def merge_runs(runs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all runs with their summed counts. Of each run one frame at a
    time is unpacked."""

    def pairs(frames: list[bytes]) -> Iterator[tuple[int, int]]:
        for frame in frames:
            keys, counts = _unpacked(frame)
            yield from zip(keys.tolist(), counts.tolist())

    keys, counts = array("q"), array("q")
    for key, same in groupby(merge(*map(pairs, runs)), itemgetter(0)):
        keys.append(key)
        counts.append(sum(map(itemgetter(1), same)))
    return np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)


def _merged(key: tuple, table: pa.Table) -> pa.Table:
    frames = _frames(*merge_runs(table["pairs"].to_pylist()))
    return pa.table({"radix": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()), "pairs": pa.array([frames], pa.list_(pa.binary()))})


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part")


def count_pairs(runs: DataFrame, blocks: int) -> DataFrame:
    """The merged run of each digit."""
    while True:
        blocks = ceil(blocks / FAN_IN)
        runs = runs.select("radix", "block", "pairs").groupBy("radix", _part(blocks)).applyInArrow(_merged, "radix int, block long, pairs array<binary>")
        if blocks <= 1:
            return runs.checkpoint()


def _scored(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For each run, what its documents get from the counts of their links."""
    out = {"block": [], "best": [], "total": []}
    if runs.num_rows:
        frames = [_unpacked(frame) for frame in counts["pairs"][0].as_py()]
        keys, totals = (np.concatenate(x) for x in zip(*frames))
        # Pairs of one second id stand side by side.
        second = np.flatnonzero(np.diff(keys >> _ID_BITS, prepend=-1))
        best = totals == np.repeat(np.maximum.reduceat(totals, second), np.diff(second, append=len(keys)))
        for block, pairs, docs in zip(*(runs[c].to_pylist() for c in ("block", "pairs", "docs"))):
            records, doc, links = _unpacked(docs)
            at = np.repeat(np.searchsorted(keys, np.concatenate([_unpacked(frame)[0] for frame in pairs])), records)
            scores = np.zeros((2, int(doc.max()) + 1), np.int64)
            np.add.at(scores[0], doc, links * best[at])
            np.add.at(scores[1], doc, links * totals[at])
            for name, x in zip(out, (block, *scores.tolist())):
                out[name].append(x)
    return pa.table({"block": pa.array(out["block"], pa.int64()), "best": pa.array(out["best"], pa.list_(pa.int64())), "total": pa.array(out["total"], pa.list_(pa.int64()))})


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text: str = "text", keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two tokenizers match in every text.

    a is a byte-level tokenizer file of the tokenizers library, b a sentencepiece
    model. Both read the text after a space. Returns the id and, for each document,

    - `n_a`, `n_b`: tokens of both; `n_groups`: the shortest stretches at whose
      ends tokens of both end; `n_links`: pairs of tokens that end together
    - `groups`: the ids, as in `a1,a2|b1;a3|b2,b3`. `keep` turns this text into
      what is needed of it, before it is stored
    - `count_sum`: over its links, how many links of the corpus join the same
      ids; `n_best`: links whose ids are joined as often as any of the id of b.

    Null and empty texts, and those that b can't give back exactly, have no
    tokens: zeros and an empty text. Special tokens spelled out in a text are
    plain text. Repeated rows count each time. No rows give an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        t = load_tokenizers(a_path, b_path)
        for batch in batches:
            for part in bounded_slices(batch, "text", BLOCK_BYTES):
                found, runs = align_texts(part.column("text"), t)
                columns = {"id": part.column("id")} | {name: x if name == "groups" else pa.array(x, pa.int64()) for name, x in found.items()}
                rows = pa.StructArray.from_arrays([x.cast(pa.string()) if name == "groups" else x for name, x in columns.items()], names=list(columns))
                block = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                runs = pa.array([runs], pa.list_(pa.struct([("radix", pa.int32()), ("pairs", pa.list_(pa.binary())), ("docs", pa.binary())])))
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), block, runs], names=["block", "rows", "runs"])
                number += 1

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.when(F.col(text) != "", F.concat(F.lit(" "), text)).otherwise("").alias("text"))
    found = texts.mapInArrow(blocks, f"block long, rows array<{DOC}>, runs array<{RUN}>")
    path = fresh_dir(spark, "token-alignment")
    found.withColumn("rows", F.transform("rows", lambda d: d.withField("groups", keep(d["groups"])))).write.parquet(path)

    found = spark.read.parquet(path)
    runs = found.select("block", F.explode("runs").alias("run")).select("block", "run.*")
    number = found.count()
    counts = count_pairs(runs, number)
    # Each group of blocks gets the counts of one digit at a time.
    parts = max(1, ceil(number / FAN_IN))
    asked = counts.select("radix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "pairs")
    scores = runs.groupBy("radix", _part(parts)).cogroup(asked.groupBy("radix", "part")).applyInArrow(_scored, "block long, best array<long>, total array<long>")

    def added(name: str) -> Column:
        """The sums over all digits; documents at the end may be missing in some."""
        add = lambda x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
        return F.aggregate(F.collect_list(name), F.lit([]).cast("array<long>"), lambda all_, own: F.zip_with(all_, own, add)).alias(name)

    scores = scores.groupBy("block").agg(added("best"), added("total"))
    row = F.posexplode("rows").alias("place", "row")
    joined = found.select("block", "rows").join(scores, "block", "left").select("best", "total", row)
    score = lambda name: F.coalesce(F.get(name, F.col("place")), F.lit(0).cast("long"))
    return joined.select(F.col("row.id").alias(id_column), *(F.col(f"row.{c}") for c in ("n_a", "n_b", "n_groups", "n_links", "groups")), score("best").alias("n_best"), score("total").alias("count_sum"))
