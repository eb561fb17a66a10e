"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts with equal shingle sets count as one node from the start. Bands of the
nodes' signatures deal them into buckets. A bucket's members are compared with
its best connected member, not with each other, so a large group of copies
costs one comparison per copy. Only members that stay outside the group that
this gives are then compared with all others around that centre, in blocks.

A comparison reads the signatures batch by batch and stops once the posterior
says that the similarity is almost surely too low. The pairs that are left are
confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.llm.components import connected_components, release_finished
from sprocket.llm.words import SPACED, bounded_slices, mix, shingle_hashes, words
from sprocket.settings import ensure_checkpoint_dir

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
# At a similarity of 0.8 a pair shares no band once in 300,000.
BANDS, BAND_ROWS = 32, 5
SIGNATURE = BANDS * BAND_ROWS
BATCH = 32
# Chance of giving up a pair that is similar enough, at each batch.
MISS = 1e-6
# Nodes in one block of a comparison around a centre.
BLOCK = 256
# Rows of two numbers that are broadcast at most; more are shuffled.
BROADCAST_ROWS = 100_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**32, SIGNATURE, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SIGNATURE, dtype=np.uint32)

SKETCH = "id long, key long, shingles long, node long, bands array<long>, signature binary"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    low = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(short), 1024):
        part = short[first : first + 1024]
        low = np.minimum(low, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1))
    return low


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each whole text."""
    found = words(column, SPACED)
    for first, last in zip(found.rows, found.rows[1:]):
        yield np.unique(shingle_hashes(found.hashes[first:last], width))


def set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                rows = []
                for doc_id, key, shingles in zip(part.column("id").to_pylist(), part.column("key").to_pylist(), shingle_sets(part.column("text"), width)):
                    row = {"id": doc_id, "key": key, "shingles": len(shingles)}
                    if len(shingles):
                        values = signature(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                        bands = salts
                        for column in values.T:
                            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + column)
                        row |= {"node": set_hash(shingles), "bands": bands.astype(np.int64), "signature": values.astype(np.uint8).tobytes()}
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, _SKETCH_ARROW)

    return run


_SKETCH_ARROW = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("shingles", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])


@lru_cache
def least_matches(percent: int) -> list[int]:
    """For each number of compared values, the fewest matches with which the
    similarity may still reach `percent`.

    With a uniform prior, m matches of n give the similarity a Beta(m + 1,
    n - m + 1) posterior. One-byte values also match by chance, which only
    helps a pair to stay.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        for m in range(n + 1):
            density = np.exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(grid) + (n - m) * np.log1p(-grid))
            if density[grid >= percent / 100].mean() * (100 - percent) / 100 >= MISS:
                break
        out.append(m)
    return out


def likely(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs (left[rows], right[columns]) of signatures may be similar
    enough, decided batch by batch."""
    alive = np.arange(len(rows))
    matches = np.zeros(len(rows), np.int64)
    for first, least in zip(range(0, SIGNATURE, BATCH), least_matches(percent)):
        part = slice(first, first + BATCH)
        matches[alive] += (left[rows[alive], part] == right[columns[alive], part]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def _signatures(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint8).reshape(-1, SIGNATURE)


def _compare_rows(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_signatures(batch.column(c).to_pylist()) for c in ("signature_a", "signature_b"))
            every = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).take(pa.array(likely(left, right, every, every, percent)))

    return run


def _compare_blocks(percent: int):
    """Parts that links between the members of two blocks connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("outer"), batch.column("member")):
                left, right = left.values, right.values
                parts_a, parts_b = left.field("part").to_numpy(), right.field("part").to_numpy()
                size_a, size_b = (x.field("shingles").to_numpy()[s] for x, s in ((left, (slice(None), None)), (right, (None, slice(None)))))
                close = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
                apart = parts_a[:, None] != parts_b[None, :]
                rows, columns = np.nonzero(close & apart)
                found = likely(_signatures(left.field("signature").to_pylist()), _signatures(right.field("signature").to_pylist()), rows, columns, percent)
                rows, columns = rows[found], columns[found]
                if len(rows):
                    shared = shared_counts(left.field("shingle_set").to_pylist(), right.field("shingle_set").to_pylist())[rows, columns]
                    linked = 100 * shared >= percent * (size_a[rows, 0] + size_b[0, columns] - shared)
                    rows, columns = rows[linked], columns[linked]
                joined = np.unique(np.stack([parts_a[rows], parts_b[columns]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(joined[0]), pa.array(joined[1])], names=["a", "b"])

    return run


def shared_counts(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """The size of the intersection of every left set with every right set."""
    sides = []
    for packed in (left, right):
        sets = [np.frombuffer(x, np.uint64) for x in packed]
        sides.append((np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])))
    common = np.intersect1d(sides[0][0], sides[1][0])
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(common), 4096):
        part, tables = common[first : first + 4096], []
        for (values, owners), size in zip(sides, out.shape):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            known = part[at] == values
            table = np.zeros((size, len(part)), np.float32)
            table[owners[known], at[known]] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out.astype(np.int64)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()
            alive = []
            for row, (a, b) in enumerate(zip(left, right)):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    alive.append(row)
            yield batch.select(["a", "b"]).take(pa.array(alive, pa.int64()))

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                yield pa.RecordBatch.from_arrays([pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingle_set"])

    return run


def _shingle_sets_of(asked: DataFrame, nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each node asked for, from its text."""
    asked = asked.select("node").distinct().join(nodes.select("node", F.col("id").alias("asked_id")), "node").checkpoint()
    wanted = F.broadcast(asked) if asked.count() <= BROADCAST_ROWS else asked
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("asked_id")), "left_semi").mapInArrow(_full_sets(width), "node long, shingle_set binary")
    return found.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("shingle_set").alias("shingle_set")).checkpoint()


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    sets = _shingle_sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, texts, width)
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingle_set").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm(percent), "a long, b long").checkpoint()


def _around_centres(members: DataFrame, centres: DataFrame, part: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of parts with linked nodes that share a bucket, at least one
    of them outside the part of its centre."""
    placed = members.join(part, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("part"))
    centred = centres.join(part.withColumnRenamed("node", "centre"), "centre", "left").select("bucket", F.coalesce("component", "centre").alias("around"))
    near = placed.join(centred, "bucket").select("around", "node", "part").distinct()
    outside = F.count_if(F.col("part") != F.col("around"))
    crowds = near.groupBy("around").agg(F.count("*").alias("member_count"), outside.alias("outer_count")).where("outer_count > 0 and member_count > 2")
    near = near.join(crowds, "around").checkpoint()
    sets = _shingle_sets_of(near, nodes, texts, width)
    near = near.join(nodes.select("node", "shingles", "signature"), "node").join(sets, "node")

    def packed(rows: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(f"{name}_count") / BLOCK))
        return rows.groupBy("around", block.alias("block")).agg(F.collect_list(F.struct("part", "shingles", "signature", "shingle_set")).alias(name)).drop("block")

    blocks = packed(near.where("part <> around"), "outer").join(packed(near, "member"), "around")
    return blocks.select("outer", "member").mapInArrow(_compare_blocks(percent), "a long, b long").distinct().checkpoint()


def _row_key(id_column: str, text: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of each row of `docs`, found over links between texts whose sets
    of word shingles have at least the given Jaccard similarity.

    Returns the id, `key` (a hash of id and text), `shingles` (the size of the
    row's set), `group_id`, the smallest id reachable over links, and `group`,
    which tells groups apart even without ids. Words are split at white space, with A-Z
    in lower case; a text shorter than a shingle is one shingle. Null texts and
    texts without words have no shingles and are groups of their own. Null ids
    take part but never name a group that has other ids.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), _row_key(id_column, text).alias("key"))
    sketches = texts.mapInArrow(_sketch(shingle_words), SKETCH).checkpoint()
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("shingles", "bands", "signature"))).checkpoint()

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = members.join(crowded, "bucket").checkpoint()
    reach = members.groupBy("node").agg(F.sum("crowd").alias("reach"))
    centres = members.join(reach, "node").groupBy("bucket").agg(F.max_by("node", F.struct("reach", "node")).alias("centre")).checkpoint()
    spokes = members.join(centres, "bucket").select(F.col("node").alias("a"), F.col("centre").alias("b")).where("a <> b").distinct()
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("shingles").alias(f"size_{c}"), F.col("signature").alias(f"signature_{c}"))
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * similarity_percent
    pairs = spokes.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b", "signature_a", "signature_b").mapInArrow(_compare_rows(similarity_percent), "a long, b long").checkpoint()
    links = _confirmed(pairs, nodes, texts, shingle_words, similarity_percent)
    part = connected_components(links)

    release_finished(docs.sparkSession)
    merged = connected_components(_around_centres(members, centres, part, nodes, texts, shingle_words, similarity_percent))
    merged = merged.select(F.col("node").alias("part"), F.col("component").alias("whole"))
    named = nodes.join(part, "node", "left").select("node", "id", F.coalesce("component", "node").alias("part"))
    named = named.join(merged, "part", "left").select("node", "id", F.coalesce("whole", "part").alias("group"))
    groups = named.join(named.groupBy("group").agg(F.min("id").alias("group_id")), "group").select("node", "group_id", "group")
    return sketches.join(groups, "node", "left").select(F.col("id").alias(id_column), "key", "shingles", F.coalesce("group_id", "id").alias("group_id"), "group")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of `docs` with one document of each group: that of smallest id.

    Null texts and texts without words all stay. Rows that repeat both id and
    text stay once.
    """
    found = near_duplicate_groups(docs, id_column, text, **options).where(F.col("group").isNotNull()).checkpoint()
    first = found.groupBy("group").agg(F.min_by("key", F.struct(F.col(id_column).isNull().alias("unnamed"), id_column, "key")).alias("first"))
    later = found.join(first, "group").where("key <> first").select("key")
    rows = docs.select(F.struct("*").alias("row"), _row_key(id_column, text).alias("key"))
    return rows.join(later, "key", "left_anti").dropDuplicates(["key"]).select("row.*")
