"""Short codes for vectors: product quantisation by Lloyd's rounds on cover trees.

Every part of a vector is replaced by the number of the nearest entry in its
codebook. The rounds that move the entries never touch most vectors one by one:
each task keeps its vectors in cover trees, one for each part, whose points lie
in tree order beside their cumulative sums. If the triangle inequality gives a
whole subtree to one entry, its sum is the difference of two cumulative sums.
Only where two entries are too close for that do nodes descend, at last to exact
comparisons. What leaves a task is one sum for each entry.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.arrays import ranges
from sprocket.llm.top_k import _matrix
from sprocket.settings import ensure_checkpoint_dir

LEAF = 16
# Components that one task holds in trees at a time.
TREE_VALUES = 1 << 20


class Tree(NamedTuple):
    """Points in tree order with their rows, and nodes level by level. A node's
    points are a range; nodes without children are leaves."""

    points: np.ndarray
    rows: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b).astype(np.float64) ** 2).sum(axis=-1))


def build_tree(points: np.ndarray, leaf: int = LEAF) -> Tree:
    """A cover tree. On each level the radius halves, and the centres below a
    node are further apart than it; each point belongs to a centre within it."""
    rows = np.arange(len(points))
    away = _distances(points, points[0])
    starts, centres, radius = np.zeros(1, np.int64), np.zeros(1, np.int64), float(away.max())
    ends = np.array([len(points)])
    levels, below = [], 0
    while len(starts):
        # Ranges may leave gaps, where finished nodes lie; these are cut off again.
        radii = np.maximum.reduceat(np.append(away, 0), np.stack([starts, ends], axis=1).ravel())[::2]
        inner = np.flatnonzero((ends - starts > leaf) & (radii > 0))
        below += len(starts)
        levels.append([points[centres], radii, starts, ends, np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)])
        if not len(inner):
            break
        radius /= 2
        at = ranges(starts[inner], ends[inner])
        group = np.repeat(np.arange(len(inner)), (ends - starts)[inner])
        centre = np.repeat(centres[inner], (ends - starts)[inner])
        turn, turns = np.zeros(len(at), np.int64), 0
        left = np.flatnonzero(away[at] > radius)
        while len(left):
            # The first point that is left in each node becomes a centre there.
            turns += 1
            new = np.flatnonzero(np.diff(group[left], prepend=-1))
            chosen = np.repeat(at[left[new]], np.diff(new, append=len(left)))
            gap = _distances(points[at[left]], points[chosen])
            near = gap <= radius
            covered = left[near]
            turn[covered], away[at[covered]], centre[covered] = turns, gap[near], chosen[near]
            left = left[~near]
        order = np.lexsort((turn, group))
        moved = np.empty(len(points), np.int64)
        moved[at[order]] = at
        points[at], rows[at], away[at] = points[at[order]], rows[at[order]], away[at[order]]
        key = group[order] * (turns + 1) + turn[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        last = np.append(first[1:], len(at))
        # Positions in `at` are contiguous inside a node, so children are ranges too.
        levels[-1][4][inner] = below + np.searchsorted(group[order][first], np.arange(len(inner)))
        levels[-1][5][inner] = np.bincount(group[order][first], minlength=len(inner))
        starts, ends, centres = at[first], at[last - 1] + 1, moved[centre[order][first]]
    return Tree(points, rows, *(np.concatenate(x) for x in zip(*levels)))


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the first, and its squared
    distance. Exact: in floating point only where that has digits enough."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4.0 * most * most * points.shape[1] < 2**53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    squares = (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(points)), best].astype(np.int64)


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subtrees that belong to one entry as a whole, and their entries; single
    points that had to be compared, and theirs."""
    whole, whole_entry, single = [], [], []
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        apart = np.sqrt(((tree.centres[nodes][:, None].astype(np.float64) - entries) ** 2).sum(axis=2))
        best = apart.argmin(axis=1)
        if len(entries) > 1:
            two = np.partition(apart, 1, axis=1)
            # A little more than needed, for rounding; ties are never settled here.
            sure = two[:, 1] - two[:, 0] > 2 * tree.radii[nodes] + 1e-9 * (1 + two[:, 1])
        else:
            sure = np.ones(len(nodes), bool)
        whole.append(nodes[sure])
        whole_entry.append(best[sure])
        open_nodes = nodes[~sure]
        leaves = open_nodes[tree.children[open_nodes] == 0]
        single.append(ranges(tree.starts[leaves], tree.ends[leaves]))
        inner = open_nodes[tree.children[open_nodes] > 0]
        nodes = ranges(tree.first_child[inner], tree.first_child[inner] + tree.children[inner])
    points = np.concatenate(single)
    return np.concatenate(whole), np.concatenate(whole_entry), points, nearest(tree.points[points], entries)[0]


def entry_sums(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum and the number of the points nearest to each entry."""
    nodes, node_entry, points, point_entry = assign(tree, entries)
    upto = np.concatenate([np.zeros((1, tree.points.shape[1]), np.int64), np.cumsum(tree.points, axis=0, dtype=np.int64)])
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    np.add.at(sums, node_entry, upto[tree.ends[nodes]] - upto[tree.starts[nodes]])
    np.add.at(counts, node_entry, tree.ends[nodes] - tree.starts[nodes])
    np.add.at(sums, point_entry, tree.points[points].astype(np.int64))
    return sums, counts + np.bincount(point_entry, minlength=len(entries))


def point_codes(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each row and its squared distance from it."""
    nodes, node_entry, points, point_entry = assign(tree, entries)
    code = np.empty(len(tree.points), np.int64)
    code[ranges(tree.starts[nodes], tree.ends[nodes])] = np.repeat(node_entry, tree.ends[nodes] - tree.starts[nodes])
    code[points] = point_entry
    squares = ((tree.points.astype(np.int64) - entries[code]) ** 2).sum(axis=1)
    out = np.empty((2, len(code)), np.int64)
    out[:, tree.rows] = code, squares
    return out[0], out[1]


def plant(vectors: DataFrame, vector: str, parts: int, width: int) -> DataFrame:
    """Cover trees of all vectors: a row for each block of rows, with one tree
    for each part and the other columns of its rows. Written once, read by every
    round."""
    kept = [f for f in vectors.schema.fields if f.name != vector]
    row = T.StructType(kept)
    schema = T.StructType([T.StructField("rows", T.ArrayType(row)), T.StructField("trees", T.ArrayType(T.BinaryType()))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, TREE_VALUES // width)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                block = batch.slice(start, step)
                values = _matrix(pa.chunked_array([block.column("vector")]), width)
                kind = np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max()), np.int8)
                trees = []
                for part in np.split(values, parts, axis=1):
                    tree = build_tree(part.copy())
                    small = tree._replace(points=tree.points.astype(kind), centres=tree.centres.astype(kind), rows=tree.rows.astype(np.int32))
                    trees.append(pickle.dumps(small))
                rows = block.column("row")
                lists = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([lists, pa.array([trees], pa.list_(pa.binary()))], names=["rows", "trees"])

    packed = vectors.select(F.struct(*(f.name for f in kept)).alias("row"), F.col(vector).alias("vector"))
    return packed.mapInArrow(blocks, schema).checkpoint()


def lloyd_round(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round. Entries move to
    the mean of their points, rounded down; those without points stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for part, packed in enumerate(block.as_py()):
                    own, rows = entry_sums(pickle.loads(packed), books[part])
                    total[part] += own
                    count[part] += rows
        flat = np.concatenate([total.ravel(), count.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int64()), pa.array(flat)], names=["place", "total"])

    found = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    for r in trees.select("trees").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        found[r["place"]] = r["total"]
    total, count = found[: books.size].reshape(books.shape), found[books.size :].reshape(books.shape[:2])[..., None]
    return np.where(count > 0, total // np.maximum(count, 1), books)


def encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """Every row with its `code`, one byte for each part, and its `error`, the
    squared distance from what the code stands for."""
    row = trees.schema["rows"].dataType.elementType
    schema = T.StructType([T.StructField("row", row), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1)
                found = [point_codes(pickle.loads(packed), book) for packed, book in zip(block.column("trees")[0].as_py(), books)]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                rows = block.column("rows").flatten()
                yield pa.RecordBatch.from_arrays([rows, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))], names=["row", "code", "error"])

    return trees.mapInArrow(coded, schema).select("row.*", "code", "error")


def compress(vectors: DataFrame, id_column: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks (part, entry, component).

    Vectors are arrays of whole numbers, cut into equal consecutive parts. The
    codebooks start with the vectors of the smallest ids (at most 256) and move
    in `rounds` rounds. The result has the columns of `vectors` but for the
    vector itself, then `code` and `error`, which replace columns of these names.

    Rows with a null vector are left out. Missing components count as zero, so
    that vectors of different lengths are allowed. Repeated rows are coded one by
    one. No rows give an empty result and codebooks without entries.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.drop(*({"code", "error"} - {id_column, vector})).where(F.col(vector).isNotNull()).withColumn(vector, F.col(vector).cast("array<long>"))
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = vectors.select(id_column, vector).orderBy(F.col(id_column).asc_nulls_last(), vector).limit(entries).collect()
    start = np.zeros((len(first), width), np.int64)
    for place, r in enumerate(first):
        start[place, : len(r[1])] = [x or 0 for x in r[1]]
    books = np.stack(np.split(start, parts, axis=1))
    trees = plant(vectors, vector, parts, width)
    for _ in range(rounds if first else 0):
        books = lloyd_round(trees, books)
    return encode(trees, books), books
