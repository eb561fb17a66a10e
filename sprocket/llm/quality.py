"""Quality by nearest-neighbour voting in a latent-semantic space.

A document is a bag of writing habits: which kinds of characters follow each
other, and which kinds of words, repeats included. A truncated singular value
decomposition of a labelled sample turns such bags into short vectors. These
vectors are broadcast with their labels. Every document is compared with all of
them, in blocks, and its most similar neighbours vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.labelled import labelled_sample
from sprocket.llm.words import SPACED, bounded_slices, shingle_hashes, text_bytes, words

# Labelled documents to learn from; with DIMENSIONS floats each, they take
# under 1 MB.
TRAIN_ROWS = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 1024

# Kinds of bytes: other letters, space, line break, a-z, A-Z, digits, then signs.
_SIGNS = [b".", b",", b"!?", b";:", b"|", b"#*&%$@", b"<>/\\=", b"'\"-()"]
_KINDS = len(_SIGNS) + 7
_BYTE_KINDS = np.zeros(256, np.int16)
_BYTE_KINDS[:128] = _KINDS - 1
_BYTE_KINDS[[32, 9, 13]] = 1
_BYTE_KINDS[10] = 2
_BYTE_KINDS[97:123], _BYTE_KINDS[65:91], _BYTE_KINDS[48:58] = 3, 4, 5
for _kind, _signs in enumerate(_SIGNS, 6):
    _BYTE_KINDS[list(_signs)] = _kind
_WORD_KINDS = 6
HABITS = _KINDS**3 + _WORD_KINDS**2


class Neighbours(NamedTuple):
    """Labelled vectors and the projection that leads to them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _word_kinds(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Short, medium and long words, then words that repeat the one before, one
    of the last few, or part of a phrase seen before in the text."""
    kinds = np.digitize(lengths, (4, 12))
    if len(hashes) > 4:
        phrases = shingle_hashes(hashes, 4)
        _, first = np.unique(phrases, return_index=True)
        again = np.ones(len(phrases), bool)
        again[first] = False
        kinds[np.flatnonzero(again)] = 5
    for back in (2, 1):
        kinds[back:][hashes[back:] == hashes[:-back]] = 5 - back
    return kinds


def habits(column: pa.Array) -> np.ndarray:
    """How often each habit occurs in each whole text, as log-scaled shares."""
    data, offsets = text_bytes(column)
    kinds = _BYTE_KINDS[data]
    triples = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:] if len(kinds) > 2 else kinds[:0]
    found = words(column, SPACED)
    out = np.zeros((len(column), HABITS), np.float32)
    for row in range(len(column)):
        own = np.bincount(triples[offsets[row] : max(offsets[row + 1] - 2, offsets[row])], minlength=_KINDS**3)
        first, last = found.rows[row], found.rows[row + 1]
        repeats = _word_kinds(found.hashes[first:last], (found.ends - found.starts)[first:last])
        pairs = np.bincount(repeats[:-1] * _WORD_KINDS + repeats[1:], minlength=_WORD_KINDS**2)
        for first_habit, counts in ((0, own), (_KINDS**3, pairs)):
            seen = np.flatnonzero(counts)
            out[row, first_habit + seen] = np.log1p(1000 * counts[seen] / max(counts.sum(), 1))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(bags: np.ndarray, labels: np.ndarray) -> Neighbours:
    """The latent vectors of labelled documents."""
    weights = np.log((1 + len(bags)) / (1 + (bags > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = _unit(bags * weights)
    # Subspace iteration finds the leading right singular vectors.
    axes = np.random.default_rng(0).standard_normal((HABITS, DIMENSIONS)).astype(np.float32)
    for _ in range(12):
        axes, _ = np.linalg.qr(weighted.T @ (weighted @ axes))
    return Neighbours(weights, axes, _unit(weighted @ axes), labels.astype(np.float32))


def vote(bags: np.ndarray, known: Neighbours) -> np.ndarray:
    """The share of label 1 among each document's most similar neighbours."""
    out = np.full(len(bags), 0.5)
    if not len(known.labels):
        return out
    count = min(NEIGHBOURS, len(known.labels))
    for first in range(0, len(bags), BLOCK):
        block = _unit(_unit(bags[first : first + BLOCK] * known.weights) @ known.axes)
        cosines = block @ known.vectors.T
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3).astype(float) ** 8
        out[first : first + BLOCK] = (weight * known.labels[near]).sum(axis=1) / weight.sum(axis=1)
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, learnable: Column, rows: int = TRAIN_ROWS) -> Neighbours:
    """Learn from `labels.quality` of at most `rows` documents."""
    sample = labelled_sample(docs, labels, "quality", learnable, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                packed = [x.tobytes() for x in habits(part.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(packed, pa.binary())], names=["label", "habits"])

    found = sample.mapInArrow(run, "label int, habits binary").toArrow()
    bags = np.frombuffer(b"".join(found["habits"].to_pylist()), np.float16).reshape(-1, HABITS)
    return fit(bags.astype(np.float32), found["label"].to_numpy())


def score_quality(docs: DataFrame, known: Neighbours, text: str = "text") -> DataFrame:
    """The rows of `docs` with a column `quality` from 0 to 1, the neighbours'
    weighted vote for label 1.

    Null and empty texts have no habits and are scored like any other; without
    labelled documents every score is 0.5. A column named `quality` is
    replaced; repeated rows and other columns stay as they are.
    """
    kept = docs.drop("quality")
    schema = T.StructType([*kept.schema.fields, T.StructField("quality", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, text):
                scores = vote(habits(part.column(text)), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=schema.names)

    return kept.mapInArrow(run, schema)
