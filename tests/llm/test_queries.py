"""The corpus jobs over whole tables, odd rows included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from sprocket.llm import queries
from tests.llm.test_vector_codes import brute_force


def test_vector_codes_of_a_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    rows = sorted((r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)), key=lambda r: (r.vec_id, r.embedding))
    codes, error, books = brute_force(np.floor(np.array([r.embedding for r in rows]) * 4096).astype(np.int64), 8, 16, 6)
    labels = defaultdict(int)
    for r, e in zip(rows, error):
        labels[r.label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = sorted((r.vec_id, bytes(code.astype(np.uint8)).hex(), e, labels[r.label], digest) for r, code, e in zip(rows, codes, error))
    assert sorted(tuple(r) for r in queries.vector_codes_with_errors(spark, odd).collect()) == want


def test_source_mix_of_a_whole_table(spark, odd):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "text").collect()}
    found = queries.source_mix(spark, odd).collect()
    assert len(found) == len(docs)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = (r.source_size, r.target)
    # Weights 1, 2, 3 by name, null last; what a target can't hold goes to the others.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, full = {s: k % 3 + 1 for k, s in enumerate(order)}, set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        if not (more := {s for s in order if s not in full and weights[s] * level > 3 * sizes[s]}):
            break
        full |= more
    for s in order:
        assert targets[s] == (sizes[s], pytest.approx(3 * sizes[s] if s in full else weights[s] * level))
        assert taken[s] == pytest.approx(targets[s][1], rel=0.02)
