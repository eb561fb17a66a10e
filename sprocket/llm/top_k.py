"""Exact top-k search by inner product: every query against every row.

Both sides are dealt into cells of bounded size, one cell for each pair of a
query group and a candidate group, so neither side is broadcast or gathered.
Within a cell the search runs term at a time: each non-zero query weight
scatters the weighted postings of its term into dense score arrays. The best k
of each cell are selected by partition and merged over the cells.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"
# Scores held at once: queries in work times candidates of the cell.
_SCORES = 1 << 19


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x); null where the vector or a component is
    null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a dense matrix; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _width(column: pa.ChunkedArray) -> int:
    return int(column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0))


def accumulate(queries: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], rows: int, kind: type) -> np.ndarray:
    """Scores of all rows for each query, one term after another."""
    scores = np.zeros((len(queries), rows), kind)
    for weights, (at, values) in zip(queries.T, postings):
        asking = np.flatnonzero(weights)
        if len(asking) == len(queries) and len(at) == rows:
            scores += np.multiply.outer(weights, values)
        elif len(asking) and len(at):
            scores[np.ix_(asking, at)] += np.multiply.outer(weights[asking], values)
    return scores


def select(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of each row's k highest scores, ties to the
    smaller column."""
    columns = scores.shape[1]
    if columns > k:
        least = np.partition(scores, columns - k, axis=1)[:, columns - k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = np.indices(scores.shape).reshape(2, -1)
    order = np.lexsort((column, -scores[row, column].astype(np.int64), row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _search(k: int):
    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        if not queries.num_rows or not candidates.num_rows:
            return empty
        width = max(_width(queries["vector"]), _width(candidates["vector"]))
        order = np.argsort(candidates["id"].to_numpy(), kind="stable")
        ids, asked = candidates["id"].to_numpy()[order], queries["id"].to_numpy()
        rows, weights = _matrix(candidates["vector"], width)[order], _matrix(queries["vector"], width)
        most = float(np.abs(rows).max(initial=0)) * float(np.abs(weights).max(initial=0)) * width
        kind = np.int32 if most < 2**31 - 1 else np.int64
        rows, weights = rows.astype(kind), weights.astype(kind)
        postings = [(at := np.flatnonzero(term), term[at]) for term in np.ascontiguousarray(rows.T)]
        found = []
        step = max(1, _SCORES // len(ids))
        for first in range(0, len(asked), step):
            own = asked[first : first + step]
            scores = accumulate(weights[first : first + step], postings, len(ids), kind)
            lowest = np.iinfo(kind).min
            for row, (a, b) in enumerate(zip(np.searchsorted(ids, own), np.searchsorted(ids, own, "right"))):
                scores[row, a:b] = lowest
            row, column = select(scores, k)
            real = scores[row, column] != lowest
            row, column = row[real], column[real]
            found.append(pa.table({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column].astype(np.int64)}))
        return pa.concat_tables(found)

    return cell


def top_k(queries: DataFrame, candidates: DataFrame, id_column: str, vector: str, k: int = 5, group_rows: int = 4096) -> DataFrame:
    """The k candidates of highest inner product for each query.

    Vectors are arrays of whole numbers; missing components count as zero.
    Products are exact while they fit 64 bits. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id. Rows with a null id or vector
    take no part, and rows that carry the query's own id are never its results.
    An id that repeats among the queries is searched once, with its smallest
    vector; repeated candidates each count. No rows give an empty result.
    """
    named = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector")).where("id is not null and vector is not null")
    asked, rows = named(queries).groupBy("id").agg(F.min("vector").alias("vector")), named(candidates)
    query_groups, row_groups = (max(1, ceil(x.count() / group_rows)) for x in (asked, rows))

    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        home = F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).cast("int").alias(own)
        return df.select("id", "vector", home, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(asked, "query_group", query_groups, "row_group", row_groups).groupBy("query_group", "row_group")
    right = dealt(rows, "row_group", row_groups, "query_group", query_groups).groupBy("query_group", "row_group")
    best = left.cogroup(right).applyInArrow(_search(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
