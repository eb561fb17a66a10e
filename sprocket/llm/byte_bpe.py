"""Byte-level BPE as a tree reduction over text segments.

Encoding is a monoid: a segment's ids join with its neighbour's ids. A text is
halved down to short leaves, the leaves are encoded, and neighbours are joined
on the way up. A join re-encodes a window around the seam. The window grows,
token by token, until both of its edges are certain piece boundaries: an ASCII
space or line break right after a visible ASCII character. The split pattern
never matches across such a place and looks back at nothing before it, so ids
outside the window are those of the whole text. Decoding concatenates bytes up
the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sprocket.llm.words import bounded_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048
_BREAKS = b" \n\t\r"


@lru_cache(2)
def load_ranks(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a rank file, and each id's bytes."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), table


def _certain(before: bytes, after: bytes) -> bool:
    """Whether a piece surely ends between two byte strings."""
    return after[0] in _BREAKS and 32 < before[-1] < 127


def join(left: list[int], right: list[int], encode: Callable[[str], list[int]], table: list[bytes]) -> list[int]:
    """The ids of two neighbouring segments' joined text."""
    if not left or not right:
        return left or right
    first, last = len(left) - 1, 1
    while first and not _certain(table[left[first - 1]], table[left[first]]):
        first -= 1
    while last < len(right) and not _certain(table[right[last - 1]], table[right[last]]):
        last += 1
    window = b"".join(table[i] for i in left[first:] + right[:last])
    return left[:first] + encode(window.decode()) + right[last:]


def encode_text(text: str, encode: Callable[[str], list[int]], table: list[bytes], leaf: int = LEAF) -> list[int]:
    if len(text) <= leaf:
        return encode(text)
    half = len(text) // 2
    return join(encode_text(text[:half], encode, table, leaf), encode_text(text[half:], encode, table, leaf), encode, table)


def decode_ids(ids: list[int], table: list[bytes], leaf: int = LEAF) -> bytes:
    if len(ids) <= leaf:
        return b"".join([table[i] for i in ids])
    half = len(ids) // 2
    return decode_ids(ids[:half], table, leaf) + decode_ids(ids[half:], table, leaf)


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """The rows of `docs` with two more columns: the ids of the whole text and
    the bytes that the ids decode to.

    Null and empty texts have no ids. Columns of `docs` with the new names are
    replaced; all others, and repeated rows, stay as they are.
    """
    kept = [f for f in docs.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = load_ranks(ranks_path)
        for batch in batches:
            for part in bounded_slices(batch, text):
                tokens = [encode_text(x or "", encoder.encode_ordinary, table) for x in part.column(text).to_pylist()]
                back = [decode_ids(x, table) for x in tokens]
                columns = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.list_(pa.int32())), pa.array(back, pa.binary())], names=schema.names)

    return docs.select([f.name for f in kept]).mapInArrow(run, schema)
