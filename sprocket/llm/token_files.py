"""Token files: the ids of a corpus in document order, Simple-8b coded.

A file holds blocks of whole documents. Each block row has the documents' ids
and token counts, its first token's position within the file, and the coded
words; so any block can be decoded alone, as arrays. A small table beside the
blocks gives the position of each file's first token in the corpus.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sprocket.llm import simple8b
from sprocket.llm.words import bounded_slices, text_bytes

BLOCK_SCHEMA = "file_no int, block_no int, start long, doc_ids array<long>, n_tokens array<int>, words binary"
READ_SCHEMA = "doc_id long, start long, ids binary"
BLOCK_BYTES = 1 << 23
MEMO_ENTRIES = 1_000_000

# Kinds of bytes: ASCII white space, signs, and letters with digits.
_SPACE, _SIGN, _LETTER = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
for _kind, _pattern in ((_SPACE, rb"[\t-\r ]"), (_SIGN, rb"[!-/:-@\[-`{-~]"), (_LETTER, rb"[0-9A-Za-z]")):
    _KINDS[[b for b in range(256) if re.fullmatch(_pattern, bytes([b]))]] = _kind
# First bytes of the characters among which Unicode has more white space, by
# their length in bytes.
_TWO, _THREE = 0xC2, (0xE1, 0xE2, 0xE3)


@lru_cache(2)
def load_tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes], re.Pattern[bytes] | None]:
    """The tokenizer, a memo of the ids of text runs, and what finds the texts of
    special tokens. The tokenizer uses one thread, as Spark runs a task on each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    special = sorted((token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return tokenizer, {}, re.compile(b"|".join(map(re.escape, special))) if special else None


def piece_ends(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text that the tokenizer's pieces never reach across: where
    ASCII white space follows a visible character, or an ASCII sign a letter or
    digit. Some places after characters that may be wide white space are missing.
    """
    kinds = _KINDS[data]
    before, after = kinds[:-1], kinds[1:]
    spaces = np.flatnonzero((after == _SPACE) & (before != _SPACE)) + 1
    wide = (data[np.maximum(spaces - 2, 0)] == _TWO) | np.isin(data[np.maximum(spaces - 3, 0)], _THREE)
    spaces = spaces[~(wide & (data[spaces - 1] >= 128))]
    return np.concatenate([spaces, np.flatnonzero((after == _SIGN) & (before == _LETTER)) + 1])


def encode_runs(runs: list[str], path: str) -> list[bytes]:
    """The packed ids of each run. Runs are remembered for later calls."""
    tokenizer, memo, _ = load_tokenizer(path)
    if len(memo) > MEMO_ENTRIES:
        memo.clear()
    new = [run for run in runs if run not in memo]
    for run, coded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        memo[run] = array("I", coded.ids).tobytes()
    return [memo[run] for run in runs]


def encode_texts(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of whole texts, each with `end_id` after it, in one array, and the
    number of ids of each text. Every distinct run between the ends of pieces is
    encoded once."""
    data, offsets = text_bytes(column)
    cut = np.zeros(len(data) + 1, bool)
    cut[piece_ends(data)] = True
    special = load_tokenizer(path)[2]
    for found in special.finditer(data) if special else ():
        # A special token may depend on the characters next to it.
        cut[found.start() : found.end() + 1] = False
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    coded = encode_runs(runs.dictionary.to_numpy(zero_copy_only=False).tolist(), path)
    known = np.frombuffer(b"".join(coded), np.uint32)
    counts = np.array([len(x) // 4 for x in coded], np.int64)
    starts = np.cumsum(counts) - counts
    codes = runs.indices.to_numpy()
    lengths = counts[codes]
    ends = np.append(0, np.cumsum(lengths))
    ids = known[np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
    text_ends = ends[np.searchsorted(cuts, offsets)]
    return np.insert(ids, text_ends[1:], end_id), np.diff(text_ends) + 1


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, id_column: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by `end_id`, below the new
    folder `path`.

    Files and the documents in them ascend by id; rows with equal ids ascend
    by a hash of their text, and null ids come first. Null and empty texts
    hold the end id alone. No rows make files without blocks.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        start = block_no = 0
        for batch in batches:
            for part in bounded_slices(batch, "text", BLOCK_BYTES):
                ids, counts = encode_texts(part.column("text"), tokenizer_path, end_id)
                row = {"file_no": TaskContext.get().partitionId(), "block_no": block_no, "start": start, "doc_ids": part.column("doc_id").to_pylist(), "n_tokens": counts.tolist(), "words": simple8b.encode(ids).tobytes()}
                yield pa.RecordBatch.from_pylist([row], _BLOCK_ARROW)
                start, block_no = start + len(ids), block_no + 1

    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("file_no").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start")).write.parquet(f"{path}/files")


_BLOCK_ARROW = pa.schema([("file_no", pa.int32()), ("block_no", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("words", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, the position of its first token in the
    corpus, and its ids as packed little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(block["words"], np.uint64)).astype("<u4")
                ends = np.cumsum(block["n_tokens"])
                starts = ends - block["n_tokens"]
                packed = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + starts, pa.int64()), pa.array(packed, pa.binary())], names=["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file, as many as the write had partitions.
    files = F.broadcast(spark.read.parquet(f"{path}/files"))
    placed = blocks.join(files, "file_no").select((F.col("start") + F.col("file_start")).alias("start"), "doc_ids", "n_tokens", "words")
    return placed.mapInArrow(documents, READ_SCHEMA)
