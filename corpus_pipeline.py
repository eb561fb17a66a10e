"""A training corpus from raw documents, in stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables. Its result is written and read again before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm.byte_bpe import encode_and_decode
from sprocket.llm.decontaminate import decontaminate
from sprocket.llm.line_dedup import drop_repeated_lines
from sprocket.llm.near_duplicates import drop_near_duplicates
from sprocket.llm.queries import RANKS, TOXIC_AT
from sprocket.llm.toxicity import fit_lexicon, score_toxicity
from sprocket.settings import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a lexicon learned from the labelled ones."""
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return score_toxicity(docs, lexicon).where(F.col("toxicity") < TOXIC_AT).drop("toxicity")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; one that held nothing else
    goes."""
    left = drop_repeated_lines(docs).where("dropped_lines = 0 or btrim(text) <> ''").drop("dropped_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    left = decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids; the text is decoded from these."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return coded.withColumn("text", F.decode("decoded", "utf-8")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeats),
    ("near dedup", drop_copies),
    ("decontamination", drop_benchmarks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
