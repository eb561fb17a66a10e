"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.settings import ensure_checkpoint_dir


def remainder(doc_id: Column | str, folds: int) -> Column:
    """crc32 of the id as text, modulo `folds`; a null id has remainder 0."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `rows` labelled documents for
    which `learnable` (a condition on doc_id) holds.

    The labels with the smallest hashes of their ids are taken, so the sample
    is the same in every run and small enough to broadcast. Ids with
    contradicting labels count as 1.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).where(learnable)
    wanted = wanted.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(wanted), "doc_id").select("text", "label").checkpoint()
