"""Corpus jobs over a folder of tables: each reads its table whole, applies one
operator and returns one digest row per document or result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm import byte_bpe, decontaminate, language, line_dedup, mixing, near_duplicates, quality, shards, token_alignment, token_files, top_k, toxicity, vector_codes
from sprocket.llm.labelled import remainder
from sprocket.operators import broadcast_if_small, surrogate_key
from sprocket.settings import ensure_checkpoint_dir, fresh_dir

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2
QUALITY_AT = 0.3
TOXIC_AT = 0.7


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)


def nearest_vectors(spark: SparkSession, source_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k vectors of highest inner product for every 50th vector."""
    vectors = _read(spark, source_dir, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors.where(F.col("vec_id") % every == 0), vectors, "vec_id", "vector", k)


def quality_scores(spark: SparkSession, source_dir: str, folds: int = 5) -> DataFrame:
    """The quality of every document; one fold in five is never learned from."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", folds) == 0
    known = quality.fit_quality(docs, _read(spark, source_dir, "labels"), ~held_out)
    score = F.col("quality")
    return quality.score_quality(docs, known).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= QUALITY_AT).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_and_decode(docs, _tokenizer_file(RANKS, tokenizer_dir))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _digest(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_assignments(spark: SparkSession, source_dir: str, count: int = 16) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "n_chars", "lang")
    placed = shards.kd_shards(docs, ["n_chars", "lang"], shards=count)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def lines_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that repeat earlier ones."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "dropped_lines", "text")


def toxicity_scores(spark: SparkSession, source_dir: str, folds: int = 3) -> DataFrame:
    """The toxicity of every document; one fold in three is never learned from."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", folds) == 1
    lexicon = toxicity.fit_lexicon(docs, _read(spark, source_dir, "labels"), ~held_out)
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= TOXIC_AT).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, source_dir: str, shingle_words: int = 2) -> DataFrame:
    """Every document's group of near-duplicates, over pairs of words."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=shingle_words)
    return groups.select("doc_id", F.col("shingles").alias("n_shingles"), F.col("group_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def document_languages(spark: SparkSession, source_dir: str, folds: int = 3) -> DataFrame:
    """The language of every document; one fold in three is never learned from."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", folds) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "surprising")


def token_file_contents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, and what reading them gives back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, source_dir, "documents"), _tokenizer_file(TOKENIZER, tokenizer_dir), END_ID, path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _read(spark, source_dir, "benchmark")).select("doc_id", "matches.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end_word"] - span["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), _digest(F.col("item_ids")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def token_links(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common
    these matches are in all documents."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = token_alignment.align_tokenizers(_read(spark, source_dir, "documents"), *(_tokenizer_file(name, tokenizer_dir) for name in (TOKENIZER, PIECES)), keep=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def vector_codes_with_errors(spark: SparkSession, source_dir: str, scale: int = 4096) -> DataFrame:
    """Every vector as eight bytes, and how far these are from it."""
    vectors = _read(spark, source_dir, "embeddings").select("vec_id", "label", top_k.quantised(F.col("embedding"), scale).alias("vector"))
    coded, books = vector_codes.compress(vectors, "vec_id", "vector")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = coded.checkpoint()
    labels = broadcast_if_small(coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("name"))).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_mix(spark: SparkSession, source_dir: str, weights: int = 3) -> DataFrame:
    """How many words of every document a mix of all sources takes, if the
    sources, in order of their names, weigh 1, 2, 3 and so on, again and again."""
    ensure_checkpoint_dir(spark)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    docs = _read(spark, source_dir, "documents").select("doc_id", "source", words.alias("size")).checkpoint()
    sources = surrogate_key(docs.groupBy("source").agg(F.sum("size").alias("source_size")), [F.col("source").asc_nulls_last()], "place")
    shared = mixing.share_out(sources.withColumn("weight", (F.col("place") - 1) % weights + 1), "source_size", "weight").checkpoint()
    mixed = mixing.mix(docs, {"source": shared})
    shared = broadcast_if_small(shared.select(F.col("source").alias("name"), "source_size", "target"))
    return mixed.join(shared, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
