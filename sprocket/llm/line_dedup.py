"""Removal of passages that repeat earlier ones, word by word, by winnowing.

Lines are hashed word by word, so a passage may begin and end inside them. In each
window of words the one of the smallest hash is chosen; the hash of the `min_words`
words from there on is a fingerprint. Equal passages of `sure_words` words thus have
a fingerprint in common wherever they stand, and the fingerprints of a repeated
passage leave no gap. Each is linked to its first occurrence only; the match is
extended word by word at both ends, and the later passage goes.
"""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.llm.components import release_finished
from sprocket.settings import ensure_checkpoint_dir

MIN_WORDS = 25
SURE_WORDS = 50
# Minima of a window come from those of so many narrower ones.
NARROWER = 5
SPACES = " \t\n\x0b\f\r"


def _document(id_column: str, text: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text))


def _release(spark: SparkSession) -> None:
    """Free the disk that finished steps still hold. Python may keep their frames
    alive in reference cycles, so it is cleaned up first."""
    gc.collect()
    release_finished(spark)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_pieces(text: Column) -> Column:
    """The words of a text, each with the white space before it. White space at
    the end is a piece of its own."""
    # The rarer condition comes first, as it is tried at every character.
    return F.split(text, f"(?=[{SPACES}])(?<![{SPACES}])")


def word_hashes(text: Column) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(SPACES)), r"\s+"), lambda word: F.xxhash64(word))


def window_minima(hashes: Column, window: int) -> Column:
    """The places of the smallest hash of each window, ties to the first."""
    # Hash and place share a number, so the minimum tells its place.
    least = F.transform(hashes, lambda h, at: F.shiftleft(h, 31).bitwiseOR(at.cast("long")))
    width = 1
    while width < window:
        wider = min(width * NARROWER, window)
        offsets = [*range(width, wider - width, width), wider - width]
        least = _once(least, lambda found: F.transform(found, lambda x, at: F.least(x, *(F.get(found, at + k) for k in offsets))))
        width = wider
    return F.array_distinct(F.transform(least, lambda x: x.bitwiseAND((1 << 31) - 1).cast("int")))


def fingerprints(docs: DataFrame, id_column: str, text: str, min_words: int, sure_words: int) -> DataFrame:
    """The fingerprints of each document, by the word where they begin."""
    window = min(min_words, sure_words - min_words + 1)

    def marks(hashes: Column) -> Column:
        whole = F.filter(window_minima(hashes, window), lambda at: at + min_words <= F.size(hashes))
        return F.transform(whole, lambda at: F.struct(F.xxhash64(F.slice(hashes, at + 1, min_words)).alias("gram"), at.alias("at")))

    found = docs.where(F.length(text) > 0).select(_document(id_column, text).alias("doc"), F.col(id_column).alias("id"), F.explode(_once(word_hashes(F.col(text)), marks)).alias("mark"))
    return found.select("doc", "id", "mark.*")


def repeated_spans(found: DataFrame, min_words: int) -> DataFrame:
    """The spans of words that linked fingerprints cover without a gap: a row for
    the first and the last fingerprint of each, with its first occurrence."""
    # Texts are hashed and fingerprints shuffled once: the first of equal ones stands before the others.
    same = Window.partitionBy("gram").orderBy("id", "doc", "at")
    links = found.select("doc", "at", F.first("doc").over(same).alias("source"), F.first("at").over(same).alias("source_at"))
    links = links.where("doc <> source or at <> source_at").distinct()
    order = Window.partitionBy("doc").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(order) > min_words, F.lit(True))
    ends = F.coalesce(F.lead("at").over(order) - F.col("at") > min_words, F.lit(True))
    outer = links.select("*", begins.alias("begins"), ends.alias("ends")).where("begins or ends")
    last = F.when(F.col("ends"), F.col("at")).otherwise(F.lead("at").over(order)) + min_words - 1
    return outer.select("doc", "at", "source", "source_at", last.alias("last"))


def with_surroundings(spans: DataFrame, docs: DataFrame, id_column: str, text: str, min_words: int) -> DataFrame:
    """The spans of each document, with the hashes of the words before (nearest
    first) and after their first occurrence."""
    asked = spans.select("source", "source_at").distinct().groupBy("source").agg(F.collect_list("source_at").alias("places"))
    texts = docs.select(_document(id_column, text).alias("source"), F.col(text).alias("text"))

    def around(hashes: Column) -> Column:
        def at_place(at: Column) -> Column:
            before = F.reverse(F.slice(hashes, F.greatest(at - min_words, F.lit(0)) + 1, F.least(at, F.lit(min_words))))
            return F.struct(at.alias("source_at"), before.alias("before"), F.slice(hashes, at + min_words + 1, min_words).alias("after"))

        return F.transform("places", at_place)

    known = texts.join(asked, "source").select("source", F.explode(_once(word_hashes(F.col("text")), around)).alias("known")).select("source", "known.*")
    known = known.groupBy("source", "source_at").agg(F.first("before").alias("before"), F.first("after").alias("after"))
    return spans.join(known, ["source", "source_at"]).groupBy("doc").agg(F.collect_list(F.struct("at", "last", "before", "after")).alias("spans"))


def extended(spans: Column, pieces: Column, min_words: int) -> Column:
    """The first and last words of the spans, grown as far as the words around
    them are those of the first occurrence, and merged where they meet. Only the
    words around spans are hashed."""

    def equal(theirs: Column, place: Callable[[Column], Column]) -> Column:
        same = F.transform(theirs, lambda h, k: F.coalesce(F.xxhash64(F.btrim(F.get(pieces, place(k)), F.lit(SPACES))) == h, F.lit(False)))
        return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")

    def grown(span: Column) -> Column:
        at = span["at"]
        right = at + min_words
        return F.struct((at - equal(span["before"], lambda k: at - 1 - k)).alias("first"), F.greatest(span["last"], right - 1 + equal(span["after"], lambda k: right + k)).alias("last"))

    def merge(done: Column, span: Column) -> Column:
        top = F.get(done, F.size(done) - 1)
        longer = F.struct(top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"))
        meets = F.coalesce(span["first"] <= top["last"] + 1, F.lit(False))
        return F.when(meets, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(F.transform(spans, grown)), F.lit([]).cast("array<struct<first:int,last:int>>"), merge)


def without_spans(pieces: Column, spans: Column) -> Column:
    """The text of these pieces without these spans of words. Between what stood before and after
    one, the white space before it stays if it breaks the line, else that after it."""

    def rest(span: Column, k: Column) -> Column:
        until = F.coalesce(F.get(spans, k + 1)["first"], F.size(pieces))
        after = F.array_join(F.slice(pieces, span["last"] + 2, F.greatest(until - span["last"] - 1, F.lit(0))), "")
        space = F.regexp_extract(F.get(pieces, span["first"]), r"^\s*", 0)
        bare = F.ltrim(after, F.lit(SPACES))
        return F.when(span["first"] == 0, bare).when((after != "") & F.contains(space, F.lit("\n")), F.concat(space, bare)).otherwise(after)

    return F.concat(F.array_join(F.slice(pieces, 1, spans[0]["first"]), ""), F.array_join(F.transform(spans, rest), ""))


def _line_count(text: Column) -> Column:
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """The rows of `docs` without later repeats of passages, and a column
    `dropped_lines` with the number of lines that each has lost.

    A passage is a run of words, whatever the white space between them; it may
    begin and end inside a line. It goes from a text if a document of smaller
    id, or an earlier place in the same text, has it too; every removed word
    stays in the corpus once. Passages of `sure_words` words are always found,
    those under `min_words` never removed. Null and empty texts stay as they
    are. Rows that repeat both id and text count as one document and are treated
    alike. Null ids sort first. A column named `dropped_lines` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spans = repeated_spans(fingerprints(docs, id_column, text, min_words, sure_words), min_words).checkpoint()
    _release(docs.sparkSession)
    spans = with_surroundings(spans, docs, id_column, text, min_words).checkpoint()
    _release(docs.sparkSession)
    columns = [c for c in docs.columns if c != "dropped_lines"]
    rows = docs.select(F.struct(*columns).alias("row"), _document(id_column, text).alias("doc"))
    old = F.col("row")[text]
    shortened = _once(word_pieces(old), lambda pieces: _once(extended(F.col("spans"), pieces, min_words), lambda found: without_spans(pieces, found)))
    left = F.when(F.col("spans").isNotNull(), shortened)
    joined = rows.join(spans, "doc", "left").select("row", F.coalesce(left, old).alias("left"))
    dropped = F.coalesce(_line_count(old) - _line_count(F.col("left")), F.lit(0)).alias("dropped_lines")
    return joined.select(*((F.col("left") if c == text else F.col("row")[c]).alias(c) for c in columns), dropped)
