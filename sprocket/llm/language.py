"""Language identification with character models.

Each language has an interpolated Kneser-Ney model over folded characters. The
counts of all training texts are summed by Spark. The n-grams seen in any
language are kept in sorted arrays of their hashes with one column of
log-probabilities per language. The lowest cross-entropy per character wins;
a text that even this language's model finds too surprising is marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.words import bounded_slices

UNKNOWN = "und"
# Characters per n-gram. Six bits per character bound a model to 64**3 n-grams.
ORDER = 3
BITS = 6
DISCOUNT = 0.75
# Standard errors above a language's own cross-entropy at which a text is marked.
REJECT_AT = 6.0
# Characters of a text that count as independent evidence at most.
EVIDENCE = 50


@lru_cache(1)
def _letters() -> np.ndarray:
    """Symbols of characters: 0 for all but letters, 1 to 26 for a to z in either
    case, and 27 to 63 shared by all other letters."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x32000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def ngrams(texts: list[str | None], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams, with white space and signs as one symbol, and
    each text's range. A text without letters has none."""
    codes = np.frombuffer("\n".join([*(x or "" for x in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _letters()[codes]
    ends = np.cumsum([len(x or "") + 1 for x in texts])
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    symbols = symbols[kept].astype(np.uint32)
    total = np.zeros(len(kept) + 1, np.int64)
    np.cumsum(kept, out=total[1:])
    padded = np.concatenate([np.zeros(order - 1, np.uint32), symbols])
    hashes = np.zeros(len(symbols), np.uint32)
    for k in range(order):
        hashes = (hashes << np.uint32(BITS)) | padded[k : k + len(symbols)]
    rows = np.concatenate([[0], total[ends]])
    # Nothing before a text belongs to its first n-grams.
    for k in range(order - 1):
        first = rows[:-1][np.diff(rows) > k] + k
        hashes[first] &= np.uint32((1 << BITS * (k + 1)) - 1)
    return hashes, rows


class Level(NamedTuple):
    """N-grams of one length: their sorted hashes and log-probabilities, and the
    sorted hashes and weights of their histories, a column for each language."""

    hashes: np.ndarray
    log_probabilities: np.ndarray
    histories: np.ndarray
    log_weights: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]
    entropy: np.ndarray
    deviation: np.ndarray


def _found(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(ordered, values), max(len(ordered) - 1, 0))
    return at, ordered[at] == values


def log_probabilities(levels: list[Level], hashes: np.ndarray, order: int) -> np.ndarray:
    """Log-probabilities of n-grams in every language; those seen nowhere fall
    back to their history's weight and the shorter n-gram."""
    if order == 0:
        return np.full((len(hashes), levels[0].log_probabilities.shape[1]), -BITS * np.log(2))
    level = levels[order - 1]
    at, seen = _found(hashes, level.hashes)
    out = level.log_probabilities[at]
    if not seen.all():
        unseen = hashes[~seen]
        history, known = _found(unseen >> np.uint32(BITS), level.histories)
        weights = np.where(known[:, None], level.log_weights[history], 0.0)
        out[~seen] = weights + log_probabilities(levels, unseen & np.uint32((1 << BITS * (order - 1)) - 1), order - 1)
    return out


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> Model:
    """Interpolated Kneser-Ney models from each language's n-gram counts."""
    languages = sorted(counts)
    if not languages:
        return Model([], [], np.zeros(0), np.zeros(0))
    tables = [[(h.astype(np.uint32), c.astype(float)) for h, c in (counts[name] for name in languages)]]
    # Shorter n-grams count the different characters that come before them.
    for length in range(order - 1, 0, -1):
        mask = np.uint32((1 << BITS * length) - 1)
        tables.insert(0, [np.unique(h & mask, return_counts=True) for h, _ in tables[0]])
    levels: list[Level] = []
    for length, table in enumerate(tables, 1):
        hashes = np.unique(np.concatenate([h for h, _ in table]))
        histories = np.unique(hashes >> np.uint32(BITS))
        place = np.searchsorted(histories, hashes >> np.uint32(BITS))
        probabilities = np.empty((len(hashes), len(languages)))
        weights = np.empty((len(histories), len(languages)))
        lower = np.exp(log_probabilities(levels, hashes & np.uint32((1 << BITS * (length - 1)) - 1), length - 1)) if levels else np.full(probabilities.shape, 2.0**-BITS)
        for column, (own, count) in enumerate(table):
            full = np.zeros(len(hashes))
            full[np.searchsorted(hashes, own)] = count
            total = np.bincount(place, full, len(histories))
            kinds = np.bincount(place, full > 0, len(histories))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            weights[:, column] = weight
            probabilities[:, column] = np.maximum(full - DISCOUNT, 0) / np.maximum(total, 1)[place] + weight[place] * lower[:, column]
        levels.append(Level(hashes, np.log(probabilities), histories, np.log(weights)))
    entropy, deviation = np.zeros(len(languages)), np.zeros(len(languages))
    for column, (own, count) in enumerate(tables[-1]):
        surprise = -levels[-1].log_probabilities[np.searchsorted(levels[-1].hashes, own), column]
        entropy[column] = np.average(surprise, weights=count)
        deviation[column] = np.sqrt(np.average((surprise - entropy[column]) ** 2, weights=count))
    return Model(languages, levels, entropy, deviation)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in bounded_slices(batch, "text"):
            names = np.array(part.column("lang").to_pylist(), object)
            texts = np.array(part.column("text").to_pylist(), object)
            for name in sorted(set(names)):
                hashes, counts = np.unique(ngrams(list(texts[names == name]))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(hashes), pa.string()), pa.array(hashes.astype(np.int32)), pa.array(counts)], names=["lang", "hash", "n"])


def fit_languages(docs: DataFrame) -> Model:
    """Models of every non-null `lang` from all of its texts. The result holds at
    most 64**3 n-grams for each language, whatever the size of the corpus."""
    training = docs.where("lang is not null and text is not null").select("lang", "text")
    counted = training.mapInArrow(_count, "lang string, hash int, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n")).toPandas()
    return build_model({name: (own["hash"].to_numpy(), own["n"].to_numpy()) for name, own in counted.groupby("lang")})


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of `docs` with columns `language`, `confidence` (0 to 1) and
    `surprising`, which marks texts unlike all learned languages.

    Null texts and texts without a letter are `und` with confidence 0, as is
    every text if no language was learned. Ties go to the first language by
    name. Columns with the new names are replaced.
    """
    kept = docs.drop("language", "confidence", "surprising")
    schema = T.StructType([*kept.schema.fields, T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType()), T.StructField("surprising", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, text, 1 << 21):
                hashes, rows = ngrams(part.column(text).to_pylist())
                lengths = np.diff(rows)
                entropy = np.zeros((part.num_rows, max(len(model.languages), 1)))
                real = lengths > 0
                if model.languages and real.any():
                    entropy[real] = -np.add.reduceat(log_probabilities(model.levels, hashes, ORDER), rows[:-1][real]) / lengths[real, None]
                real &= bool(model.languages)
                best = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(best)), best]
                odds = np.exp((lowest[:, None] - entropy) * np.minimum(lengths, EVIDENCE)[:, None])
                names = [model.languages[b] if r else UNKNOWN for b, r in zip(best, real)]
                limit = (model.entropy[best] + REJECT_AT * model.deviation[best] / np.sqrt(np.clip(lengths, 1, EVIDENCE))) if model.languages else 0.0
                columns = [pa.array(names, pa.string()), pa.array(np.where(real, 1 / odds.sum(axis=1), 0.0)), pa.array(real & (lowest > limit))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.names)

    return kept.mapInArrow(run, schema)
