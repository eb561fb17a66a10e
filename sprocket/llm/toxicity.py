"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
the digits and signs that are written for letters. One pass of an Aho-Corasick
automaton finds all lexicon terms. Matches inside exception phrases don't
count. The summed weights, divided by the length, become a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.labelled import labelled_sample

# Cyrillic and Greek look-alikes, then digits and signs, with their Latin letters.
LOOK_ALIKES = str.maketrans("аеіјорсухвкмнтαο" + "013457@$", "aeijopcyxbkmhtao" + "oieastas")
# Harmless phrases with words that are also used as insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "circus clown", "pond scum")

TRAIN_ROWS = 20_000
STEM = 4
# A term must occur in this share of the toxic sample, or in so many of its
# documents, which are enough in a large sample: a rare language has no more.
LEAST_SHARE = 0.01
ENOUGH = 5
# Words added to every length, so that one match in a short text isn't decisive.
EXTRA_WORDS = 20
# The score at the densest cut between the classes of the sample.
DECISION = 0.7

_APART = re.compile(r"\W+")


def fold(text: str | None) -> str:
    """Folded words with one space before and after each."""
    return f" {_APART.sub(' ', (text or '').lower().translate(LOOK_ALIKES))} ".replace("  ", " ")


def terms(folded: str) -> set[str]:
    """The words of a folded text as ` word ` and their stems as ` stem`."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:STEM]}" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms, and the density of weight that separates the classes."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    cut: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds (length, weight) of each term; exception phrases have no weight."""
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        found.make_automaton()
        return found

    def score(self, density: np.ndarray) -> np.ndarray:
        odds = math.log(DECISION / (1 - DECISION)) + 4 * np.log((density + 1e-3) / (self.cut + 1e-3))
        return 1 / (1 + np.exp(-odds))


def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """The weight of all matches outside exception phrases, by length in words."""
    folded = fold(text)
    hits = [(end - length, end, weight) for end, (length, weight) in automaton.iter(folded)]
    excused = [(start, end) for start, end, weight in hits if not weight]
    total = sum(weight for start, end, weight in hits if weight and not any(a <= start and end <= b for a, b in excused))
    return total / (folded.count(" ") + EXTRA_WORDS)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(terms(fold(text)))
        names = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": names, "clean": [counts[0][t] for t in names], "toxic": [counts[1][t] for t in names]})


def _densities(lexicon: Lexicon, text: str, schema: T.StructType):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([density(x, automaton) for x in batch[text]], float)
            yield batch.assign(toxicity=lexicon.score(found), density=found)[schema.names]

    return run


def fit_lexicon(docs: DataFrame, labels: DataFrame, learnable: Column, rows: int = TRAIN_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the lexicon from `labels.toxic` of at most `rows` documents.

    A term's weight is the lower bound of its log-odds between toxic and clean
    documents. Without toxic documents to learn from, the lexicon is empty and
    every score is low.
    """
    sample = labelled_sample(docs, labels, "toxic", learnable, rows)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = sample.mapInPandas(_count_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("toxic") + 0.1) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    weight = F.log(share) - 2 * F.sqrt(1 / F.col("toxic") + 1 / (F.col("clean") + 0.5))
    strong = counted.where(F.col("toxic") >= min(ENOUGH, max(2.0, LEAST_SHARE * toxic))).select("term", weight.alias("weight")).where("weight > 0.5")
    lexicon = Lexicon({r["term"]: r["weight"] for r in strong.collect()}, exceptions)
    schema = T.StructType.fromDDL("label int, density double")
    scored = sample.mapInPandas(_densities(lexicon, "text", schema), schema).toPandas().sort_values("density", ascending=False)
    if not toxic or not lexicon.weights:
        return lexicon
    right = scored["label"].cumsum().to_numpy()
    best = int(np.argmax(2 * right / (np.arange(1, len(right) + 1) + toxic)))
    below = scored["density"].iloc[min(best + 1, len(scored) - 1)]
    return replace(lexicon, cut=max((scored["density"].iloc[best] + below) / 2, 1e-3))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The rows of `docs` with a column `toxicity` from 0 to 1; 0.7 and more
    means toxic.

    Null and empty texts score near 0. A column named `toxicity` is replaced;
    repeated rows and other columns stay as they are.
    """
    kept = docs.drop("toxicity")
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())])
    return kept.mapInPandas(_densities(lexicon, text, schema), schema)
