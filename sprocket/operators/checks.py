"""Building blocks of the data-quality checks. Each returns offending rows or a
value domain and changes nothing."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.functions.text import fold


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, plus NULL if any row lacks a key; ``n`` rows each.

    A grouped count: partial counts before the shuffle, so a hot key is cheap."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | F.col(key).isNull())
    )


def distinct_classes(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """The value domain of a column, NULL included. Text: one row per class of
    values equal after ``fold``, shown as the class's smallest member; other
    types: the distinct values."""
    if df.schema[col].dataType.simpleString() != "string":
        return df.select(F.col(col).alias(alias or col)).distinct()
    return df.groupBy(fold(col).alias("_class")).agg(F.min(col).alias(alias or col)).drop("_class")


def mapping_preview(
    df: DataFrame, col: str, rule: Callable[[Column], Column], old: str, new: str
) -> DataFrame:
    """Distinct (old, standardised) pairs, to review a rule before loading."""
    return distinct_classes(df, col, old).select(old, rule(F.col(old)).alias(new))


def leading_spaces(df: DataFrame, col: str, trailing: bool = False) -> DataFrame:
    """Values that differ from their trimmed form. By default the comparison
    ignores trailing spaces, as the source systems compare text, so in effect
    values beginning with a U+0020 space; with ``trailing`` any outer space counts."""
    c = F.col(col)
    differs = (c != F.trim(c)) if trailing else (F.rtrim(c) != F.trim(c))
    return df.where(differs).select(col)
