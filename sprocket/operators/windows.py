"""Validity ranges of versioned rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_ranges(
    df: DataFrame, group: Column, start: str, tiebreak: list[str], end: str = "valid_to"
) -> DataFrame:
    """Add ``end``: the day before the next version's start within ``group``,
    NULL for the last version. Versions order by ``start`` then ``tiebreak``,
    NULLs first; a source end date, if any, is not consulted."""
    order = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(end, F.date_sub(F.to_date(F.lead(start).over(w)), 1))
