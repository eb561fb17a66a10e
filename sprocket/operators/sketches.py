"""Distinct counts that cost a fixed amount of memory per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers: a standard error below 1%, and far less at small counts.
SKETCH_SIZE = 14


def distinct_estimate(c: str) -> Column:
    """The estimated number of distinct non-NULL values of a column, 0 if all are NULL.

    Values are hashed by their own type first, so empty strings count too."""
    value = F.when(F.col(c).isNotNull(), F.xxhash64(c))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_SIZE))), F.lit(0)).cast("long")
