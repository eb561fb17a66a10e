"""Keep the newest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, newest: str, tiebreak: list[str]) -> DataFrame:
    """One row per ``key``: the latest ``newest`` value wins and NULL loses to any
    value; ties go to the smallest ``tiebreak`` columns ascending, NULLs first.

    Planned as a top-1 window: Spark inserts a partial group limit before the
    shuffle, so each map task sends at most one row per key and a hot key costs
    no more than a cold one.
    """
    order = [F.col(newest).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
