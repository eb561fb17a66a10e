"""Date rules of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# yyyyMMdd integer -> date: positive eight-digit values with a real month and a
# day within that month; the inner CASE keeps make_date away from bad months.
_INT_DATE_SQL = """
CASE WHEN {c} BETWEEN 10000000 AND 99999999 AND ({c} div 100) % 100 BETWEEN 1 AND 12 THEN
  CASE WHEN {c} % 100 BETWEEN 1 AND day(last_day(make_date({c} div 10000, ({c} div 100) % 100, 1)))
       THEN make_date({c} div 10000, ({c} div 100) % 100, {c} % 100) END
END
"""


def int_to_date(c: str | Column, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL, 0, negatives and values whose decimal text is not eight characters
    long give NULL. An eight-digit value that is no calendar date (20230229)
    gives NULL, or fails the job when ``strict`` is set.

    Computed with integer arithmetic and the month's last day rather than by
    parsing text, so bad values cost no more than good ones. Built as one SQL
    expression: a single call into the JVM instead of one per operator.
    """
    if isinstance(c, str):
        name = f"`{c}`"
        parsed = F.expr(_INT_DATE_SQL.format(c=name))
        col = F.col(c)
    else:
        col = c
        year, month, day = F.floor(col / 10000), F.floor(col / 100) % 100, col % 100
        first = F.when(col.between(10000000, 99999999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
        parsed = F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, (day - 1).cast("int")))
    if strict:
        eight = col.between(10000000, 99999999)
        parsed = F.when(
            eight & parsed.isNull(), F.raise_error(F.concat(F.lit("not a date: "), col.cast("string")))
        ).otherwise(parsed)
    return parsed


def months_between_dates(a: Column, b: Column) -> Column:
    """Calendar months from ``a`` to ``b``: year difference x 12 + month difference."""
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
