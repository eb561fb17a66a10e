"""Repair rules for sales amounts and prices.

Both rules read the raw values, so they belong in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repaired_sales(sales: Column, qty: Column, price: Column) -> Column:
    """Sales that are NULL, not positive, or different from quantity x |price|
    become quantity x |price|. With a NULL quantity or price a positive amount stays.
    A product beyond INT can't be stored and becomes NULL."""
    expected = qty.cast("long") * F.abs(price.cast("long"))
    bad = sales.isNull() | (sales <= 0) | (expected.isNotNull() & (sales != expected))
    return F.when(bad, expected.try_cast("int")).otherwise(sales)


def repaired_price(sales: Column, qty: Column, price: Column) -> Column:
    """A price of zero or below is negated (0 stays 0); a NULL price becomes raw
    sales / quantity truncated toward zero, NULL at quantity 0. A value beyond INT
    can't be stored and becomes NULL."""
    quotient = F.call_function("div", sales, F.nullif(qty, F.lit(0))).try_cast("int")
    return F.when(price <= 0, (-price.cast("long")).try_cast("int")).when(price.isNull(), quotient).otherwise(price)
