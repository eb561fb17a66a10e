"""Column rules on odd single values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sprocket.functions import (
    COUNTRY_SYNONYMS,
    ERP_GENDER_CODES,
    GENDER_CODES,
    decode_codes,
    fold,
    months_between_dates,
    remove_separator,
    repaired_price,
    repaired_sales,
    standardize_values,
    strip_prefix,
    trim_spaces,
)


def _one(spark, values, expr, kind="STRING"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_and_fold_touch_only_plain_spaces(spark):
    values = ["  a ", "\ta\t", "a ", "Ünïcode  ", None, "   "]
    assert _one(spark, values, trim_spaces) == ["a", "\ta\t", "a ", "Ünïcode", None, ""]
    assert _one(spark, values, fold) == ["  A", "\tA\t", "A ", "ÜNÏCODE", None, ""]


def test_code_decoding(spark):
    assert _one(spark, [" m", "f ", "Male", "X", "", None], lambda c: decode_codes(c, GENDER_CODES)) == [
        "Male", "Female", "na", "na", "na", "na",
    ]
    assert _one(spark, ["MALE", " female ", "m", "x", None], lambda c: decode_codes(c, ERP_GENDER_CODES)) == [
        "Male", "Female", "Male", "na", "na",
    ]


def test_country_standardisation(spark):
    values = [" usa", "De", "US ", "Canada ", "  ", "", None, "France"]
    assert _one(spark, values, lambda c: standardize_values(c, COUNTRY_SYNONYMS)) == [
        "United States", "Germany", "United States", "Canada", "na", "na", "na", "France",
    ]


def test_id_rules(spark):
    assert _one(spark, ["NASAW1", "nasAW2", "AW3", "NA", None, "NAS"], lambda c: strip_prefix(c, "NAS")) == [
        "AW1", "AW2", "AW3", "NA", None, "",
    ]
    assert _one(spark, ["AW-0-1", "aw-2", "AW3", None], remove_separator) == ["AW01", "aw2", "AW3", None]


def test_repairs_cover_every_branch(spark):
    rows = [
        (20, 2, 10), (None, 2, 10), (25, 2, 10), (-20, 2, -10), (100, 3, None), (50, 2, 0),
        (50, 0, None), (-7, 2, None), (30, None, 10), (20, -2, 10),
    ]
    df = spark.createDataFrame(rows, "s INT, q INT, p INT")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [tuple(r) for r in df.select(repaired_sales(s, q, p), repaired_price(s, q, p)).collect()]
    assert got == [(20, 10), (20, 10), (20, 10), (20, 10), (100, 33), (0, 0), (50, None), (None, -3), (30, 10), (-20, 10)]


def test_months_between_dates(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31), dt.date(2024, 1, 1)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31))], "a DATE, b DATE")
    assert [r[0] for r in df.select(months_between_dates(F.col("a"), F.col("b"))).collect()] == [1, 0]


def test_prices_beyond_the_integer_range_become_null(spark):
    rows = spark.createDataFrame([(10, 1, -2147483648), (-2147483648, -1, None), (9, 2, None)], "s int, q int, p int")
    assert [r[0] for r in rows.select(repaired_price(F.col("s"), F.col("q"), F.col("p"))).collect()] == [None, None, 4]
