"""Data-quality checks over the raw and silver tables.

Each check returns the offending rows (or a value domain to review) and writes
nothing. Product checks read the silver product table, so they run after the
product cleansing of the same run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import COUNTRY_SYNONYMS, repaired_price, repaired_sales, standardize_values
from sprocket.operators import distinct_classes, key_violations, leading_spaces, mapping_preview
from sprocket.plans.silver import cleanse_prd_info
from sprocket.settings import as_of_date
from sprocket.sources import read_bronze

# Order dates outside this range are reported (inclusive bounds, yyyyMMdd).
ORDER_DATE_RANGE = (20000101, 20500101)

# Birth dates before this day are reported.
OLDEST_BIRTH_DATE = "1800-01-01"


def cust_id_keys(raw_cust: DataFrame) -> DataFrame:
    return key_violations(raw_cust, "cst_id")


def cust_firstname_spaces(raw_cust: DataFrame) -> DataFrame:
    return leading_spaces(raw_cust, "cst_firstname")


def cust_gndr_domain(raw_cust: DataFrame) -> DataFrame:
    return distinct_classes(raw_cust, "cst_gndr")


def prd_id_keys(silver_prd: DataFrame) -> DataFrame:
    return key_violations(silver_prd, "prd_id")


def prd_nm_spaces(silver_prd: DataFrame) -> DataFrame:
    return leading_spaces(silver_prd, "prd_nm")


def prd_cost_negative(silver_prd: DataFrame) -> DataFrame:
    c = F.col("prd_cost")
    return silver_prd.where((c < 0) | c.isNull()).select("prd_cost")


def prd_line_domain(silver_prd: DataFrame) -> DataFrame:
    return distinct_classes(silver_prd, "prd_line")


def prd_date_order(silver_prd: DataFrame) -> DataFrame:
    return silver_prd.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def sales_order_dt_invalid(raw_sales: DataFrame) -> DataFrame:
    """Order dates at or below zero, not eight digits, or outside the expected range;
    0 is shown as NULL and NULL dates are not reported."""
    c = F.col("sls_order_dt")
    lo, hi = ORDER_DATE_RANGE
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return raw_sales.where(bad).select(F.nullif(c, F.lit(0)).alias("sls_order_dt"))


def sales_order_after_ship(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.where(F.col("sls_order_dt") > F.col("sls_ship_dt"))


def sales_rule(raw_sales: DataFrame) -> DataFrame:
    """Lines breaking sales = quantity x price (or with a missing or non-positive
    measure), with raw and repaired values side by side, ordered by the repaired ones."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    broken = s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q.cast("long") * p)
    return (
        raw_sales.where(broken)
        .select(
            s.alias("old_sls_sales"),
            q.alias("sls_quantity"),
            p.alias("old_sls_price"),
            repaired_sales(s, q, p).alias("sls_sales"),
            repaired_price(s, q, p).alias("sls_price"),
        )
        .orderBy(
            F.col("sls_sales").asc_nulls_first(),
            F.col("sls_quantity").asc_nulls_first(),
            F.col("sls_price").asc_nulls_first(),
        )
    )


def bdate_range(raw_demo: DataFrame, as_of=None) -> DataFrame:
    b = F.col("bdate")
    return raw_demo.where((b < F.lit(OLDEST_BIRTH_DATE).cast("date")) | (b > as_of_date(as_of)))


def gen_domain(raw_demo: DataFrame) -> DataFrame:
    return distinct_classes(raw_demo, "gen")


def country_mapping(raw_loc: DataFrame) -> DataFrame:
    return mapping_preview(
        raw_loc, "cntry", lambda c: standardize_values(c, COUNTRY_SYNONYMS), "old_cntry", "cntry"
    )


def all_checks(spark: SparkSession, source_dir: str, as_of=None) -> list[tuple[str, DataFrame]]:
    """The fourteen checks in their reporting order, over one source folder."""
    cust = read_bronze(spark, source_dir, "crm_cust_info")
    prd = cleanse_prd_info(read_bronze(spark, source_dir, "crm_prd_info"), as_of)
    sales = read_bronze(spark, source_dir, "crm_sales_details")
    demo = read_bronze(spark, source_dir, "erp_cust_az12")
    loc = read_bronze(spark, source_dir, "erp_loc_a101")
    return [
        ("check_cust_id_keys", cust_id_keys(cust)),
        ("check_cust_firstname_spaces", cust_firstname_spaces(cust)),
        ("check_cust_gndr_domain", cust_gndr_domain(cust)),
        ("check_prd_id_keys", prd_id_keys(prd)),
        ("check_prd_nm_spaces", prd_nm_spaces(prd)),
        ("check_prd_cost_negative", prd_cost_negative(prd)),
        ("check_prd_line_domain", prd_line_domain(prd)),
        ("check_prd_date_order", prd_date_order(prd)),
        ("check_sales_order_dt_invalid", sales_order_dt_invalid(sales)),
        ("check_sales_order_after_ship", sales_order_after_ship(sales)),
        ("check_sales_rule", sales_rule(sales)),
        ("check_bdate_range", bdate_range(demo, as_of)),
        ("check_gen_domain", gen_domain(demo)),
        ("preview_country_mapping", country_mapping(loc)),
    ]


def quality_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """All fourteen checks as one job: one row per check with its row count.

    Each check becomes a global count (map-side partial counts, one row per
    check after the shuffle), and the fourteen counts are unioned, so one action
    runs every check without writing anything."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).cast("int").alias("check_no"), F.lit(name).alias("check_name"), "rows"
        )
        for i, (name, df) in enumerate(all_checks(spark, source_dir, as_of), start=1)
    ]
    return reduce(DataFrame.unionByName, parts)


def _check(name: str):
    def run(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
        return dict(all_checks(spark, source_dir, as_of))[name]

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} check over the tables below ``source_dir``."
    return run


check_cust_id_keys = _check("check_cust_id_keys")
check_cust_firstname_spaces = _check("check_cust_firstname_spaces")
check_cust_gndr_domain = _check("check_cust_gndr_domain")
check_prd_id_keys = _check("check_prd_id_keys")
check_prd_nm_spaces = _check("check_prd_nm_spaces")
check_prd_cost_negative = _check("check_prd_cost_negative")
check_prd_line_domain = _check("check_prd_line_domain")
check_prd_date_order = _check("check_prd_date_order")
check_sales_order_dt_invalid = _check("check_sales_order_dt_invalid")
check_sales_order_after_ship = _check("check_sales_order_after_ship")
check_sales_rule = _check("check_sales_rule")
check_bdate_range = _check("check_bdate_range")
check_gen_domain = _check("check_gen_domain")
preview_country_mapping = _check("preview_country_mapping")
