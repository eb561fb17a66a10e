"""Hand-written edge rows with exactly known silver, gold and check results.

All rows are made up for the test. Cases: duplicate customers with undated and
older records, padded and unknown codes, case-insensitive ERP ids, a birth date
equal to the run date, discarded source end dates with a leap day, NULL and
negative costs, an unknown category, tied start dates, every sales repair case,
bad integer dates, and orphan and NULL keys.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sprocket import schemas
from sprocket.operators import key_violations
from sprocket.plans import quality
from sprocket.plans.gold import build_gold
from sprocket.plans.silver import CLEANSERS

D = dt.date
TS = dt.datetime

CUST = [
    (1, "AW001", "Old", "Name", "S", "M", D(2024, 1, 1)),
    (1, "AW001", " Ada ", "Lee ", " m", "f ", D(2024, 2, 1)),
    (1, "AW001", "No", "Date", "S", "M", None),
    (2, "AW002", "Bo ", "Kim", "s", None, D(2024, 1, 5)),
    (3, "AW003", "Cy", "Roy", "X", "Male", D(2024, 1, 6)),
    (4, "AW004", "Di", "Fox", None, None, D(2024, 1, 7)),
    (5, "AW005", "Ed", "Poe", "M", "M", None),
    (None, "AW999", "Lost", "Row", "M", "F", D(2024, 1, 8)),
]
DEMO = [
    ("NASAW001", D(1980, 5, 1), "M"),
    ("nasAW002", D(2200, 1, 1), " female "),
    ("AW003", D(1750, 1, 1), None),
    ("NASAW005", D(2025, 1, 1), "x"),
]
LOC = [("AW-001", "DE"), ("aw-002", " usa"), ("AW-0-03", "  "), ("AW-005", " France "), ("AW-777", None), ("AW-888", "US")]
PRD = [
    (10, "BI-RB-BK-100", "Racer v1", 100, "R ", TS(2021, 1, 1), TS(2020, 6, 30)),
    (11, "BI-RB-BK-100", "Racer v2", 120, "r", TS(2024, 3, 1, 10, 30), None),
    (12, "AC-HE-HL-200", " Helmet", None, "S", TS(2022, 1, 1), TS(2022, 12, 31)),
    (13, "ZZ-ZZ-XX-300", "Orphan", -5, None, TS(2022, 1, 1), None),
    (14, "BI-MB-MT-400", "Trail a", 50, "M", TS(2023, 5, 1), None),
    (15, "BI-MB-MT-400", "Trail b", 55, "T", TS(2023, 5, 1), None),
]
CAT = [("BI_RB", "Bikes", "Road Bikes", "Yes"), ("BI_MB", "Bikes", "Mountain Bikes", "Yes"), ("AC_HE", "Accessories", "Helmets", "No")]
SALES = [
    ("SO01", "BK-100", 1, 20240110, 20240117, 20240122, 20, 2, 10),
    ("SO02", "BK-100", 2, 0, 20240117, 20240122, None, 2, 10),
    ("SO03", "HL-200", 3, 5489, 20240117, None, 25, 2, 10),
    ("SO04", "HL-200", 4, 20240120, 20240117, 20240122, -20, 2, -10),
    ("SO05", "MT-400", 5, 19991231, 20000107, 20000112, 100, 3, None),
    ("SO06", "XX-300", 1, 20240229, 20240307, 20240312, 50, 2, 0),
    ("SO07", "NO-999", 99, 20240110, 20240117, 20240122, 50, 0, None),
    ("SO08", "BK-100", 1, 20220110, 20220117, 20220122, -7, 2, None),
    ("SO09", "BK-100", None, 20240110, 20240117, 20240122, 30, None, 10),
    ("SO10", "bk-100 ", 2, 20240110, 20240117, 20240122, 20, -2, 10),
]


def _bronze(spark, extra: dict | None = None):
    rows = {
        "crm_cust_info": CUST,
        "crm_prd_info": PRD,
        "crm_sales_details": SALES,
        "erp_cust_az12": DEMO,
        "erp_loc_a101": LOC,
        "erp_px_cat_g1v2": CAT,
    }
    for k, v in (extra or {}).items():
        rows[k] = rows[k] + v
    return {t: spark.createDataFrame(r, schemas.struct(schemas.BRONZE[t])) for t, r in rows.items()}


def _silver(spark, extra=None):
    return {t: CLEANSERS[t](df) for t, df in _bronze(spark, extra).items()}


def _rows(df, drop=("dwh_create_date",)):
    return sorted((tuple(r[c] for c in df.columns if c not in drop) for r in df.collect()), key=repr)


def test_silver_customers(spark):
    got = _rows(_silver(spark)["crm_cust_info"])
    assert got == sorted([
        (1, "AW001", "Ada", "Lee", "Married", "Female", D(2024, 2, 1)),
        (2, "AW002", "Bo", "Kim", "Single", "na", D(2024, 1, 5)),
        (3, "AW003", "Cy", "Roy", "na", "na", D(2024, 1, 6)),
        (4, "AW004", "Di", "Fox", "na", "na", D(2024, 1, 7)),
        (5, "AW005", "Ed", "Poe", "Married", "Male", None),
    ], key=repr)


def test_silver_erp(spark):
    s = _silver(spark)
    assert _rows(s["erp_cust_az12"]) == sorted([
        ("AW001", D(1980, 5, 1), "Male"), ("AW002", None, "Female"), ("AW003", D(1750, 1, 1), "na"),
        ("AW005", D(2025, 1, 1), "na"),
    ], key=repr)
    assert _rows(s["erp_loc_a101"]) == sorted([
        ("AW001", "Germany"), ("aw002", "United States"), ("AW003", "na"), ("AW005", "France"),
        ("AW777", "na"), ("AW888", "United States"),
    ], key=repr)


def test_silver_products(spark):
    assert _rows(_silver(spark)["crm_prd_info"]) == sorted([
        (10, "BI_RB", "BK-100", "Racer v1", 100, "Road", D(2021, 1, 1), D(2024, 2, 29)),
        (11, "BI_RB", "BK-100", "Racer v2", 120, "Road", D(2024, 3, 1), None),
        (12, "AC_HE", "HL-200", " Helmet", 0, "Other Sales", D(2022, 1, 1), None),
        (13, "ZZ_ZZ", "XX-300", "Orphan", -5, "na", D(2022, 1, 1), None),
        (14, "BI_MB", "MT-400", "Trail a", 50, "Mountain", D(2023, 5, 1), D(2023, 4, 30)),
        (15, "BI_MB", "MT-400", "Trail b", 55, "Touring", D(2023, 5, 1), None),
    ], key=repr)


def test_gold(spark):
    g = build_gold(_silver(spark))
    assert _rows(g.dim_customers) == sorted([
        (1, 1, "AW001", "Ada", "Lee", "Germany", "Married", "Female", D(1980, 5, 1), D(2024, 2, 1)),
        (2, 2, "AW002", "Bo", "Kim", "United States", "Single", "Female", None, D(2024, 1, 5)),
        (3, 3, "AW003", "Cy", "Roy", "na", "na", "na", D(1750, 1, 1), D(2024, 1, 6)),
        (4, 4, "AW004", "Di", "Fox", None, "na", "na", None, D(2024, 1, 7)),
        (5, 5, "AW005", "Ed", "Poe", "France", "Married", "Male", D(2025, 1, 1), None),
    ], key=repr)
    assert _rows(g.dim_products) == sorted([
        (1, 12, "HL-200", " Helmet", "AC_HE", "Accessories", "Helmets", "No", 0, "Other Sales", D(2022, 1, 1)),
        (2, 13, "XX-300", "Orphan", "ZZ_ZZ", None, None, None, -5, "na", D(2022, 1, 1)),
        (3, 15, "MT-400", "Trail b", "BI_MB", "Bikes", "Mountain Bikes", "Yes", 55, "Touring", D(2023, 5, 1)),
        (4, 11, "BK-100", "Racer v2", "BI_RB", "Bikes", "Road Bikes", "Yes", 120, "Road", D(2024, 3, 1)),
    ], key=repr)
    d = D
    assert _rows(g.fact_sales) == sorted([
        ("SO01", 4, 1, d(2024, 1, 10), d(2024, 1, 17), d(2024, 1, 22), 20, 2, 10),
        ("SO02", 4, 2, None, d(2024, 1, 17), d(2024, 1, 22), 20, 2, 10),
        ("SO03", 1, 3, None, d(2024, 1, 17), None, 20, 2, 10),
        ("SO04", 1, 4, d(2024, 1, 20), d(2024, 1, 17), d(2024, 1, 22), 20, 2, 10),
        ("SO05", 3, 5, d(1999, 12, 31), d(2000, 1, 7), d(2000, 1, 12), 100, 3, 33),
        ("SO06", 2, 1, d(2024, 2, 29), d(2024, 3, 7), d(2024, 3, 12), 0, 2, 0),
        ("SO07", None, None, d(2024, 1, 10), d(2024, 1, 17), d(2024, 1, 22), 50, 0, None),
        ("SO08", 4, 1, d(2022, 1, 10), d(2022, 1, 17), d(2022, 1, 22), None, 2, -3),
        ("SO09", 4, None, d(2024, 1, 10), d(2024, 1, 17), d(2024, 1, 22), 30, None, 10),
        ("SO10", 4, 2, d(2024, 1, 10), d(2024, 1, 17), d(2024, 1, 22), -20, -2, 10),
    ], key=repr)


@pytest.mark.parametrize(
    "extra,customers,products,facts",
    [
        ({"erp_cust_az12": [("AW001", D(1981, 1, 1), "F")]}, 6, 4, 13),
        ({"crm_prd_info": [(16, "BI-MB-BK-100", "Moved", 1, "M", TS(2024, 6, 1), None)]}, 5, 5, 15),
    ],
    ids=["repeated_erp_id_multiplies_customer", "category_move_keeps_two_open_versions"],
)
def test_fan_out_variants(spark, extra, customers, products, facts):
    g = build_gold(_silver(spark, extra))
    assert (g.dim_customers.count(), g.dim_products.count(), g.fact_sales.count()) == (customers, products, facts)
    assert key_violations(g.dim_customers, "customer_id").count() == customers - 5


def test_check_counts(spark):
    b = _bronze(spark)
    prd = CLEANSERS["crm_prd_info"](b["crm_prd_info"])
    counts = [
        quality.cust_id_keys(b["crm_cust_info"]).count(),
        quality.cust_firstname_spaces(b["crm_cust_info"]).count(),
        quality.cust_gndr_domain(b["crm_cust_info"]).count(),
        quality.prd_id_keys(prd).count(),
        quality.prd_nm_spaces(prd).count(),
        quality.prd_cost_negative(prd).count(),
        quality.prd_line_domain(prd).count(),
        quality.prd_date_order(prd).count(),
        quality.sales_order_dt_invalid(b["crm_sales_details"]).count(),
        quality.sales_order_after_ship(b["crm_sales_details"]).count(),
        quality.sales_rule(b["crm_sales_details"]).count(),
        quality.bdate_range(b["erp_cust_az12"]).count(),
        quality.gen_domain(b["erp_cust_az12"]).count(),
        quality.country_mapping(b["erp_loc_a101"]).count(),
    ]
    assert counts == [2, 1, 4, 0, 1, 1, 5, 1, 3, 1, 9, 2, 4, 6]


def test_strict_dates_fail_on_non_dates(spark):
    b = _bronze(spark, {"crm_sales_details": [("SO11", "BK-100", 1, 20230229, 20240117, 20240122, 20, 2, 10)]})
    rows = CLEANSERS["crm_sales_details"](b["crm_sales_details"]).where("sls_ord_num = 'SO11'").collect()
    assert rows[0]["sls_order_dt"] is None
    with pytest.raises(Exception):
        CLEANSERS["crm_sales_details"](b["crm_sales_details"], strict=True).collect()


def test_check_options(spark):
    from sprocket.operators import distinct_classes, leading_spaces

    b = _bronze(spark)
    assert leading_spaces(b["crm_cust_info"], "cst_firstname", trailing=True).count() == 2
    assert sorted(r[0] for r in distinct_classes(b["crm_cust_info"], "cst_id").collect() if r[0] is not None) == [1, 2, 3, 4, 5]


def test_large_products_do_not_stop_the_sales_check(spark):
    rows = [(5, 2_000_000_000, 2), (6, 2, 3), (None, 2_000_000_000, 2)]
    found = quality.sales_rule(spark.createDataFrame(rows, "sls_sales int, sls_quantity int, sls_price int")).collect()
    assert {(r.old_sls_sales, r.sls_sales) for r in found} == {(5, None), (None, None)}


def test_names_of_spaces_alone_are_not_reported(spark):
    names = spark.createDataFrame([("   ",), (" a",), ("a ",), (None,)], "prd_nm string")
    assert {r.prd_nm for r in quality.prd_nm_spaces(names).collect()} == {" a"}
