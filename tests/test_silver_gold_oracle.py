"""Silver, gold and the quality checks against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from sprocket.plans import gold, gold_sql, quality, quality_sql, silver, silver_sql
from tests.compare import assert_same_rows

SILVER = [
    (silver.silver_crm_cust_info, silver_sql.SILVER_CRM_CUST_INFO_SQL),
    (silver.silver_crm_prd_info, silver_sql.SILVER_CRM_PRD_INFO_SQL),
    (silver.silver_crm_sales_details, silver_sql.SILVER_CRM_SALES_DETAILS_SQL),
    (silver.silver_erp_cust_az12, silver_sql.SILVER_ERP_CUST_AZ12_SQL),
    (silver.silver_erp_loc_a101, silver_sql.SILVER_ERP_LOC_A101_SQL),
    (silver.silver_erp_px_cat_g1v2, silver_sql.SILVER_ERP_PX_CAT_G1V2_SQL),
]

GOLD = [
    (gold.dim_customers, gold_sql.DIM_CUSTOMERS_SQL),
    (gold.dim_products, gold_sql.DIM_PRODUCTS_SQL),
    (gold.fact_sales, gold_sql.FACT_SALES_SQL),
    (gold.dim_products_history, gold_sql.DIM_PRODUCTS_HISTORY_SQL),
    (gold.fact_sales_as_of_version, gold_sql.FACT_SALES_AS_OF_VERSION_SQL),
]

CHECKS = [(getattr(quality, name), sql) for name, sql in quality_sql.CHECKS_SQL]


@pytest.mark.parametrize("job,sql", SILVER, ids=[j.__name__ for j, _ in SILVER])
def test_silver_matches_reference(spark, sf001, duck_sf001, odd, duck_odd, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0
    assert_same_rows(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("job,sql", GOLD, ids=[j.__name__ for j, _ in GOLD])
def test_gold_matches_reference(spark, sf001, duck_sf001, odd, duck_odd, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0
    assert_same_rows(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_checks_match_reference(spark, sf001, duck_sf001, odd, duck_odd, job, sql):
    ordered = job.__name__ == "check_sales_rule"
    assert_same_rows(job(spark, sf001), duck_sf001, sql, ordered=False)
    assert_same_rows(job(spark, odd), duck_odd, sql, ordered=False)
    if ordered:
        # The rows come back sorted by the repaired values; compare the sort keys.
        keys = [(r[3], r[1], r[4]) for r in job(spark, odd).collect()]
        nulls_first = [tuple((v is not None, v or 0) for v in k) for k in keys]
        assert nulls_first == sorted(nulls_first)


def test_quality_report_matches_reference(spark, sf001, duck_sf001):
    assert_same_rows(quality.quality_report(spark, sf001), duck_sf001, quality_sql.QUALITY_REPORT_SQL)


def test_fact_with_salted_shuffle_matches_reference(spark, sf001, duck_sf001):
    # Forces the non-broadcast path: hot customers and products are salted.
    from collections import Counter

    from sprocket.plans.gold import build_dim_customers, build_dim_products, build_fact_sales
    from sprocket.plans.silver import silver_table
    from sprocket.operators import hot_keys
    from pyspark.sql import functions as F

    s = {n: silver_table(spark, sf001, n) for n in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
    customers = build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    assert hot_keys(s["crm_sales_details"], F.col("sls_cust_id"))
    fact = build_fact_sales(s["crm_sales_details"], products, customers, force_shuffle=True)
    assert_same_rows(fact, duck_sf001, gold_sql.FACT_SALES_SQL)
    plain = build_fact_sales(s["crm_sales_details"], products, customers)
    assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, plain.collect()))
