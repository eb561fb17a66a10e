"""Reports against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from sprocket.plans import reports, reports_sql
from tests.compare import assert_same_rows

REPORTS = [
    (reports.sales_by_month, reports_sql.SALES_BY_MONTH_SQL),
    (reports.sales_by_country_year, reports_sql.SALES_BY_COUNTRY_YEAR_SQL),
    (reports.sales_by_category, reports_sql.SALES_BY_CATEGORY_SQL),
    (reports.top_products_by_revenue, reports_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.product_yearly_performance, reports_sql.PRODUCT_YEARLY_PERFORMANCE_SQL),
    (reports.customer_report, reports_sql.CUSTOMER_REPORT_SQL),
    (reports.product_report, reports_sql.PRODUCT_REPORT_SQL),
    (reports.running_total_by_month, reports_sql.RUNNING_TOTAL_BY_MONTH_SQL),
    (reports.customer_segments, reports_sql.CUSTOMER_SEGMENTS_SQL),
    (reports.new_customers_by_month, reports_sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    (reports.cohort_retention, reports_sql.COHORT_RETENTION_SQL),
    (reports.order_totals, reports_sql.ORDER_TOTALS_SQL),
    (reports.shipping_performance, reports_sql.SHIPPING_PERFORMANCE_SQL),
    (reports.sales_by_gender_marital, reports_sql.SALES_BY_GENDER_MARITAL_SQL),
    (reports.customer_age_bands, reports_sql.CUSTOMER_AGE_BANDS_SQL),
    (reports.product_cost_changes, reports_sql.PRODUCT_COST_CHANGES_SQL),
    (reports.product_cost_bands, reports_sql.PRODUCT_COST_BANDS_SQL),
    (reports.sales_by_product_line_year, reports_sql.SALES_BY_PRODUCT_LINE_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_reference(spark, sf001, duck_sf001, odd, duck_odd, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0
    assert_same_rows(job(spark, odd), duck_odd, sql)
