"""Reference SQL (DuckDB dialect) for the quality checks and the quality report."""

from sprocket.plans.silver_sql import (
    COUNTRY_SQL,
    PRICE_REPAIR_SQL,
    SALES_REPAIR_SQL,
    SILVER_CRM_PRD_INFO_SQL,
)

_PRD = f"WITH s_prd AS ({SILVER_CRM_PRD_INFO_SQL})"

CHECK_CUST_ID_KEYS_SQL = """
SELECT cst_id, count(*) AS n FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_CUST_FIRSTNAME_SPACES_SQL = """
SELECT cst_firstname FROM crm_cust_info WHERE rtrim(cst_firstname, ' ') <> trim(cst_firstname, ' ')
"""

CHECK_CUST_GNDR_DOMAIN_SQL = """
SELECT min(cst_gndr) AS cst_gndr FROM crm_cust_info GROUP BY upper(rtrim(cst_gndr, ' '))
"""

CHECK_PRD_ID_KEYS_SQL = f"""
{_PRD} SELECT prd_id, count(*) AS n FROM s_prd GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_PRD_NM_SPACES_SQL = f"""
{_PRD} SELECT prd_nm FROM s_prd WHERE rtrim(prd_nm, ' ') <> trim(prd_nm, ' ')
"""

CHECK_PRD_COST_NEGATIVE_SQL = f"""
{_PRD} SELECT prd_cost FROM s_prd WHERE prd_cost < 0 OR prd_cost IS NULL
"""

CHECK_PRD_LINE_DOMAIN_SQL = f"""
{_PRD} SELECT min(prd_line) AS prd_line FROM s_prd GROUP BY upper(rtrim(prd_line, ' '))
"""

CHECK_PRD_DATE_ORDER_SQL = f"""
{_PRD} SELECT * FROM s_prd WHERE prd_end_dt < prd_start_dt
"""

CHECK_SALES_ORDER_DT_INVALID_SQL = """
SELECT nullif(sls_order_dt, 0) AS sls_order_dt
FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
   OR sls_order_dt > 20500101 OR sls_order_dt < 20000101
"""

CHECK_SALES_ORDER_AFTER_SHIP_SQL = """
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt
"""

CHECK_SALES_RULE_SQL = f"""
SELECT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
       CAST({SALES_REPAIR_SQL} AS INTEGER) AS sls_sales,
       CAST({PRICE_REPAIR_SQL} AS INTEGER) AS sls_price
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR sls_sales <> sls_quantity * sls_price
ORDER BY 4 NULLS FIRST, 2 NULLS FIRST, 5 NULLS FIRST
"""

CHECK_BDATE_RANGE_SQL = """
SELECT * FROM erp_cust_az12 WHERE bdate < DATE '1800-01-01' OR bdate > DATE '2025-01-01'
"""

CHECK_GEN_DOMAIN_SQL = """
SELECT min(gen) AS gen FROM erp_cust_az12 GROUP BY upper(rtrim(gen, ' '))
"""

PREVIEW_COUNTRY_MAPPING_SQL = f"""
SELECT old_cntry, {COUNTRY_SQL.replace('cntry', 'old_cntry')} AS cntry
FROM (SELECT min(cntry) AS old_cntry FROM erp_loc_a101 GROUP BY upper(rtrim(cntry, ' '))) t
"""

CHECKS_SQL = [
    ("check_cust_id_keys", CHECK_CUST_ID_KEYS_SQL),
    ("check_cust_firstname_spaces", CHECK_CUST_FIRSTNAME_SPACES_SQL),
    ("check_cust_gndr_domain", CHECK_CUST_GNDR_DOMAIN_SQL),
    ("check_prd_id_keys", CHECK_PRD_ID_KEYS_SQL),
    ("check_prd_nm_spaces", CHECK_PRD_NM_SPACES_SQL),
    ("check_prd_cost_negative", CHECK_PRD_COST_NEGATIVE_SQL),
    ("check_prd_line_domain", CHECK_PRD_LINE_DOMAIN_SQL),
    ("check_prd_date_order", CHECK_PRD_DATE_ORDER_SQL),
    ("check_sales_order_dt_invalid", CHECK_SALES_ORDER_DT_INVALID_SQL),
    ("check_sales_order_after_ship", CHECK_SALES_ORDER_AFTER_SHIP_SQL),
    ("check_sales_rule", CHECK_SALES_RULE_SQL),
    ("check_bdate_range", CHECK_BDATE_RANGE_SQL),
    ("check_gen_domain", CHECK_GEN_DOMAIN_SQL),
    ("preview_country_mapping", PREVIEW_COUNTRY_MAPPING_SQL),
]

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS check_no, '{name}' AS check_name, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ({sql.strip().replace('ORDER BY 4 NULLS FIRST, 2 NULLS FIRST, 5 NULLS FIRST', '')}) t{i}"
    for i, (name, sql) in enumerate(CHECKS_SQL, start=1)
)
