"""Reference SQL (DuckDB dialect) for the diagnostics."""

from sprocket import schemas
from sprocket.plans.gold_sql import GOLD_CTES
from sprocket.plans.silver_sql import SILVER_CTES

CHECK_DIMENSION_KEYS_SQL = f"""WITH {GOLD_CTES}
SELECT 'customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS n
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'products', min(product_number), count(*)
FROM dim_products GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) > 1
"""

FACT_ORPHANS_SQL = f"""WITH {GOLD_CTES}
SELECT 'no_product' AS reason, count(*) FILTER (WHERE product_key IS NULL) AS lines,
       CAST(sum(sales_amount) FILTER (WHERE product_key IS NULL) AS BIGINT) AS amount
FROM fact_sales
UNION ALL
SELECT 'no_customer', count(*) FILTER (WHERE customer_key IS NULL),
       CAST(sum(sales_amount) FILTER (WHERE customer_key IS NULL) AS BIGINT)
FROM fact_sales
"""

ERP_ID_CONFLICTS_SQL = f"""WITH {SILVER_CTES}
SELECT 'demographics' AS source, min(cid) AS id, count(*) AS n, count(DISTINCT (cid, bdate, gen)) AS variants
FROM s_demo GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1
UNION ALL
SELECT 'locations', min(cid), count(*), count(DISTINCT (cid, cntry))
FROM s_loc GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1
"""

GENDER_SOURCE_CONFLICTS_SQL = f"""WITH {SILVER_CTES}
SELECT DISTINCT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM s_cust c JOIN s_demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_gndr <> 'na' AND d.gen <> 'na' AND c.cst_gndr <> d.gen
"""

CUSTOMER_SOURCE_COVERAGE_SQL = f"""WITH {SILVER_CTES},
ck AS (SELECT upper(rtrim(cst_key, ' ')) AS k FROM s_cust),
dk AS (SELECT DISTINCT upper(rtrim(cid, ' ')) AS k FROM s_demo WHERE cid IS NOT NULL),
lk AS (SELECT DISTINCT upper(rtrim(cid, ' ')) AS k FROM s_loc WHERE cid IS NOT NULL)
SELECT (SELECT count(*) FROM ck) AS crm_customers,
       (SELECT count(*) FROM ck WHERE k IN (SELECT k FROM dk)) AS with_demographics,
       (SELECT count(*) FROM ck WHERE k IN (SELECT k FROM lk)) AS with_location,
       (SELECT count(*) FROM dk WHERE k NOT IN (SELECT k FROM ck WHERE k IS NOT NULL)) AS erp_only_demographics,
       (SELECT count(*) FROM lk WHERE k NOT IN (SELECT k FROM ck WHERE k IS NOT NULL)) AS erp_only_locations
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT *, count(*) AS n FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

ENFORCE_TEXT_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS n "
    f"FROM {table} WHERE length(rtrim({col}, ' ')) > 50 GROUP BY {col}"
    for table in schemas.TABLE_ORDER
    for col in schemas.text_columns(schemas.BRONZE[table])
)

HOT_KEYS_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM crm_sales_details)
SELECT 'customer' AS key_type, CAST(sls_cust_id AS VARCHAR) AS natural_key, count(*) AS lines,
       count(*) / any_value(t.n) AS share
FROM crm_sales_details, t GROUP BY sls_cust_id HAVING count(*) >= 0.001 * any_value(t.n)
UNION ALL
SELECT 'product', min(sls_prd_key), count(*), count(*) / any_value(t.n)
FROM crm_sales_details, t GROUP BY upper(rtrim(sls_prd_key, ' ')) HAVING count(*) >= 0.001 * any_value(t.n)
"""

ORPHAN_SALES_KEYS_SQL = f"""WITH {SILVER_CTES},
pk AS (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS k FROM s_prd WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL),
ck AS (SELECT DISTINCT cst_id AS k FROM s_cust)
SELECT 'no_product' AS reason, min(sls_prd_key) AS natural_key, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS amount
FROM s_sales WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT k FROM pk) OR sls_prd_key IS NULL
GROUP BY upper(rtrim(sls_prd_key, ' '))
UNION ALL
SELECT 'no_customer', CAST(sls_cust_id AS VARCHAR), count(*), CAST(sum(sls_sales) AS BIGINT)
FROM s_sales WHERE sls_cust_id NOT IN (SELECT k FROM ck) OR sls_cust_id IS NULL
GROUP BY sls_cust_id
"""
