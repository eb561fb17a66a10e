"""Reference SQL (DuckDB dialect) stating what each silver table holds, over
the raw tables registered as views under their own names. Tests compare the
Spark builders with it. The run timestamp is the default one.

DuckDB sorts NULLs last by default and its ``trim`` also strips non-breaking
spaces, so NULL order and the trimmed character are spelt out.
"""

SILVER_CRM_CUST_INFO_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'na' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'na' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
"""

SILVER_CRM_PRD_INFO_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' '))
           WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
           ELSE 'na' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(prd_key, ' '))
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                    prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                    prd_end_dt ASC NULLS FIRST
       ) AS DATE) - 1 AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""

# yyyyMMdd integer -> date, NULL for 0, negatives, other lengths and non-dates.
_INT_DATE = (
    "CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

SALES_REPAIR_SQL = """
CASE WHEN sls_sales IS NULL OR sls_sales <= 0
          OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
     THEN sls_quantity * abs(sls_price) ELSE sls_sales END
"""

PRICE_REPAIR_SQL = """
CASE WHEN sls_price <= 0 THEN -sls_price
     WHEN sls_price IS NULL THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
     ELSE sls_price END
"""

SILVER_CRM_SALES_DETAILS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_INT_DATE.format(c="sls_order_dt")} AS sls_order_dt,
       {_INT_DATE.format(c="sls_ship_dt")} AS sls_ship_dt,
       {_INT_DATE.format(c="sls_due_dt")} AS sls_due_dt,
       CAST({SALES_REPAIR_SQL} AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST({PRICE_REPAIR_SQL} AS INTEGER) AS sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_ERP_CUST_AZ12_SQL = """
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'na' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

# Country standardisation of a column named cntry.
COUNTRY_SQL = """
CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
     WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
     WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'na'
     ELSE trim(cntry, ' ') END
"""

SILVER_ERP_LOC_A101_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       {COUNTRY_SQL} AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_ERP_PX_CAT_G1V2_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# Common table expressions naming the six silver tables, for SQL built on silver.
SILVER_CTES = f"""
s_cust AS ({SILVER_CRM_CUST_INFO_SQL}),
s_prd AS ({SILVER_CRM_PRD_INFO_SQL}),
s_sales AS ({SILVER_CRM_SALES_DETAILS_SQL}),
s_demo AS ({SILVER_ERP_CUST_AZ12_SQL}),
s_loc AS ({SILVER_ERP_LOC_A101_SQL}),
s_cat AS ({SILVER_ERP_PX_CAT_G1V2_SQL})
"""
