"""Reference SQL (DuckDB dialect) for the gold objects, built on the silver
reference SQL. A plain ``row_number()`` over the whole table is fine for a
single-node reference; the Spark build numbers rows without one task."""

from sprocket.plans.silver_sql import SILVER_CTES

# dim_customers, dim_products and fact_sales as common table expressions.
GOLD_CTES = f"""
{SILVER_CTES},
g_cust_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'na' THEN c.cst_gndr ELSE coalesce(d.gen, 'na') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM s_cust c
    LEFT JOIN s_demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN s_loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_customers AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
               first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
               gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
           *
    FROM g_cust_rows
),
g_prd_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS catagory_id, c.cat AS catagory, c.subcat AS subcatagory, c.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS startdate
    FROM s_prd p
    LEFT JOIN s_cat c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
    WHERE p.prd_end_dt IS NULL
),
dim_products AS (
    SELECT CAST(row_number() OVER (ORDER BY startdate NULLS FIRST, upper(rtrim(product_number, ' ')) NULLS FIRST,
               product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST,
               catagory_id NULLS FIRST, catagory NULLS FIRST, subcatagory NULLS FIRST, maintenance NULLS FIRST,
               cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key,
           *
    FROM g_prd_rows
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS sales_quantity, s.sls_price AS price
    FROM s_sales s
    LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"

DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_products"

FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"

DIM_PRODUCTS_HISTORY_SQL = f"""
WITH {SILVER_CTES}
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS catagory_id, c.cat AS catagory, c.subcat AS subcatagory, p.prd_cost AS cost,
       p.prd_line AS product_line, p.prd_start_dt AS startdate, p.prd_end_dt AS enddate,
       p.prd_end_dt IS NULL AS is_current
FROM s_prd p
LEFT JOIN s_cat c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
"""

FACT_SALES_AS_OF_VERSION_SQL = f"""
WITH {SILVER_CTES}
SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, v.prd_id AS product_id, v.prd_cost
FROM s_sales s
LEFT JOIN s_prd v
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(v.prd_key, ' '))
 AND v.prd_start_dt <= s.sls_order_dt
 AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)
"""
